"""Precomputed fingerprints of the published texts of the built-in long licences.

Each line holds an SPDX identifier and the output of ``license_scan.compute_license_digests``: the length,
Adler-32 checksum and SHA-256 digest of the canonical text. Regenerate them if canonicalisation changes.
"""

# Full licence texts.
_FULL_TEXT_DIGESTS = """
Apache-2.0         8271 4f84a058 80c444e4d07e17de052f9f31516cdcacb8bd04f14ba98fd4b0b1ec0116d6411f
Artistic-1.0-Perl  4832 1affed71 e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0            5595 15fd30e4 08947f46b89686b8feb6d7db276cd2c03a2ebcf76de8a8a17d64e93c793e0d9e
GFDL-1.2-only     16231 d25bb577 251d73c442dd15bca4d35a1cdb0a787cb02f9a3c6011aa49b67337162326ac33
GFDL-1.3-only     18243 00760595 b9a5c0516bf70318dc6aabced267adfa0184c54c957ce26f918994f31dc09f47
GPL-1.0-only       9676 d512eb73 e5467c18f4236efc61c6aeb5d99c53ace01972f9e7c663cb978e4aa625bfc4a4
GPL-2.0-only      14117 899d4230 9f12e0f38845245b56f2ec31ed1dc68548e0b3476016ab44a44f3587790a81bb
GPL-3.0-only      27657 12f29399 c1062e3083399ce41d61b2f9ab347d00ec8248d5a1975117695b96bdd2b13f71
LGPL-2.0-only     19893 9560bc11 a969f06e5c1effa5edb5c0530bd15198fd70cf24d93c6802483a34dab5d267a2
LGPL-2.1-only     20776 bc892e51 0609b65a851c6bda25d78660c1f72620d2cf9247062f2db8fef6f0808b92bada
LGPL-3.0-only      5852 0e369865 3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a
MPL-1.1           18616 a4b67201 3b713534e4bd7367498b3a467de790c0e63b6c4f0b00de9831f971a6f43d0898
MPL-2.0           11886 2c5a791e df80a9abce8a5eccc0aa9ef436cc2f54fa63c34214442cb21846fc0f999fa3b4
"""
# The same texts up to "END OF TERMS AND CONDITIONS", starting at the preamble if there is one. Copies
# often omit or fill in the how-to-apply appendix, or have a different postal address in the header.
_TERMS_ONLY_DIGESTS = """
Apache-2.0         7426 735b3e0e aeb8b06f9817e0ca635acc8242d0d2c7c68a33ab5f9926c854406ccb8cc60865
GPL-1.0-only       7570 29657963 d8f85e33639d92ca32d146e86c226e232da736ff304a8434f47440308c7f26f9
GPL-2.0-only      11772 b3646a62 c0a1aec281ab0b9966c26f618e84bd79358d6d5087b45024f00587b6a4526f45
GPL-3.0-only      25524 edb70f37 6c3f48606679a7cc21962910ecb1f5e267eae71a4d91db00855e3704df032c69
LGPL-2.0-only     18087 8851c996 0b50c620b75a8e08c2a152d99b5c6347bf67dd379246eb74eb84df7880b38c90
LGPL-2.1-only     18938 9bfa2eda 0c721ecd7bc6f72b92513b3411fe2e7938ff365ecd3391401153f47327c450d9
"""

LONG_LICENSE_DIGESTS = tuple(
    (license_id, int(length), int(checksum, 16), digest)
    for table in (_FULL_TEXT_DIGESTS, _TERMS_ONLY_DIGESTS)
    for license_id, length, checksum, digest in map(
        str.split, table.strip().splitlines()
    )
)
