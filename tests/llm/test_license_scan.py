"""Tests that license detection ignores formatting but requires exact wording. Copyright holders are fictional."""

import hashlib
import random
import textwrap
import zlib
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm.license_scan import scan_licenses, standard_license_digests
from cotaste.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    iter_known_licenses,
)
from cotaste.llm.line_runs import fingerprint_line_runs, filter_slot
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    with_clashing_columns,
    measure_peak_memory,
)
from tests.support import assert_rows_equal

LICENSES_SCHEMA = "license string, text string"
MIT, BSD, APACHE = (
    LICENSE_TEXTS[name][0] for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)

# Debian-based distributions ship these license files.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def find_known_passages(lines, known_passages):
    """Return ``(start, end, passage)`` for every run of consecutive lines that matches a known passage."""
    offsets = sorted(set(accumulate(map(len, lines), initial=0)))
    joined = "".join(lines)
    return [
        (*run, joined[slice(*run)])
        for run in combinations(offsets, 2)
        if joined[slice(*run)] in known_passages
    ]


def test_detection_ignores_formatting_but_requires_exact_wording(spark, frame):
    rewrapped = "\r\n".join(textwrap.wrap(MIT.replace('"', "“"), 31)).swapcase()
    bsd_variant = (
        BSD.replace("holder", "owner").replace("\n1.", "\n *").replace("\n2.", "\n(b)")
    )
    header = textwrap.indent(
        f"Copyright 2020 Jo Roe\n{APACHE}", "# ", lambda line: True
    )
    expected = {
        f"The MIT Licence\n\nCopyright (c) 2011 Jo Roe\n© Others\n\n{rewrapped}": (
            "MIT",
            ["MIT"],
        ),
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "): (
            "MIT",
            ["MIT"],
        ),
        f"(c) 1999 Roe. All rights reserved.\n{bsd_variant}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        " ".join(BSD.replace("the copyright holder", "Roe Co.").split()): (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        f"#!/bin/python\n{header.replace('http', 'https')}import os\n": (
            None,
            ["Apache-2.0"],
        ),
        "\n\n".join(["before", *MIT.split(), "after"]): (None, ["MIT"]),
        f"{generate_text(1, 200_000)}\nreleased under the MIT licence!\nLicensed under CC BY-NC 4.0.\nmore": (
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        "Licensed under the GNU General Public License, version\n2.": (
            "GPL-2.0-only",
            ["GPL-2.0-only"],
        ),
        "text\nCopyright 2020 Jo Roe. All rights reserved.": (
            None,
            [ALL_RIGHTS_RESERVED[0]],
        ),
        "All rights reserved.\ntext\n" * 30_000
        + "SPDX-License-Identifier: ISC": (None, ["ISC"]),
        MIT.replace("free of charge", "for a fee"): (None, []),
        MIT.replace(
            "portions of the Software.", "portions of the Software. Do no evil."
        ): (None, []),
        "This is not released under the MIT License.": (None, []),
        "a\n\n" * 30_000: (None, []),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, [])),
    }
    docs = with_clashing_columns(frame(DOCS_SCHEMA, enumerate(expected)))
    result_df = scan_licenses(docs, standard_license_digests(spark)).drop(
        "canonical_sha256"
    )
    assert_rows_equal(
        result_df, [(i, *finding) for i, finding in enumerate(expected.values())]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system has no licence texts"
)
def test_detects_system_licenses_standalone_and_embedded_in_code(spark, frame):
    expected = {}
    for filename, spdx_id in SYSTEM_LICENSES.items():
        text = (SYSTEM_LICENSE_DIR / filename).read_text()
        expected[text] = spdx_id, [spdx_id]
        expected[f"int x;\n/*\n{textwrap.indent(text.upper(), ' * ')} */\nint y;"] = (
            None,
            [spdx_id],
        )
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        expected[f"Our terms\n{terms}{end_marker}"] = None, [spdx_id]
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, enumerate(expected)), standard_license_digests(spark)
    ).drop("canonical_sha256")
    assert_rows_equal(
        result_df, [(i, *finding) for i, finding in enumerate(expected.values())]
    )


@given(
    st.lists(st.text("ab\n", max_size=25), max_size=5),
    st.sets(st.text("ab", min_size=1, max_size=6)),
)
@settings(max_examples=300, deadline=None)
def test_line_run_filter_has_no_false_negatives(texts, known_passages):
    passage_by_digest = {
        hashlib.sha256(passage.encode()).hexdigest(): passage
        for passage in known_passages
    }
    slots = np.array(
        [
            filter_slot(len(passage), zlib.adler32(passage.encode()))
            for passage in known_passages
        ]
    )
    fingerprints = fingerprint_line_runs(
        pa.array(texts, pa.string()), np.unique(list(map(len, known_passages))), slots
    )
    for text, row in zip(texts, fingerprints.to_pylist(), strict=True):
        runs = [
            (run["start"], run["end"], passage_by_digest.get(run["digest"]))
            for run in row["runs"]
        ]
        assert sorted(run for run in runs if run[2]) == find_known_passages(
            text.split("\n"), known_passages
        )


def test_scan_matches_brute_force_over_line_runs(frame, as_if_large):
    rng = random.Random(1)
    words = ["use", "it", "freely"]
    licenses = {
        " ".join(rng.choices(words, k=n)): f"L{n}" for n in (2, 3, 4, 5, 20, 40)
    }
    name_by_passage = {text.replace(" ", ""): name for text, name in licenses.items()}
    rows = []
    expected = []
    for doc_id in range(300):
        doc_words = " ".join(
            rng.choices([*licenses, *words], k=rng.randint(1, 4))
        ).split()
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "\n", "\n\n"]) for word in doc_words
                ),
            )
        )
        runs = find_known_passages(
            rows[-1][1].replace(" ", "").split("\n"), name_by_passage
        )
        maximal_runs = [
            a
            for a in runs
            if not any(a != b and b[0] <= a[0] and a[1] <= b[1] for b in runs)
        ]
        expected.append(
            (
                doc_id,
                name_by_passage.get("".join(doc_words)),
                sorted({name_by_passage[run[2]] for run in maximal_runs}),
            )
        )
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, rows),
        frame(LICENSES_SCHEMA, [(name, text) for text, name in licenses.items()]),
    )
    assert_rows_equal(result_df.drop("canonical_sha256"), expected)


def test_standard_licenses_have_distinct_canonical_texts(spark, frame):
    known_licenses = list(iter_known_licenses())
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, enumerate(text for _, text in known_licenses)),
        standard_license_digests(spark),
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        list(enumerate(name for name, _ in known_licenses)),
    )


def test_handles_custom_licenses_ties_duplicates_and_empty_inputs(frame, as_if_large):
    invalid_rows = [(None, "x"), ("C", "."), ("D", None)]
    custom_licenses = frame(
        LICENSES_SCHEMA,
        [("B", "Use it."), ("A", "use it"), ("A", "USE IT"), *invalid_rows],
    )
    docs = frame(
        DOCS_SCHEMA, [(1, "Use, it"), (1, "Use, it"), (None, "x"), (None, None)]
    )
    result_df = scan_licenses(docs, custom_licenses).drop("canonical_sha256")
    assert_rows_equal(result_df, [(1, "A", ["A", "B"])] * 2 + [(None, None, [])] * 2)
    assert_rows_equal(
        scan_licenses(docs, frame(LICENSES_SCHEMA, [])).select("licenses"), [([],)] * 4
    )
    assert_rows_equal(scan_licenses(frame(DOCS_SCHEMA, []), custom_licenses), [])


def test_peak_memory_is_bounded_for_many_short_lines():
    """Run lengths must be processed one at a time: materializing the runs for all 60 would take 190 MB."""
    texts = pa.array(["a\n" * 200_000 + "b\n" * 30])
    slots = np.array([filter_slot(30, zlib.adler32(b"b" * 30))])
    fingerprints, peak_bytes = measure_peak_memory(
        lambda: fingerprint_line_runs(texts, np.arange(20, 80), slots)
    )
    assert [(run["start"], run["end"]) for run in fingerprints[0]["runs"].as_py()] == [
        (200_000, 200_030)
    ]
    assert peak_bytes < 32 << 20
