"""Finding the runs of whole lines that may equal a known passage, however many lines they take.

A run can only be known if it has the length of a known passage, so each line's start is tried with each
of those lengths. Where such a run ends with a line too, two prefix sums give its Adler-32 checksum in
constant time. Only a run whose length and checksum pass a filter of fixed size is hashed in full.
"""

import hashlib
import zlib
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cotaste.llm.batches import lengths_to_offsets, unpack_bytes

FINGERPRINT_SCHEMA = "length bigint, checksum bigint, digest string"
RUNS_SCHEMA = f"{FINGERPRINT_SCHEMA}, runs array<struct<start: bigint, end: bigint, digest: string>>"

# The filter has a prime number of slots.
N_SLOTS = 1_048_573
_ADLER_MODULUS = 65_521


def filter_slot(length, checksum):
    """Give the place in the filter, for numbers, arrays or columns."""
    return (checksum + length * _ADLER_MODULUS) % N_SLOTS


@dataclass(frozen=True)
class _Letters:
    """Texts without their line breaks; ``limits`` delimit the texts, and ``edges`` the lines."""

    data: np.ndarray
    limits: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Letters":
        data, offsets = unpack_bytes(texts)
        breaks = np.flatnonzero(data == ord("\n"))
        limits = offsets - np.searchsorted(breaks, offsets)
        return cls(
            np.delete(data, breaks),
            limits,
            np.union1d(breaks - np.arange(len(breaks)), limits),
        )

    def runs(
        self, lengths: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Give the starts and ends of the runs of lines, within one text, that have a given length and slot.

        Lengths are tried one by one, since among very short lines nearly every start fits each of them.
        """
        is_edge = np.zeros(len(self.data) + 1, bool)
        is_taken = np.zeros(N_SLOTS, bool)
        is_edge[self.edges] = is_taken[slots.astype(np.int64)] = True
        starts = self.edges[:-1]
        room = self.limits[np.searchsorted(self.limits, starts, "right")] - starts
        found = [np.zeros((2, 0), np.int64)]
        for length in lengths:
            fitting = starts[room >= length]
            fitting = fitting[is_edge[fitting + length]]
            passing = fitting[
                is_taken[filter_slot(length, self.checksums(fitting, fitting + length))]
            ]
            found.append(passing + np.array([[0], [length]]))
        found = np.hstack(found)
        return tuple(found[:, np.argsort(found[0], kind="stable")])

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        sums = lengths_to_offsets(self.data)
        return sums, sums.cumsum()

    def checksums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Give the Adler-32 of runs. The prefix sums may wrap around; their differences are still right."""
        (sums, sums_of_sums), lengths = self._prefix_sums, ends - starts
        weighted = sums_of_sums[ends] - sums_of_sums[starts] - lengths * sums[starts]
        return (weighted + lengths) % _ADLER_MODULUS << 16 | (
            sums[ends] - sums[starts] + 1
        ) % _ADLER_MODULUS

    def digests(self, spans) -> pa.Array:
        return pa.array(
            [hashlib.sha256(self.data[slice(*span)]).hexdigest() for span in spans],
            pa.string(),
        )


def fingerprint_line_runs(
    texts: pa.Array, lengths: np.ndarray, slots: np.ndarray
) -> pa.Array:
    """Give the ``RUNS`` of texts: the fingerprint of all their lines joined, and the runs that pass.

    ``lengths`` and ``slots`` are those of the known passages. Positions count bytes other than line breaks.
    """
    letters = _Letters.of(texts)
    starts, ends = letters.runs(lengths, slots)
    origins = letters.limits[np.searchsorted(letters.limits, starts, "right") - 1]
    fields = [
        starts - origins,
        ends - origins,
        letters.digests(zip(starts, ends, strict=True)),
    ]
    runs = pa.StructArray.from_arrays(fields, ["start", "end", "digest"])

    wholes = list(pairwise(letters.limits.tolist()))
    checksums = pa.array(
        [zlib.adler32(letters.data[start:end]) for start, end in wholes], pa.int64()
    )
    fingerprints = [np.diff(letters.limits), checksums, letters.digests(wholes)]
    listed = pa.ListArray.from_arrays(np.searchsorted(starts, letters.limits), runs)
    return pa.StructArray.from_arrays(
        [*fingerprints, listed], ["length", "checksum", "digest", "runs"]
    )
