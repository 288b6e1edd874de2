"""Word shingle sets and Jaccard similarity threshold calculations."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from bunkhouse.llm.arrays import lengths_to_offsets, concat_ranges
from bunkhouse.llm.words import Words, build_normalization_table

Counts = TypeVar("Counts", np.ndarray, Column)

_NORMALIZATION_TABLE = build_normalization_table(rb"[\x20\x09-\x0D]")


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity for a match. Uses integer arithmetic so pairs exactly at the threshold match."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    @property
    def window(self) -> float:
        """Twice the maximum Jaccard distance of a matching pair, plus a tolerance for rounding error."""
        return 2 * (1 - self.numerator / self.denominator) + 1e-9

    def reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Return whether ``intersection_size / union_size`` is at or above the threshold."""
        return intersection_size * self.denominator >= union_size * self.numerator

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with another set to match it."""
        return -(-sizes * self.numerator // self.denominator)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build a shingle set for each text after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``shingle_size`` words yields one shingle. A null text yields none.
        """
        _, hashes, counts = Words.of(texts, _NORMALIZATION_TABLE).windows(shingle_size)
        hashes = hashes.view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_distinct)
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes | None]:
        """Return a 128-bit content hash for each set, or None if the set is empty."""
        bounds = pairwise(self.offsets.tolist())
        return [
            sha256(self.hashes[start:stop]).digest()[:16] if stop > start else None
            for start, stop in bounds
        ]

    def lowest(self, counts: np.ndarray) -> pa.Array:
        """Return the ``counts[i]`` smallest hashes of each set ``i`` as an Arrow list array."""
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts),
            self.hashes[concat_ranges(self.offsets[:-1], counts)],
        )
