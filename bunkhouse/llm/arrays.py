"""NumPy helpers for flattened ragged arrays and 64-bit hashes."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``max_size``. An oversized item gets its own range."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


class SortedHashIndex:
    """Sorted index of 64-bit hashes, bucketed by their leading bits to avoid a binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = np.append(keys[self.order], np.iinfo(np.uint64).max)
        prefix_bits = min(len(keys).bit_length() + 3, 23)
        self._shift = np.uint64(64 - prefix_bits)
        buckets, bucket_starts = np.unique(
            self.keys[:-1] >> self._shift, return_index=True
        )
        self._directory = np.full(1 << prefix_bits, -1, np.int32)
        self._directory[buckets] = bucket_starts

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and, for each, the sorted position of the first equal key."""
        positions = self._directory.take((hashes >> self._shift).view(np.int64))
        candidate_indices = np.flatnonzero(positions >= 0)
        positions = positions.take(candidate_indices).astype(np.int64)
        targets = hashes.take(candidate_indices)
        pending = np.flatnonzero(self.keys.take(positions) < targets)
        while pending.size:
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < targets[pending]]
        matched = np.flatnonzero(
            (self.keys.take(positions) == targets) & (positions < len(self.order))
        )
        return candidate_indices.take(matched), positions.take(matched)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index in the original unsorted keys, or -1 if it is not found."""
        matched, positions = self.probe(hashes)
        result = np.full(len(hashes), -1, np.int32)
        result[matched] = self.order.take(positions)
        return result
