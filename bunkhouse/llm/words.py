"""Tokenize batches of texts into NumPy arrays of word offsets for vectorized hashing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bunkhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from bunkhouse.llm.rows import texts_to_bytes

_SPACE = ord(" ")
_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_BLOCK_BYTES + 1)], np.uint64
)


def build_normalization_table(separator_pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps bytes matching the pattern to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``folded[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]``.
    """

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        """Apply a table from ``build_normalization_table`` and split on spaces. A null text has no words."""
        data, byte_offsets = texts_to_bytes(texts)
        normalized = data.tobytes().translate(normalization_table) + b" " * _BLOCK_BYTES
        in_word = np.frombuffer(normalized, np.uint8)[: len(data) + 1] != _SPACE
        prev_in_word = np.roll(in_word, 1)
        is_boundary = in_word != prev_in_word
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            normalized,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
            byte_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def phrase(self, start: int, length: int) -> bytes:
        """Join consecutive words of one text with single spaces."""
        return b" ".join(
            self.folded[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte blocks."""
        blocks = np.ndarray(
            len(self.folded) - _BLOCK_BYTES + 1, "<u8", self.folded, strides=1
        )

        def hash_blocks(
            block_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            masked_blocks = blocks[block_offsets] & _BLOCK_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(mix64(masked_blocks) + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > _BLOCK_BYTES)
        extra_block_counts = (lengths[long_word_indices] - 1) // _BLOCK_BYTES
        block_offsets = np.repeat(
            self.starts[long_word_indices], extra_block_counts
        ) + _BLOCK_BYTES * concat_ranges(1, extra_block_counts)
        remaining_bytes = (
            np.repeat(self.ends[long_word_indices], extra_block_counts) - block_offsets
        )
        hashes[long_word_indices] += np.add.reduceat(
            hash_blocks(block_offsets, remaining_bytes),
            lengths_to_offsets(extra_block_counts)[:-1],
        )
        return hashes

    def window_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length up to ``max_length`` with the n-gram hash at every word, ignoring text boundaries."""
        ngram_hashes = word_hashes = self.hashes()
        for length in range(1, max_length + 1):
            yield length, ngram_hashes
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[length:]

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram start indices, hashes and counts per text. A shorter, non-empty text is a single n-gram."""
        word_counts = self.counts
        ngram_counts = np.where(
            word_counts >= ngram_size, word_counts - ngram_size + 1, word_counts > 0
        )
        start_indices = concat_ranges(self.offsets[:-1], ngram_counts)
        ngram_offsets = lengths_to_offsets(ngram_counts)[:-1]
        hashes = np.empty(len(start_indices), np.uint64)
        for length, ngram_hashes in self.window_hashes(ngram_size):
            selector = (
                ngram_offsets[word_counts == length]
                if length < ngram_size
                else np.repeat(word_counts >= ngram_size, ngram_counts)
            )
            hashes[selector] = ngram_hashes.take(start_indices[selector])
        return start_indices, hashes, ngram_counts
