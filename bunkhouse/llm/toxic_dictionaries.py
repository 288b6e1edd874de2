"""Train a pair of Zstandard dictionaries that discriminate between toxic and non-toxic text.

Zstandard's built-in trainer selects the segments that occur in the most samples. Toxic text consists
mostly of non-toxic words, so the resulting dictionaries would differ only by chance. This module
instead selects segments (words and word prefixes) by how much more frequent they are in one class.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from os.path import commonprefix

import numpy as np

from bunkhouse.llm.arrays import lengths_to_offsets, owners, concat_ranges

# The compressor's minimum match length in bytes, including the space before the word.
MIN_MATCH_LENGTH = 6

_MAX_SEGMENT_LENGTH = 16
_DICTIONARY_BYTES = 16 * 1024
# Minimum between-class frequency ratio and log-likelihood ratio for a segment to count as discriminative.
_MIN_RATIO = 12
_MIN_EVIDENCE = 10.0


def encode_word_prefixes(normalized_text: bytes) -> bytes:
    """Encode text so that only prefixes of equal-length words can match. The text must start with a space.

    Each byte is replaced with a hash of its word's length and the prefix up to that byte. Otherwise,
    the harmless suffix of a toxic word would often match in non-toxic text.
    """
    data = np.frombuffer(normalized_text, np.uint8)
    space_indices = np.flatnonzero(data == ord(" "))
    lengths = np.diff(space_indices, append=len(data))
    prefix_sums = np.cumsum(np.square(data, dtype=np.uint16), dtype=np.uint16)
    prefix_sums -= np.repeat(
        prefix_sums[space_indices] + (lengths * 40503).astype(np.uint16), lengths
    )
    prefix_sums[space_indices] = 0
    return (np.square(prefix_sums) >> 8).astype(np.uint8).tobytes()


class DictionaryTrainer:
    """Indexes the words and segments in each sample so dictionaries can be trained on any two subsets."""

    def __init__(self, samples: Sequence[bytes]) -> None:
        word_ids = defaultdict(count().__next__)
        segment_ids = defaultdict(count().__next__)
        vocabularies = (sorted(set(text.split())) for text in samples)
        self._word_holders, self._held_words = _flatten_with_indices(
            map(word_ids.__getitem__, words) for words in vocabularies
        )
        self._words = np.array(list(word_ids), object)
        self._wholes, self._parts = _flatten_with_indices(
            map(segment_ids.__getitem__, _segments(word)) for word in word_ids
        )
        self._segments = len(segment_ids) + 1

        segments_per_word = np.bincount(self._wholes, minlength=len(word_ids))
        sample_segments = self._parts[
            concat_ranges(
                lengths_to_offsets(segments_per_word)[self._held_words],
                segments_per_word[self._held_words],
            )
        ]
        pair_keys = np.sort(
            np.repeat(self._word_holders, segments_per_word[self._held_words])
            * self._segments
            + sample_segments
        )
        self._holders, self._held = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], self._segments
        )

    def train(
        self, toxic_mask: np.ndarray, non_toxic_mask: np.ndarray
    ) -> tuple[bytes, bytes]:
        """Return the toxic and non-toxic dictionary contents, given a sample mask for each class.

        Each dictionary contains the words from its class that have a discriminative segment. It also
        contains the words from its class most similar to the other class's discriminative words, so
        that an incidental prefix match compresses equally well with both dictionaries.
        """
        toxic_words = self._telling_words(toxic_mask, non_toxic_mask)
        non_toxic_words = self._telling_words(non_toxic_mask, toxic_mask)
        return self._content(toxic_mask, toxic_words, non_toxic_words), self._content(
            non_toxic_mask, non_toxic_words, toxic_words
        )

    def _telling_words(
        self, class_mask: np.ndarray, other_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words in this class that contain a discriminative segment.

        Segments are selected by sequential covering: each pass counts only the samples of the class
        that contain none of the segments selected so far.
        """
        class_counts = self._segment_counts(class_mask)
        other_counts = self._segment_counts(other_mask)
        candidates = np.flatnonzero(
            (class_counts > 1)
            & (
                class_counts * other_counts.sum()
                >= _MIN_RATIO * other_counts * class_counts.sum()
            )
        )
        is_discriminative = np.zeros(self._segments, bool)
        uncovered_mask = class_mask.copy()
        while class_counts.any() and other_counts.any():
            observed = np.stack([class_counts[candidates], other_counts[candidates]])
            expected = np.outer(
                [class_counts.sum(), other_counts.sum()], observed.sum(axis=0)
            ) / (class_counts.sum() + other_counts.sum())
            log_likelihood_ratio = (
                observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
            ).sum(axis=0)
            selected = candidates[
                (log_likelihood_ratio >= _MIN_EVIDENCE)
                & (observed[0] > np.maximum(1, expected[0]))
            ]
            if not len(selected):
                break
            is_discriminative[selected] = True
            uncovered_mask[self._holders[is_discriminative[self._held]]] = False
            class_counts = self._segment_counts(uncovered_mask)
        has_segment = (
            np.bincount(
                self._wholes[is_discriminative[self._parts]], minlength=len(self._words)
            )
            > 0
        )
        return has_segment & (self._word_counts(class_mask) > 0)

    def _content(
        self,
        sample_mask: np.ndarray,
        class_word_mask: np.ndarray,
        other_word_mask: np.ndarray,
    ) -> bytes:
        counts = self._word_counts(sample_mask)
        words_by_count = self._words[class_word_mask][
            np.argsort(-counts[class_word_mask], kind="stable")
        ]
        prefix_matches = _find_prefix_matches(
            self._words[other_word_mask], self._words[(counts > 0) & ~other_word_mask]
        )
        content = encode_word_prefixes(
            b"".join(
                b" %b \xff" % word
                for word in dict.fromkeys([*words_by_count, *prefix_matches])
            )
        )
        return content[:_DICTIONARY_BYTES]

    def _segment_counts(self, sample_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._held[sample_mask[self._holders]], minlength=self._segments
        )

    def _word_counts(self, sample_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._held_words[sample_mask[self._word_holders]],
            minlength=len(self._words),
        )


def _segments(word: bytes) -> list[bytes]:
    """Return the word's prefixes and the full word with a trailing space, omitting any too short to match."""
    prefixes = [
        word[:length]
        for length in range(MIN_MATCH_LENGTH - 1, min(len(word), _MAX_SEGMENT_LENGTH))
    ]
    return [*prefixes, word + b" "] if len(word) + 2 >= MIN_MATCH_LENGTH else []


def _flatten_with_indices(
    lists: Iterable[Iterable[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten nested lists into parallel arrays of parent list indices and values."""
    arrays = [np.fromiter(values, np.int64) for values in lists]
    return owners(np.array(list(map(len, arrays)), np.int64)), np.concatenate(
        [np.empty(0, np.int64), *arrays]
    )


def _find_prefix_matches(
    targets: Sequence[bytes], words: Iterable[bytes]
) -> Iterator[bytes]:
    """For each target, yield the equal-length words with the longest common prefix, if long enough to match."""
    prefixes = {target[: MIN_MATCH_LENGTH - 1] for target in targets}
    candidates = sorted(
        (len(word), word) for word in words if word[: MIN_MATCH_LENGTH - 1] in prefixes
    )
    for target in targets:
        insertion_point = bisect(candidates, (len(target), target))
        for length, word in candidates[
            max(0, insertion_point - 1) : insertion_point + 1
        ]:
            if (
                length == len(target)
                and len(commonprefix([target, word])) >= MIN_MATCH_LENGTH - 1
            ):
                yield word
