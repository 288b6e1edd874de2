"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, and these are mean-pooled per document.
Texts are split into windows that are processed in batches, so a very long text costs no more per
byte than a short one. Documents are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from bunkhouse.llm.arrays import lengths_to_offsets, owners, concat_ranges
from bunkhouse.llm.gru import Adam, Gru, Softmax
from bunkhouse.llm.rows import annotate, quoted_col, pack, texts_to_bytes, unpack
from bunkhouse.llm.sampling import sample_by_label

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_SIZE = 128
_BATCH_SIZE = 1024
# Pads windows past the end of a text. Its backward-layer weights stay zero, so that state stays zero over padding.
_PADDING = 256

_EXCERPT_LENGTH = 1000
_TRAINING_WINDOW_SIZE = 40
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier holding its labels and the weights of the forward, backward and output layers."""

    languages: Sequence[str]
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        label: str = "lang",
        text: str = "text",
        texts_per_language: int = 1000,
        units: int = 8,
        updates: int = 400,
    ) -> "LanguageIdentifier":
        """Train on at most ``texts_per_language`` texts per language, using up to 1,000 characters of each.

        Rows with a null label, or whose text is null or has no letters, are skipped. If no rows remain,
        the model has no languages. Eight ``units`` per direction are enough for a handful of languages.
        """
        key = xxhash64(quoted_col(text))
        labels = docs.where(quoted_col(text).rlike(_LETTER)).select(
            key, quoted_col(label).cast("string")
        )
        sample = sample_by_label(
            docs.select(key, quoted_col(text)),
            labels,
            texts_per_language,
            _EXCERPT_LENGTH,
        )
        return cls._trained(
            {language: stratum.texts for language, stratum in sample.items()},
            units,
            updates,
        )

    def identify(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its pooled probability ``score``, and ``byte_shares``.

        ``byte_shares`` maps each language to the fraction of bytes labelled with it, which reveals
        mixed-language texts. Ties go to the language that sorts first. A text that is null or has no
        letters gets ``und``, score 0 and an empty map, as does every text if the model has no languages.
        """
        schema = "lang_pred STRING, score DOUBLE, byte_shares MAP<STRING, DOUBLE>"
        return annotate(docs, [text], self._predict, schema)

    def label_bytes(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_runs``: the ``lang``, ``start`` and exclusive ``end`` of each run of bytes with the same label.

        The array is empty for null or empty texts, and for every text if the model has no languages.
        """
        schema = "lang_runs ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"
        return annotate(docs, [text], lambda texts: [self._runs(texts)], schema)

    def keep_identified(
        self, docs: DataFrame, *, text: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Keep documents that contain a letter and score at least ``min_score``, preserving the input columns.

        A model with no languages cannot score texts, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.where(quoted_col(text).rlike(_LETTER))
        identified = self.identify(pack(docs, text))
        return unpack(
            identified.where(
                (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
            ),
            text,
        )

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (language, time, batch) for byte windows of shape (time, batch)."""
        forward, backward, output = self._layers
        states = np.concatenate(
            [forward.states(windows), backward.states(windows[::-1])[::-1]], axis=2
        )
        return output.probabilities(states.reshape(windows.size, -1)).reshape(
            -1, *windows.shape
        )

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood of each window's language, summed over its bytes."""
        forward, backward, output = self._layers
        mask = windows != _PADDING
        carry_mask = np.ones(windows.shape, bool)
        h0 = forward.blank_state(len(targets))
        fwd_steps = forward.unroll(h0, windows, carry_mask)
        bwd_steps = backward.unroll(h0, windows[::-1], carry_mask)
        states = np.concatenate([fwd_steps.state, bwd_steps.state[::-1]], axis=2)
        d_states = np.zeros_like(states)
        d_states[mask], *output_grads = output.gradients(
            states[mask], np.broadcast_to(targets, windows.shape)[mask]
        )
        d_fwd_states, d_bwd_states = np.split(d_states, 2, axis=2)
        fwd_grads = forward.gradients(fwd_steps, windows, carry_mask, d_fwd_states)
        bwd_grads = backward.gradients(
            bwd_steps, windows[::-1], carry_mask, d_bwd_states[::-1]
        )
        bwd_grads[0][:, _PADDING] = 0
        return [*fwd_grads, *bwd_grads, *output_grads]

    @property
    def _layers(self) -> tuple[Gru, Gru, Softmax]:
        return (
            Gru(*self.weights[:2]),
            Gru(*self.weights[2:4]),
            Softmax(*self.weights[4:]),
        )

    @classmethod
    def _trained(
        cls, texts: Mapping[str, list[str]], units: int, updates: int
    ) -> "LanguageIdentifier":
        rng = np.random.default_rng(0)
        forward, backward = (
            Gru.initial_weights(_PADDING + 1, units, rng) for _ in range(2)
        )
        backward[0][:, _PADDING] = 0
        output = rng.normal(0, 0.3, (len(texts), 2 * units)).astype(np.float32)
        model = cls(
            list(texts),
            [*forward, *backward, output, np.zeros((len(texts), 1), np.float32)],
        )
        optimizer = Adam(model.weights)
        for step, batch in zip(
            range(updates if len(texts) > 1 else 0), _training_batches(texts, rng)
        ):
            optimizer.update(
                model.gradients(*batch), _LEARNING_RATE * (1 - step / updates)
            )
        return model

    def _predict(self, texts: pa.Array) -> tuple[list, list, list]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
        pooled, shares = self._pooled(texts)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        pooled[~has_letter] = shares[~has_letter] = 0
        labels = np.array([*self.languages, UNDETERMINED], object)[
            np.where(has_letter, pooled.argmax(axis=1), -1)
        ]
        byte_shares = [
            [pair for pair in zip(self.languages, row) if pair[1]]
            for row in shares.tolist()
        ]
        return labels.tolist(), pooled.max(axis=1).clip(0, 1).tolist(), byte_shares

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return, per text and language, the mean byte probability and the fraction of bytes where it ranks first."""
        data, offsets = texts_to_bytes(texts)
        sums = np.zeros((2, len(texts), len(self.languages)))
        for text_indices, mask, probabilities in self._window_batches(data, offsets):
            probabilities *= mask
            is_best = (probabilities == probabilities.max(axis=0)) & mask
            np.add.at(sums[0], text_indices, probabilities.sum(axis=1).T)
            np.add.at(sums[1], text_indices, is_best.sum(axis=1, dtype=np.uint8).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def _runs(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        data, offsets = texts_to_bytes(texts)
        if not self.languages or not len(data):
            return [[]] * len(texts)
        batches = self._window_batches(data, offsets)
        labels = np.concatenate(
            [
                probabilities.argmax(axis=0).T[mask.T]
                for _, mask, probabilities in batches
            ]
        )
        runs = []
        for text_labels in np.split(labels, offsets[1:-1]):
            boundaries = np.flatnonzero(
                np.diff(text_labels, prepend=-1, append=-1)
            ).tolist()
            runs.append(
                [
                    (self.languages[text_labels[start]], start, end)
                    for start, end in pairwise(boundaries)
                ]
            )
        return runs

    def _window_batches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, non-padding mask and probabilities for each batch of windows."""
        window_counts = -(-np.diff(offsets) // _WINDOW_SIZE)
        text_indices = owners(window_counts)
        starts = offsets[text_indices] + _WINDOW_SIZE * concat_ranges(0, window_counts)
        for batch_start in range(0, len(starts), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            windows = _slice_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_SIZE
            )
            yield text_indices[batch], windows != _PADDING, self.position_probabilities(
                windows
            )


def _slice_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return windows of shape (time, batch), each padded from its end offset onwards."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int64(_PADDING)
    )


def _training_batches(
    texts: Mapping[str, list[str]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield random windows and labels, sampling languages uniformly. Some are truncated to mimic short texts."""
    data, offsets = texts_to_bytes(
        pa.array([text for samples in texts.values() for text in samples])
    )
    language_offsets = lengths_to_offsets(
        np.array([len(samples) for samples in texts.values()])
    )
    while True:
        labels = rng.integers(len(texts), size=_TRAINING_BATCH_SIZE)
        indices = rng.integers(language_offsets[labels], language_offsets[labels + 1])
        max_starts = np.maximum(
            offsets[indices], offsets[indices + 1] - _TRAINING_WINDOW_SIZE
        )
        starts = rng.integers(offsets[indices], max_starts + 1)
        ends = np.minimum(
            offsets[indices + 1],
            starts + rng.integers(4, 4 * _TRAINING_WINDOW_SIZE, _TRAINING_BATCH_SIZE),
        )
        yield _slice_windows(data, starts, ends, _TRAINING_WINDOW_SIZE), labels
