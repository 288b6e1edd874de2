"""Compression-based toxicity scoring.

Each sliding window of a text is compressed with two Zstandard dictionaries, one trained on toxic text
and one on non-toxic text. A window is flagged if the toxic dictionary saves at least a threshold number
of bytes over the other. Logistic regression maps the flagged and total window counts to a probability.
The threshold and the regression are calibrated on samples held out from dictionary training.
Documents are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from bunkhouse.llm.arrays import lengths_to_offsets, owners, concat_ranges
from bunkhouse.llm.rows import annotate, quoted_col, to_python_strings
from bunkhouse.llm.sampling import sample_by_label
from bunkhouse.llm.shingles import ShingleSets
from bunkhouse.llm.toxic_dictionaries import (
    MIN_MATCH_LENGTH,
    DictionaryTrainer,
    encode_word_prefixes,
)
from bunkhouse.llm.words import build_normalization_table

_NORMALIZATION_TABLE = build_normalization_table(rb"[^0-9a-z\x80-\xFF]")
_STRIDE = 176
# Windows overlap so that each word's prefix is fully contained in at least one window.
_WINDOW_SIZE = _STRIDE + 16
# Zstandard stores a block uncompressed unless compression saves several bytes. This padding always saves
# that much, so every additional byte saved is reflected in the compressed length.
_PRIMER = b"\xfe" * 32

_EXCERPT_LENGTH = 6000
_NUM_FOLDS = 3
_SAVINGS_THRESHOLDS = range(1, 7)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: both dictionaries, the minimum bytes saved to flag a window, and the regression weights."""

    dictionaries: tuple[bytes, bytes]
    least_saving: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        label: str = "toxic",
        text: str = "text",
        texts_per_class: int = 2000,
    ) -> "ToxicityClassifier":
        """Fit the classifier on at most ``texts_per_class`` texts per class, using up to 6,000 characters of each.

        ``labels`` is matched to documents by id; any value other than zero or false means toxic. Rows
        with a null id, label or text are skipped. Scores reflect the class balance of all labelled rows
        rather than that of the sample. All scores are low if there are no toxic examples, and high if
        there are only toxic examples.
        """
        labels_df = labels.select(
            quoted_col(id_column), quoted_col(label).cast("boolean")
        )
        strata = sample_by_label(
            docs.select(quoted_col(id_column), quoted_col(text)),
            labels_df,
            texts_per_class,
            _EXCERPT_LENGTH,
        )
        texts, sample_labels, sample_weights = [], [], []
        for is_toxic, stratum in strata.items():
            deduped_texts = _drop_near_duplicates(stratum.texts)
            texts += map(_normalize_text, deduped_texts)
            sample_labels += [is_toxic] * len(deduped_texts)
            sample_weights += [stratum.rows / len(deduped_texts)] * len(deduped_texts)
        return cls._trained(
            np.array(texts, object),
            np.array(sample_labels, bool),
            np.array(sample_weights),
        )

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add the toxicity probability ``score`` and the window counts ``n_flagged`` and ``n_windows``.

        A null text is scored as an empty string, which has a single window that is never flagged.
        """
        return annotate(
            docs,
            [text],
            self._predict,
            "score DOUBLE, n_flagged BIGINT, n_windows BIGINT",
        )

    @classmethod
    def _trained(
        cls, texts: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "ToxicityClassifier":
        trainer = DictionaryTrainer(texts)
        folds = np.arange(len(texts)) % _NUM_FOLDS
        flagged_counts = np.zeros((len(_SAVINGS_THRESHOLDS), len(texts)))
        window_counts = np.ones(len(texts))
        for fold in np.unique(folds):
            held_out = folds == fold
            dictionaries = trainer.train(labels & ~held_out, ~labels & ~held_out)
            flagged_counts[:, held_out], window_counts[held_out] = _count_flagged(
                dictionaries, texts[held_out], _SAVINGS_THRESHOLDS
            )
        fits = [
            _fit_logistic(
                _build_features(counts, window_counts), labels, sample_weights
            )
            for counts in flagged_counts
        ]
        best_idx = min(range(len(fits)), key=lambda i: fits[i][1])
        return cls(
            trainer.train(labels, ~labels),
            _SAVINGS_THRESHOLDS[best_idx],
            fits[best_idx][0],
        )

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (flagged_counts,), window_counts = _count_flagged(
            self.dictionaries,
            list(map(_normalize_text, to_python_strings(texts))),
            [self.least_saving],
        )
        return (
            _sigmoid(_build_features(flagged_counts, window_counts) @ self.weights),
            flagged_counts,
            window_counts,
        )


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(_NORMALIZATION_TABLE)


def _drop_near_duplicates(texts: list[str]) -> list[str]:
    """Drop near-duplicates, detected by their smallest shingle hashes, so they don't count as independent samples."""
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), 5)
    deduped_texts, seen_hashes = [], set()
    for text, signature in zip(
        texts, shingle_sets.lowest(np.minimum(shingle_sets.sizes, 8)).to_pylist()
    ):
        if 2 * len(seen_hashes.intersection(signature)) <= len(signature):
            deduped_texts.append(text)
        seen_hashes.update(signature)
    return deduped_texts


def _count_flagged(
    dictionaries: tuple[bytes, bytes],
    texts: Sequence[bytes],
    savings_thresholds: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's flagged window count at every savings threshold, and its total window count."""
    encoded = encode_word_prefixes(b"".join(texts))
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    window_counts = np.maximum(
        1, -(-(np.diff(offsets) - (_WINDOW_SIZE - _STRIDE)) // _STRIDE)
    )
    text_idx = owners(window_counts)
    starts = offsets[text_idx] + _STRIDE * concat_ranges(0, window_counts)
    ends = np.minimum(starts + _WINDOW_SIZE, offsets[text_idx + 1])
    windows = [
        encoded[start:end] + _PRIMER
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    toxic_lengths, non_toxic_lengths = (
        _compressed_lengths(content, windows) for content in dictionaries
    )
    savings = non_toxic_lengths - toxic_lengths
    return (
        np.array(
            [
                np.bincount(text_idx[savings >= threshold], minlength=len(texts))
                for threshold in savings_thresholds
            ]
        ),
        window_counts,
    )


def _compressed_lengths(dict_content: bytes, windows: list[bytes]) -> np.ndarray:
    # With a target length set, this strategy leaves literals uncompressed, so only matches affect the output size.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=MIN_MATCH_LENGTH,
        hash_log=16,
        window_log=17,
    )
    # Padding gives all entries a similar match offset, so a match costs the same number of bits in either dictionary.
    dictionary = zstandard.ZstdCompressionDict(
        dict_content + b"\xfd" * 2**15, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.ones(len(window_counts)),
            np.log(window_counts),
            np.log1p(flagged_counts),
            np.sqrt(flagged_counts / window_counts),
        ],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return its weights and loss.

    Weak L2 regularization shrinks the weights towards a prior that toxicity is rare unless windows are flagged.
    """
    prior = np.array([-3.0, 0.0, 2.0, 2.0])
    reg_param = 0.1
    sample_weights = (
        sample_weights / sample_weights.mean()
        if len(sample_weights)
        else sample_weights
    )

    def compute_loss(weights: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (features @ weights)
        return (
            sample_weights @ np.logaddexp(0, margins)
            + reg_param * np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (probabilities - labels)
        ) + reg_param * (weights - prior)
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return weights, compute_loss(weights)
