"""Compute exact token counts for a corpus, keeping only the most frequent tokens in memory."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, substring, when

from bunkhouse.llm.rows import MEGABYTE, chunks, map_batches, texts_to_bytes

# End-of-text token. It cannot collide with a word because words are lowercased.
END = b"END"

_MAX_COMMON_TOKEN_LENGTH = 64

# Words too rare for a dedicated symbol are grouped by last byte: each letter, digits, non-ASCII, and everything else.
_SUFFIX_GROUPS = [
    *map(str.encode, [*ascii_lowercase, digits]),
    bytes(range(128, 256)),
    bytes(range(128)),
]
_BYTE_TO_GROUP = np.array(
    [
        next(i for i, group in enumerate(_SUFFIX_GROUPS) if byte in group)
        for byte in range(256)
    ]
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and per-text offsets. A null text is treated as empty and yields only ``END``."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    terminated = pc.binary_join_element_wise(lowercased, END.decode(), " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten().cast(pa.binary()), token_lists.offsets.to_numpy()


def count_tokens(df: DataFrame) -> DataFrame:
    """Return each ``token`` in the ``text`` column with its total ``count``, pre-aggregating within each task."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", 8 * MEGABYTE):
            yield pa.record_batch(
                tokenize(chunk["text"])[0].value_counts().flatten(), ["token", "count"]
            )

    partial_counts_df = map_batches(
        df.select("text"), count_partition_tokens, "token BINARY, count BIGINT"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, plus corpus-wide totals.

    ``tokens`` starts with ``END``, followed by the rest in descending count order. The first ``words``
    tokens have dedicated symbols, and the remaining symbols represent suffix groups of rarer words.
    ``masses`` holds each symbol's total count with additive smoothing: 0.5 per distinct token, plus
    another 0.5 per suffix group to cover unseen tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    words: int
    masses: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(
        cls, counts_df: DataFrame, max_tokens: int, num_words: int, min_count: int
    ) -> "Vocabulary":
        """Build a vocabulary of ``END`` and at most ``max_tokens`` frequent tokens.

        Up to ``num_words`` tokens get dedicated symbols: ``END``, then those seen at least ``min_count`` times.
        """
        eligible_df = counts_df.where(
            (length("token") <= _MAX_COMMON_TOKEN_LENGTH) & (col("token") != lit(END))
        )
        top_tokens = eligible_df.where(
            col("count") > _find_count_cutoff(eligible_df, max_tokens)
        ).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )

        last_byte = when(col("token") != lit(END), substring("token", -1, 1))
        suffix_stats = (
            counts_df.groupBy(last_byte).agg(F.sum("count"), count("*")).collect()
        )
        end_count = sum(total for suffix, total, _ in suffix_stats if suffix is None)
        tokens = pa.concat_arrays([pa.array([END]), *top_tokens["token"].chunks])
        token_counts = np.append(end_count, top_tokens["count"].to_numpy())
        num_words = min(num_words, 1 + int((token_counts[1:] >= min_count).sum()))

        group_masses = np.full(len(_SUFFIX_GROUPS), 0.5)
        for suffix, total, distinct in suffix_stats:
            if suffix is not None:
                group_masses[_BYTE_TO_GROUP[suffix[0]]] += total + distinct / 2
        np.subtract.at(
            group_masses,
            _get_suffix_groups(tokens[1:num_words]),
            token_counts[1:num_words] + 0.5,
        )
        masses = np.append(token_counts[:num_words] + 0.5, group_masses)
        total, distinct = sum(row[1] for row in suffix_stats), sum(
            row[2] for row in suffix_stats
        )
        return cls(tokens, token_counts, num_words, masses, total, distinct)

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (-1 if out of vocabulary) and symbol id."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        has_own_symbol = (indices >= 0) & (indices < self.words)
        return indices, np.where(
            has_own_symbol, indices, self.words + _get_suffix_groups(tokens)
        ).astype(np.int32)


def _get_suffix_groups(tokens: pa.Array) -> np.ndarray:
    data, offsets = texts_to_bytes(tokens)
    return _BYTE_TO_GROUP[data[offsets[1:] - 1]]


def _find_count_cutoff(counts_df: DataFrame, max_tokens: int) -> int:
    """Return the lowest count exceeded by at most ``max_tokens`` tokens.

    Uses a histogram of counts so that no task has to sort the vocabulary.
    """
    histogram_df = (
        counts_df.groupBy(col("count").alias("level")).count().orderBy(desc("level"))
    )
    cumulative_tokens = 0
    for frequency, num_tokens in histogram_df.take(max_tokens + 1):
        cumulative_tokens += num_tokens
        if cumulative_tokens > max_tokens:
            return frequency
    return 0
