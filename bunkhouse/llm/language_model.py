"""Scores whole documents with a recurrent language model trained on the full training corpus.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): texts are hash-partitioned
into shards of bounded size, one task per shard trains a replica of the network, and Spark averages
the replicas' weights to initialize the next round of shards.

The network predicts frequent words individually and rarer words by group. A word's probability within
its group comes from its exact corpus count. Counts of common tokens are broadcast; the rest stay in
a table and are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from bunkhouse.llm.arrays import lengths_to_offsets
from bunkhouse.llm.rows import MEGABYTE, annotate, map_batches, quoted_col
from bunkhouse.llm.vocabulary import Vocabulary, count_tokens, tokenize
from bunkhouse.llm.word_network import WordNetwork
from bunkhouse.llm.workspace import workspace
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize

_LEARNING_RATE = 0.02
_MIN_WORD_COUNT = 20
_CHUNK_BYTES = 12 * MEGABYTE


@dataclass(frozen=True)
class LanguageModel:
    """A language model holding the full token count table, the broadcast ``Vocabulary`` and the trained network.

    Texts are split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is appended.
    Null texts are treated as empty, including in training, and duplicate rows are each counted.
    """

    counts: DataFrame
    vocabulary: Broadcast
    network: WordNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        units: int = 16,
        words: int = 2048,
        mixings: int = 4,
        shard_tokens: int = 2_000_000,
        broadcast_tokens: int = 250_000,
    ) -> "LanguageModel":
        """Count tokens and train for one epoch on ``docs``. Empty input gives a uniform model with no known tokens.

        The network has ``units`` hidden units and symbols for at most ``words`` words. Its replicas are
        averaged ``mixings`` times. The id is only used to spread duplicate texts across shards.
        """
        spark = docs.sparkSession
        texts = docs.select(
            xxhash64(quoted_col(id_column), quoted_col(text)).alias("lot"),
            quoted_col(text).alias("text"),
        )
        with workspace(spark):
            counts = materialize(count_tokens(texts))
            vocabulary = spark.sparkContext.broadcast(
                Vocabulary.of(counts, broadcast_tokens, words, _MIN_WORD_COUNT)
            )
            vocab: Vocabulary = vocabulary.value
            network = WordNetwork.initial(vocab.masses, vocab.words, units)
            n_shards = 1 + vocab.total // (mixings * shard_tokens)
            for iteration in range(mixings):
                subset = texts.where(pmod(F.hash("lot"), mixings) == iteration)
                network = _train_and_average(
                    network,
                    _encode_and_shard(subset, vocabulary, n_shards),
                    _LEARNING_RATE / math.sqrt(1 + iteration),
                )
        return cls(counts, vocabulary, network)

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the training corpus size.
        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a
        unigram model with add-0.5 smoothing, so the difference measures the contribution of word order.
        """
        vocab: Vocabulary = self.vocabulary.value
        texts = docs.select(
            quoted_col(id_column).alias("doc_id"), quoted_col(text).alias("rare")
        )
        schema = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, rare ARRAY<BINARY>"
        scored = annotate(
            texts,
            ["rare"],
            partial(_score_chunk, self.vocabulary, self.network),
            schema,
            _CHUNK_BYTES,
        )
        with workspace(docs.sparkSession) as checkpoint:
            scored = checkpoint(scored.withColumn("row", monotonically_increasing_id()))
            rare_tokens = scored.select("row", explode("rare").alias("token"))
            rare_stats = (
                lookup_join(rare_tokens, self.counts, "token", spread_by=["row"])
                .groupBy("row")
                .agg(
                    count("*").alias("seen"),
                    F.sum(log10(2 * col("count") + 1)).alias("credit"),
                )
            )
            correction = coalesce("credit", lit(0.0))
            result = scored.join(rare_stats, "row", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + coalesce("seen", lit(0))).alias("n_known"),
                lit(vocab.total).cast("long").alias("train_tokens"),
                (col("base_score") + correction).alias("base_score"),
                (col("score") + correction).alias("score"),
            )
            return materialize(result)


def _encode_and_shard(
    texts: DataFrame, vocabulary: Broadcast, n_shards: int
) -> DataFrame:
    """Encode texts as lists of symbol ids, one shard per partition, sorted independently of the input order."""

    def encode(chunk: pa.Array) -> list[pa.Array]:
        tokens, offsets = tokenize(chunk)
        return [pa.ListArray.from_arrays(offsets, vocabulary.value.look_up(tokens)[1])]

    encoded = annotate(texts, ["text"], encode, "text ARRAY<INT>", _CHUNK_BYTES)
    return encoded.repartitionById(
        n_shards, pmod("lot", n_shards).cast("int")
    ).sortWithinPartitions("lot")


def _train_and_average(
    network: WordNetwork, shards: DataFrame, learning_rate: float
) -> WordNetwork:
    """Train a replica on each shard and average their parameters, weighted by shard token count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [batch["text"].flatten().to_numpy() for batch in batches]:
            symbols = np.concatenate(chunks)
            weights = network.trained_on(symbols, learning_rate).flat()
            columns = [
                np.arange(len(weights)),
                weights.astype(float),
                np.full(len(weights), len(symbols)),
            ]
            yield pa.record_batch(columns, ["place", "weight", "tokens"])

    shard_weights = map_batches(
        shards, train_shard, "place BIGINT, weight DOUBLE, tokens BIGINT"
    )
    weighted_mean = (F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias(
        "mean"
    )
    averaged = (
        shard_weights.groupBy("place")
        .agg(weighted_mean)
        .toArrow()
        .sort_by("place")["mean"]
    )
    return network.with_flat(averaged.to_numpy()) if len(averaged) else network


def _score_chunk(vocabulary: Broadcast, network: WordNetwork, texts: pa.Array) -> tuple:
    """Score texts with rare tokens treated as unseen, and return those tokens so a join can correct the scores."""
    vocab: Vocabulary = vocabulary.value
    tokens, offsets = tokenize(texts)
    indices, symbols = vocab.look_up(tokens)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, offsets[:-1], dtype=np.result_type(values, np.int64)
        )

    counts = np.append(vocab.counts, 0)
    log_counts = np.log10(counts + 0.5)[indices]
    lengths = np.diff(offsets)
    base_score = sum_per_text(log_counts) - lengths * math.log10(
        vocab.total + (vocab.distinct + 1) / 2
    )
    within_group_score = sum_per_text(
        np.where(symbols < vocab.words, 0, log_counts - np.log10(vocab.masses)[symbols])
    )
    score = (
        network.log_likelihoods(symbols, offsets) / math.log(10) + within_group_score
    )
    rare_tokens = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sum_per_text(indices < 0)), tokens.filter(indices < 0)
    )
    return lengths, sum_per_text((counts > 0)[indices]), base_score, score, rare_tokens
