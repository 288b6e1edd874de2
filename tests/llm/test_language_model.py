"""Tests that the unigram baseline matches a reference implementation and that the network outperforms it."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from bunkhouse.llm.language_model import LanguageModel
from bunkhouse.llm.queries import document_likelihoods
from tests.comparing import sorted_rows
from tests.llm.corpora import create_docs_df, collect_by_doc_id, generate_text


def tokens_of(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def compute_unigram_stats(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total()
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


@pytest.mark.parametrize("corpus", ["larger_sample_dir", "odd_corpus"])
def test_baseline_matches_reference_and_network_outperforms_it_on_held_out_texts(
    request, spark, corpus
):
    data_dir = request.getfixturevalue(corpus)
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    texts = [doc["text"] for doc in docs]
    expected = compute_unigram_stats(
        texts, [text for text, held_out in zip(texts, held_out_mask) if not held_out]
    )
    rows = sorted_rows(document_likelihoods(spark, data_dir))
    assert [row[1:6] for row in rows] == [
        (held_out, *stats) for held_out, stats in zip(held_out_mask, expected)
    ]
    assert all(-math.inf < row[6] < 0 for row in rows)
    if corpus == "larger_sample_dir":
        assert (
            sum(row[6] - row[5] for row in rows if row[1])
            / sum(row[2] for row in rows if row[1])
            > 0.1
        )


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(12)] * 6
    train_docs = create_docs_df(
        spark, [" ".join(cycle[rng.randrange(12) :]) for _ in range(900)]
    )
    docs = create_docs_df(
        spark, [" ".join(cycle), " ".join(rng.sample(cycle, len(cycle)))]
    )
    scores, repartitioned_scores = (
        collect_by_doc_id(
            LanguageModel.fit(df, mixings=2, shard_tokens=10_000).score(docs),
            "base_score",
            "score",
        )
        for df in (train_docs, train_docs.repartition(5))
    )
    (baseline, ordered_score), (shuffled_baseline, shuffled_score) = scores
    assert (
        baseline == pytest.approx(shuffled_baseline)
        and shuffled_score < baseline < ordered_score / 0.5
    )
    assert [score for _, score in repartitioned_scores] == pytest.approx(
        [ordered_score, shuffled_score], rel=1e-4
    )


def test_joined_and_broadcast_counts_produce_same_scores(strained):
    rng = random.Random(1)
    texts = [f"{generate_text(rng, 60)} END end {'long' * 30}" for _ in range(30)]
    docs = create_docs_df(strained, [*texts, "unseen " * 50, None])
    train_docs = docs.where("doc_id < 20")
    join_result, broadcast_result = (
        LanguageModel.fit(train_docs, words=5, mixings=1, broadcast_tokens=n).score(
            docs
        )
        for n in (12, 10_000)
    )
    expected = list(compute_unigram_stats([*texts, "unseen " * 50, None], texts[:20]))
    assert (
        collect_by_doc_id(
            join_result, "n_tokens", "n_known", "train_tokens", "base_score"
        )
        == expected
    )
    assert collect_by_doc_id(join_result, "score") == pytest.approx(
        collect_by_doc_id(broadcast_result, "score")
    )


def test_empty_training_set_has_no_known_tokens_and_duplicate_rows_are_scored_separately(
    spark,
):
    docs = spark.createDataFrame(
        [(1, "a b", 7), (1, "a b", 7), (None, "a b", 7)],
        "doc_id BIGINT, text STRING, rare INT",
    )
    scores = LanguageModel.fit(docs.limit(0), mixings=1).score(docs)
    assert (
        sorted_rows(scores, "n_tokens", "n_known", "train_tokens", "base_score")
        == [(3, 0, 0, 0)] * 3
    )
