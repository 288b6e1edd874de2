"""Tests for benchmark decontamination, checked against a brute-force search."""

import random
import re

import numpy as np
import pytest

from bunkhouse.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from bunkhouse.llm.words import Words
from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, collect_by_doc_id

WORDS = ["a", "A", "b", "é", "É", "🌱", "longer7than8bytes", "longer7than8bytez"]
SEPARATORS = [" ", ", ", "\n", "_", "\x00", "-["]


def random_text(rng, num_words):
    return "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(num_words)
    )[: rng.choice([None, -1])]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def find_contamination_brute_force(text, items, window):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 300])
def test_hits_match_brute_force_with_single_or_multiple_passes(spark, broadcast_bytes):
    rng = random.Random(0)
    items = [
        (rng.choice([n, n, 5, None]), random_text(rng, rng.randint(3, 9)))
        for n in range(25)
    ]
    items += [(1, None), (2, "?")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 30)) for _ in range(300)),
        random_text(rng, 10_000),
    ]
    result = find_contamination(
        create_docs_df(spark, texts),
        create_benchmark_df(spark, items),
        window=4,
        broadcast_bytes=broadcast_bytes,
    )
    expected = [find_contamination_brute_force(text, items, 4) for text in texts]
    assert 50 < sum(hits > 0 for _, hits, _ in expected) < 280
    assert collect_by_doc_id(result, "n_words", "n_hit", "item_ids") == expected


def test_hash_collision_does_not_cause_false_positive(spark, monkeypatch):
    original_hashes = Words.hashes
    # The set is built on the patched driver and probed in unpatched workers, so the item collides with its reverse.
    monkeypatch.setattr(Words, "hashes", lambda words: np.flip(original_hashes(words)))
    result = find_contamination(
        create_docs_df(spark, ["two one"]), create_benchmark_df(spark, [(1, "one two")])
    )
    assert collect_by_doc_id(result, "n_hit") == [0]


def test_removes_spans_or_documents_without_shuffle(spark):
    benchmark = create_benchmark_df(spark, [(1, "Wie grün ist"), (2, "ist das Moos")])
    docs = create_docs_df(
        spark,
        ["🌱 é: wie grün IST... das Moos? Sehr. Ist das Moos", "wie grün", "ist", None],
    )
    assert collect_by_doc_id(cut_contamination(docs, benchmark), "text") == [
        "🌱 é: ? Sehr. ",
        "wie grün",
        "ist",
        None,
    ]
    assert collect_by_doc_id(
        drop_contaminated(docs.coalesce(1), benchmark), "text"
    ) == ["wie grün", "ist", None]
    assert "Exchange" not in get_physical_plan(cut_contamination(docs, benchmark))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
