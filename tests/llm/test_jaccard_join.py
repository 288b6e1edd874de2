"""Tests that Jaccard join edges and connected components match a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from bunkhouse.llm import voronoi
from bunkhouse.llm.jaccard_join import JaccardJoin
from bunkhouse.llm.shingles import Threshold
from bunkhouse.llm.workspace import workspace
from tests.comparing import rows_of, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    apply_random_edits,
    generate_text,
)


def generate_near_duplicate_texts():
    """Generate near-threshold clusters, an edit chain, duplicates, a shared passage and a pair exactly at threshold."""
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    tokens = [f"w{i}" for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        " ".join(tokens),
        " ".join(tokens[:12]),
        " ".join(tokens[3:]),
        "a b " * 9,
        "A B " * 30,
    ]
    for num_words, cluster_size in ((30, 10), (80, 120), (200, 40), (3000, 3)):
        base = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + num_words // 35))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1][:700], 2))
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))} {passage}" for _ in range(60)
    ] + [generate_text(rng, 50) for _ in range(30)]
    return rng.sample(texts, len(texts))


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
        if words
    )


def find_similar_pairs_brute_force(sets, threshold):
    for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2):
        if set_a and (
            similarity := Fraction(len(set_a & set_b), len(set_a | set_b))
        ) >= Fraction(str(threshold)):
            yield id_a, id_b, float(similarity)


@pytest.mark.parametrize(
    ("session", "join"),
    [
        ("spark", JaccardJoin()),
        ("strained", JaccardJoin(task_load=6000)),
        ("spark", JaccardJoin(0.9, words=2)),
    ],
)
def test_connected_components_match_brute_force(request, session, join):
    texts = generate_near_duplicate_texts()
    shingle_sets = {n: get_shingles(text, join.words) for n, text in enumerate(texts)}
    labels = list(shingle_sets)
    for a, b, _ in find_similar_pairs_brute_force(shingle_sets, join.similarity):
        labels = [
            min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
            for label in labels
        ]
    assert 40 < len(set(labels)) < len(texts) - 100
    components = join.components(
        create_docs_df(request.getfixturevalue(session), texts)
    )
    assert sorted_rows(components) == [
        (n, len(shingle_sets[n]), labels[n]) for n in shingle_sets
    ]


def test_finds_all_edges_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts()
    first_ids = {}
    expected_representatives = [
        (
            n,
            (
                first_ids.setdefault(shingles, n)
                if (shingles := get_shingles(text, 5))
                else n
            ),
        )
        for n, text in enumerate(texts)
    ]
    edges, representatives = JaccardJoin(task_load=20_000).links(
        create_docs_df(spark, texts)
    )
    assert sorted_rows(edges) == sorted(
        find_similar_pairs_brute_force(
            {n: shingles for shingles, n in first_ids.items()}, 0.8
        )
    )
    assert sorted_rows(representatives) == expected_representatives


@pytest.mark.parametrize(("task_load", "least_divisions"), [(10**6, 0), (5000, 2)])
def test_single_region_join_matches_brute_force(
    spark, monkeypatch, task_load, least_divisions
):
    rng = random.Random(1)
    original_split = voronoi._divided
    split_calls = []
    monkeypatch.setattr(
        voronoi,
        "_divided",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    # Integer intervals cover Jaccard distances from 0 to 1, so many edges cross region boundaries.
    sets = {
        n: set(range(start := rng.randrange(150), start + rng.randint(30, 40)))
        for n in range(500)
    }
    sets_df = spark.createDataFrame(
        [(n, list(shingles)) for n, shingles in sets.items()],
        "set_id BIGINT, shingles ARRAY<BIGINT>",
    )
    members = sets_df.selectExpr(
        "0L AS region", "set_id", "bigint(size(shingles)) AS size", "true AS home"
    )
    with workspace(spark) as materialize:
        edges = voronoi.join_regions(
            members,
            sets_df,
            Threshold.of(0.8),
            materialize,
            task_load=task_load,
            spanning=False,
        )
        assert sorted_rows(edges.distinct()) == sorted(
            find_similar_pairs_brute_force(sets, 0.8)
        )
    assert len(split_calls) >= least_divisions


def test_deduplicate_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (0, 1))
    expected = [
        (1, text, 7),
        (1, other_text, 7),
        (4, None, 7),
        (5, "", None),
        (None, text, 7),
        (None, text, 7),
    ]
    duplicates = [
        (1, text, 7),
        (2, f"{text} more", 7),
        (3, other_text.upper(), 7),
        (4, None, 7),
    ]
    docs = spark.createDataFrame(
        expected + duplicates, "doc_id BIGINT, text STRING, text_hash INT"
    )
    assert Counter(rows_of(JaccardJoin().deduplicate(docs))) == Counter(expected)
