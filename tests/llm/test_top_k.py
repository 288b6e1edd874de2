"""Tests that top-k search matches a brute-force search."""

import math
import random

import pytest

from bunkhouse.llm.top_k import top_k_search
from tests.comparing import sorted_rows


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).selectExpr("*", "1 AS id", "2 AS score")


def find_top_k_brute_force(rows, queries, k):
    for query_id, query in sorted(queries):
        scores = (
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("values", "options"),
    [
        ([step / 1000 for step in range(-999, 1000)], {}),
        ([-0.5, 0.0, 0.5], {"slices": 3, "broadcast_bytes": 8000}),
        ([-1e6 - 0.1, 1e6 + 0.1, 1e6 + 0.2], {"slices": 9}),
    ],
    ids=["plain", "ties and blocks of queries", "beyond doubles"],
)
def test_search_matches_brute_force(strained, values, options):
    rng = random.Random(0)
    rows = [(vec_id - 100, rng.choices(values, k=7)) for vec_id in range(1500)]
    rows[500:1000] = [(vec_id, rows[0][1]) for vec_id, _ in rows[500:1000]]
    result = top_k_search(
        create_vectors_df(strained, rows),
        create_vectors_df(strained, rows[::10]),
        k=4,
        **options
    )
    assert sorted_rows(result) == list(find_top_k_brute_force(rows, rows[::10], 4))


@pytest.mark.parametrize("k", [2, 9])
def test_handles_negative_scores_invalid_rows_and_fewer_than_k_rows(spark, k):
    valid_rows = [
        (1, [1.0, 1.0]),
        (2, [-1.0, -0.001]),
        (3, [-0.5]),
        (4, []),
        (5, [-2.0, -2.0, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e300]),
        (2, [5.0]),
    ]
    vectors = create_vectors_df(spark, valid_rows * 2 + invalid_rows)
    assert sorted_rows(top_k_search(vectors, vectors, k=k)) == list(
        find_top_k_brute_force(valid_rows, valid_rows, k)
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    vectors = create_vectors_df(spark, [(1, [1.0])])
    for candidates, queries in (
        (vectors.limit(0), vectors),
        (vectors, vectors.limit(0)),
        (vectors, vectors),
    ):
        assert top_k_search(candidates, queries, k=1).isEmpty()
