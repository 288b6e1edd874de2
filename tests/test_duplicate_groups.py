"""Tests that near-duplicate grouping is exact and checkpoints each linked student once. All names are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bunkhouse.operators.components import connected_components
from bunkhouse.operators.near_texts import link_near_duplicates
from bunkhouse.plans.duplicates import find_duplicate_groups
from bunkhouse.storage.scratch import checkpoint_root
from tests.comparing import sorted_rows
from tests.test_operators import find_connected_components

TEXT_SCHEMA = "id BIGINT, block INT, text STRING"


def test_each_linked_student_is_checkpointed_once(spark):
    students_df = spark.range(6000).selectExpr(
        "id",
        "timestamp_ntz'2001-01-01' + make_dt_interval(id DIV 6) AS birthday",
        "concat('Ana Lind', repeat('e', id % 3)) AS name",
    )
    checkpoint_dir = Path(checkpoint_root(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert sorted_rows(find_duplicate_groups(students_df)) == [
        (n, n - n % 6, 6) for n in range(6000)
    ]
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 6000


def test_near_duplicate_chain_collapses_to_star_graph(spark):
    ids = random.Random(0).sample(range(200), 200)
    texts_df = spark.createDataFrame(
        [(n, 0, "a" * (index // 2)) for index, n in enumerate(ids)], TEXT_SCHEMA
    )
    assert sorted_rows(link_near_duplicates(texts_df)) == [
        (n, 0) for n in range(1, 200)
    ]


def test_hash_collision_does_not_link_texts(spark):
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2^64.
    words = [
        "".join(letters[n.bit_count() % 2] for n in range(1024))
        for letters in ("ab", "ba")
    ]
    texts_df = spark.createDataFrame(
        [(1, 0, words[0]), (2, 0, words[1]), (3, 0, words[1] + "c")], TEXT_SCHEMA
    )
    assert sorted_rows(link_near_duplicates(texts_df)) == [(3, 2)]


def test_shared_id_connects_blocks_and_nulls_are_ignored(spark):
    rows = [
        (1, 0, "ana"),
        (2, 0, "anna"),
        (2, 1, "bo"),
        (3, 1, "bob"),
        (4, 2, "twice"),
        (4, 2, "twice"),
    ]
    rows += [
        (5, None, "cy"),
        (6, None, "cy"),
        (7, 3, "d"),
        (None, 3, "dd"),
        (8, 3, "ddd"),
        (9, 3, None),
    ]
    groups_df = connected_components(
        link_near_duplicates(spark.createDataFrame(rows, TEXT_SCHEMA)),
        mostly_stars=True,
    )
    assert sorted_rows(groups_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


@pytest.mark.parametrize("tangled", [False, True])
def test_mostly_stars_hint_does_not_change_components(strained, tangled):
    rng = random.Random(0)
    edges = [(-node, -1 - node % 3) for node in range(4, 60)] + [(500, 500)]
    if tangled:
        edges += [(node, node + 1) for node in range(12)] + [
            (-4, 0),
            (600, 601),
            (600, 601),
            (700, 701),
            (701, 700),
        ]
        edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(40)]
    groups_df = connected_components(
        strained.createDataFrame(edges, "a BIGINT, b BIGINT"), mostly_stars=True
    )
    assert sorted_rows(groups_df) == find_connected_components(edges)
