"""Test generic operators against brute-force results and check how they handle data skew."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, spark_partition_id

from bunkhouse.operators.components import connected_components
from bunkhouse.operators.histograms import build_histogram, median, leave_one_out_median
from bunkhouse.operators.key_windows import KeyWindow, apply_key_window
from bunkhouse.operators.near_texts import link_near_duplicates, with_shared_patterns
from bunkhouse.operators.picking import top_n_per_group
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.operators.skew import ROWS_PER_SLICE_CONF, lookup_join
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    sorted_rows,
    within_one_edit,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(strained):
    """Return a DataFrame with key 0 in a third of its rows, in a session with 16 shuffle partitions."""
    strained.conf.set("spark.sql.shuffle.partitions", "16")
    strained.conf.set(ROWS_PER_SLICE_CONF, "200")
    return strained.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "nullif(id % 7, 0) AS value"
    )


def get_max_partition_fraction(df):
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), *map(F.max, df.columns)
    )
    return max(row["size"] for row in partition_sizes.collect()) / NUM_ROWS


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        if start not in component_by_node:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - component
                )
            component_by_node.update(dict.fromkeys(component, (start, len(component))))
    return sorted((node, *component) for node, component in component_by_node.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(strained, skewed, how):
    df = skewed.withColumn("key", expr("if(id % 5 = 1, NULL, key)"))
    lookup_df = strained.range(1400).selectExpr("int(id % 700) AS key", "id AS found")
    joined_df = lookup_join(df, lookup_df, "key", how, spread_by=["id"])
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key", how).toArrow())


def test_lookup_join_above_broadcast_threshold_mitigates_skew(strained, skewed):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    small_join, large_join = (
        lookup_join(skewed, strained.range(n).toDF("key"), "key", spread_by=["id"])
        for n in (10, 10_000)
    )
    assert "Broadcast" in get_physical_plan(
        small_join
    ) and "Broadcast" not in get_physical_plan(large_join)
    assert get_max_partition_fraction(large_join) < 0.12


def test_prefilter_applies_only_when_keys_can_be_broadcast(strained):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    df = strained.range(NUM_ROWS)
    assert sorted_rows(prefilter_by_keys(df, strained.range(-2, 2), ["id"])) == [
        (0,),
        (1,),
    ]
    assert prefilter_by_keys(df, strained.range(10_000), ["id"]) is df


def test_key_window_matches_plain_window_and_mitigates_skew(skewed):
    def transform(df, window):
        filtered_df = window.with_previous(df, "value", "previous").where(
            "NOT previous <=> 3"
        )
        return window.with_next(
            window.with_row_number(filtered_df, "number"), "value", "next"
        )

    result = apply_key_window(skewed, "key", ["id"], transform)
    assert_same_rows(
        result.toArrow(), transform(skewed, KeyWindow("key", ["id"])).toArrow()
    )
    assert get_max_partition_fraction(result) < 0.12


@pytest.mark.parametrize("score", ["hash(id)", "value", "if(id < 9, id, NULL)"])
def test_top_n_per_group_matches_full_sort_with_ties_and_nulls(skewed, score):
    df = skewed.selectExpr("id", "id % 3 AS list", f"{score} AS score")
    row_number = F.row_number().over(
        Window.partitionBy("list").orderBy(asc_nulls_last("score"), "id")
    )
    top_n_df = top_n_per_group(df, ["list"], "score", "id", places=5)
    assert_same_rows(
        top_n_df.toArrow(),
        df.withColumn("place", row_number).where("place <= 5").toArrow(),
    )
    assert "row_number(), 5, Partial" in get_physical_plan(top_n_df)


def test_median_and_leave_one_out_median(spark):
    histogram = build_histogram(
        spark.sql("SELECT explode(array(1, 2, 2, 6, 10)) AS age"), [], "age"
    )
    medians = histogram.select(
        "age", median([], "age"), leave_one_out_median([], "age")
    )
    assert sorted_rows(medians) == [(1, 2, 4), (2, 2, 4), (6, 2, 2), (10, 2, 2)]


def test_connected_components_on_long_chain_star_and_random_graphs(strained):
    strained.conf.set(ROWS_PER_SLICE_CONF, "100")
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, -node) for node in range(1, 600)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(500)
    ]
    components = connected_components(
        strained.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert sorted_rows(components) == find_connected_components(edges)


def test_near_duplicate_components_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        (n, rng.randrange(6), "".join(rng.choices("a🏠", k=rng.randint(1, 13))))
        for n in range(900)
    ]
    pairs = [
        (a[0], b[0])
        for a, b in combinations(texts, 2)
        if a[1] == b[1] and within_one_edit(a[2], b[2])
    ]
    edges = link_near_duplicates(
        spark.createDataFrame(texts, "id BIGINT, block INT, text STRING")
    )
    assert find_connected_components(rows_of(edges)) == find_connected_components(pairs)


def test_exact_duplicates_produce_linear_number_of_edges(spark):
    duplicates = spark.range(NUM_ROWS).selectExpr(
        "id", "0 AS block", "'ana lind' AS text"
    )
    assert link_near_duplicates(duplicates).count() == NUM_ROWS - 1


def test_near_duplicate_components_match_brute_force_in_skewed_block(strained):
    rng = random.Random(0)
    texts = [
        (n, max(n, 370), "".join(rng.choices("a🏠\0", k=rng.randint(0, 9))))
        for n in range(380)
    ]
    texts += [
        (400, 1, "ana"),
        (401, 1, "anna"),
        (402, 370, "only a copy"),
        (403, 370, "only a copy"),
    ]
    pairs = [
        (a[0], b[0])
        for a, b in combinations(texts, 2)
        if a[1] == b[1] and within_one_edit(a[2], b[2])
    ]
    edges = link_near_duplicates(
        strained.createDataFrame(texts, "id BIGINT, block INT, text STRING")
    )
    assert find_connected_components(rows_of(edges)) == find_connected_components(pairs)


def test_only_shared_patterns_are_emitted(spark):
    names = [
        "anna lindenbaum",
        "anja lindenbaum",
        *(f"{letter * 3}a lindenbaum" for letter in "bcdefg"),
    ]
    texts = spark.createDataFrame(
        [(n, 0, name) for n, name in enumerate(names)],
        "id BIGINT, block INT, text STRING",
    )
    assert sorted_rows(with_shared_patterns(texts), "id", "gap", "rest") == [
        (n, 2, "ana lindenbaum") for n in (0, 1)
    ]
