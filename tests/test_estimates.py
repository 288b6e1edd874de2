"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from bunkhouse.jobs import estimates
from bunkhouse.jobs.common_sql import FEED_TABLES
from bunkhouse.jobs.reports_sql import ROOM_OCCUPANCY
from bunkhouse.plans.estimates import (
    distinct_ids_between,
    find_frequent_values,
    sample_rooms,
)
from bunkhouse.sources.snapshot import Snapshot
from tests.comparing import list_data_files, query_duckdb_rows, rows_of, sorted_rows


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_age_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT sex, list_sort(list(DATE '2024-03-10' - birthday::DATE)) FROM student GROUP BY sex"
    ages_by_sex = dict(query_duckdb_rows(query, data_dir))
    quantiles = rows_of(estimates.approx_age_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(ages_by_sex)
    for sex, percentile, student_count, age in quantiles:
        ages = ages_by_sex[sex]
        assert student_count == len(ages) and age in ages
        assert bisect_left(ages, age) <= (percentile / 100 + 0.002) * student_count + 1
        assert bisect_right(ages, age) >= (percentile / 100 - 0.002) * student_count - 1


def test_daily_sketches_estimate_distinct_ids_per_day_and_date_range(
    spark, data_dir, tmp_path
):
    query = f"WITH {FEED_TABLES} SELECT received_at::DATE, list(id) FROM valid_student GROUP BY 1 ORDER BY 1"
    daily_ids = query_duckdb_rows(query, data_dir)
    seen_ids = set()
    daily_estimates = sorted_rows(
        estimates.approx_distinct_students(spark, data_dir, str(tmp_path))
    )
    assert [row[:2] for row in daily_estimates] == [
        (day, len(ids)) for day, ids in daily_ids
    ]
    for (_, ids), (_, _, daily_count, cumulative_count) in zip(
        daily_ids, daily_estimates
    ):
        seen_ids.update(ids)
        assert is_within_tolerance(daily_count, len(set(ids))) and is_within_tolerance(
            cumulative_count, len(seen_ids)
        )

    start, end = date(2024, 2, 1), date(2024, 2, 29)
    february_df = distinct_ids_between(
        spark.read.parquet(str(tmp_path / "daily_id_sketches")), start, end
    )
    assert is_within_tolerance(
        february_df.first().students,
        len({key for day, ids in daily_ids if start <= day <= end for key in ids}),
    )


def test_frequent_keys_match_exact_counts_at_half_percent_threshold(spark, data_dir):
    expected = []
    for field in ("id", "room"):
        counts = Counter(
            query_duckdb_rows(
                f"SELECT {field} FROM student_feed WHERE {field} IS NOT NULL", data_dir
            )
        )
        total = counts.total()
        expected += [
            (field, value, count)
            for (value,), count in counts.items()
            if 200 * count >= total
        ]
    assert sorted_rows(estimates.frequent_feed_keys(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("is_frequent", ["id < 200", "id % 200 = 0"])
def test_finds_frequent_value_exactly_at_threshold(spark, is_frequent):
    df = spark.range(40_000, numPartitions=16).selectExpr(
        f"if({is_frequent}, 'often', string(id)) AS value"
    )
    assert rows_of(find_frequent_values(df, "value")) == [("often", 200)]


def test_id_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    stored_ids = {
        key for (key,) in query_duckdb_rows("SELECT id FROM student", data_dir)
    }
    incoming_counts = query_duckdb_rows(
        f"WITH {FEED_TABLES} SELECT id, count(*) FROM valid_student GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    probe_results = sorted_rows(
        estimates.known_id_screen(spark, data_dir, str(tmp_path))
    )
    assert [row[:2] for row in probe_results] == incoming_counts
    assert all(
        maybe_stored for key, _, maybe_stored in probe_results if key in stored_ids
    )
    new_id_flags = [
        maybe_stored for key, _, maybe_stored in probe_results if key not in stored_ids
    ]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 5
    assert (
        sum(path.stat().st_size for path in list_data_files(tmp_path))
        <= 3 * len(stored_ids) + 4096
    )


def test_sample_contains_about_ten_percent_of_rooms_with_all_their_students(
    spark, data_dir, tmp_path
):
    all_rooms = query_duckdb_rows(ROOM_OCCUPANCY, data_dir)
    sampled_rooms = rows_of(
        estimates.sample_rooms_with_students(spark, data_dir, out_dir=str(tmp_path))
    )
    assert set(sampled_rooms) <= set(all_rooms)
    assert (
        abs(len(sampled_rooms) - len(all_rooms) / 10)
        <= 1.5 * math.sqrt(len(all_rooms)) + 1
    )
    sampled_students = rows_of(Snapshot(spark, str(tmp_path / "sample")).students)
    assert len(sampled_students) == sum(
        student_count for _, _, student_count in sampled_rooms
    )
    assert set(sampled_students) <= set(
        query_duckdb_rows("SELECT birthday, id, name, room, sex FROM student", data_dir)
    )


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    variants = [
        (snapshot.rooms, 1),
        (snapshot.rooms.repartition(5), 1),
        (snapshot.rooms, 2),
    ]
    baseline_df, shuffled_df, reseeded_df = (
        sample_rooms(rooms_df, snapshot.students, 0.1, seed)[0]
        for rooms_df, seed in variants
    )
    assert (
        sorted_rows(baseline_df) == sorted_rows(shuffled_df) != sorted_rows(reseeded_df)
    )
