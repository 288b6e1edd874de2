"""Test the values, row order and physical plans of the standard reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from bunkhouse.jobs import reports as jobs
from bunkhouse.plans import reports
from bunkhouse.plans.rosters import paginate_rosters
from bunkhouse.plans.summary import summarize_rooms
from tests.comparing import list_data_files, get_physical_plan, rows_of, sorted_rows
from tests.snapshots import EXAMPLE_ROOMS, EXAMPLE_STUDENTS, create_table_df

AS_OF = date(2024, 3, 10)


def test_standard_reports_match_hand_computed_values(strained):
    rooms = create_table_df(strained, "room", EXAMPLE_ROOMS[::-1])
    students = create_table_df(strained, "student", EXAMPLE_STUDENTS)
    occupancy, youngest, widest_age_gap, mixed_sex = reports.standard_reports(
        rooms, students, AS_OF
    )
    assert rows_of(occupancy, "id", "count") == [(1, 2), (2, 2), (3, 0), (4, 1), (5, 2)]
    assert rows_of(youngest, "id", "average_age") == [
        (5, 9),
        (2, 22.5),
        (4, 23),
        (1, 24),
        (3, None),
    ]
    assert rows_of(widest_age_gap, "id", "age_difference") == [
        (5, Decimal("21.26")),
        (1, Decimal("0.08")),
        (2, 0),
        (4, 0),
    ]
    assert rows_of(mixed_sex) == [(1, "Room #1"), (5, "Room #5")]


def test_ties_after_rounding_are_broken_by_room_id(spark):
    rooms = create_table_df(
        spark, "room", [(1, "Gap of three days"), (2, "Gap of four days")]
    )
    room_day_pairs = [(1, 1), (1, 4), (2, 1), (2, 5)]
    students = [
        (i, datetime(2000, 1, day), "", room, "F")
        for i, (room, day) in enumerate(room_day_pairs)
    ]
    summary = summarize_rooms(rooms, create_table_df(spark, "student", students), AS_OF)
    assert rows_of(reports.widest_age_gap(summary, top=1), "id", "age_difference") == [
        (1, Decimal("0.01"))
    ]


@pytest.mark.parametrize(
    ("job", "student_columns"),
    [
        (jobs.room_occupancy, "room:bigint"),
        (jobs.youngest_rooms, "birthday:timestamp_ntz,room:bigint"),
        (jobs.widest_age_gap_rooms, "birthday:timestamp_ntz,room:bigint"),
        (jobs.mixed_sex_rooms, "room:bigint,sex:string"),
    ],
)
def test_report_prunes_columns_and_aggregates_students_before_join(
    strained, sample_dir, job, student_columns
):
    plan = get_physical_plan(job(strained, sample_dir))
    above_join, below_join = plan.split("SortMergeJoin")
    assert f"ReadSchema: struct<{student_columns}>" in below_join
    assert "partial_" in below_join and "Aggregate" not in above_join
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("job", [jobs.youngest_rooms, jobs.widest_age_gap_rooms])
def test_top_n_report_avoids_global_sort(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_backfill_overwrites_only_requested_date_partitions(
    spark, sample_dir, tmp_path
):
    jobs.monthly_report_backfill(spark, sample_dir, months=2, out_dir=str(tmp_path))
    february_dir, march_dir = (
        tmp_path / "age_reports" / f"report_date=2024-0{month}-01" for month in (2, 3)
    )
    files_before = list_data_files(february_dir), list_data_files(march_dir)
    rows_before = sorted_rows(spark.read.parquet(str(tmp_path / "age_reports")))

    jobs.monthly_report_backfill(spark, sample_dir, months=1, out_dir=str(tmp_path))
    assert (
        list_data_files(february_dir) == files_before[0]
        and list_data_files(march_dir) != files_before[1]
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "age_reports"))) == rows_before


def test_large_roster_is_paginated_in_id_order(strained):
    students = [
        (student_id, datetime(2000, 1, 1), "", 1, "F")
        for student_id in range(50, 0, -1)
    ]
    rooms = create_table_df(strained, "room", [(1, "Hall"), (2, "Empty")])
    pages = paginate_rosters(
        rooms, create_table_df(strained, "student", students), page_size=20
    )
    expected = [
        (1, 1, [*range(1, 21)]),
        (1, 2, [*range(21, 41)]),
        (1, 3, [*range(41, 51)]),
        (2, 1, []),
    ]
    assert sorted_rows(pages, "id", "page", "students.id") == expected
