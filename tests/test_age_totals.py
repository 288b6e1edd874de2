"""Tests for the totals by age and sex and their shuffle partitioning."""

import re
from datetime import date, datetime

from bunkhouse.plans.rooms import totals_by_age_and_sex
from tests.comparing import get_physical_plan, rows_of
from tests.snapshots import create_table_df

AS_OF = date(2024, 3, 10)


def test_counts_distinct_rooms_per_grouping_level(strained):
    student_attrs = [
        (2004, 1, "F"),
        (2004, 1, "F"),
        (2004, 1, "M"),
        (2003, 1, "F"),
        (2004, 2, "F"),
    ]
    students = [
        (n, datetime(year, 1, 1), "Name", room, sex)
        for n, (year, room, sex) in enumerate(student_attrs)
    ]
    assert sorted(
        rows_of(
            totals_by_age_and_sex(create_table_df(strained, "student", students), AS_OF)
        ),
        key=repr,
    ) == [
        *[("age", 20, None, 4, 2), ("age", 21, None, 1, 1)],
        *[
            ("age_sex", 20, "F", 3, 2),
            ("age_sex", 20, "M", 1, 1),
            ("age_sex", 21, "F", 1, 1),
        ],
        *[
            ("all", None, None, 5, 2),
            ("sex", None, "F", 4, 2),
            ("sex", None, "M", 1, 1),
        ],
    ]


def test_partition_count_scales_with_input_size(spark):
    def get_partition_count(num_rows):
        students = spark.range(num_rows).selectExpr(
            "id AS room", "TIMESTAMP_NTZ'2004-01-01' AS birthday", "'F' AS sex"
        )
        plan = get_physical_plan(totals_by_age_and_sex(students, AS_OF))
        return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))

    assert get_partition_count(10**9) >= 9 * get_partition_count(10**8)
