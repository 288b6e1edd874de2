"""Test analysis and audit jobs against hand-computed results on small synthetic datasets."""

from datetime import date, datetime, timedelta

import pytest

from bunkhouse.jobs.catalog import JOBS
from bunkhouse.plans.consistency import reconcile_tables
from bunkhouse.schema import ROOM
from tests.comparing import rows_of, sorted_rows
from tests.snapshots import (
    EXAMPLE_ROOMS,
    EXAMPLE_STUDENTS,
    START_TIME,
    make_feed_row,
    create_table_df,
    make_student_record,
    write_snapshot,
)

# Student 1 moves to room 2, is resent with the same room, and returns to room 1.
# The events are out of order: the last one arrives first.
ROOM_CHANGE_ROWS = [
    make_feed_row(1, make_student_record(1, 1), hours=50, sent_hours=49),
    make_feed_row(2, make_student_record(1, 2), hours=60, sent_hours=1),
    make_feed_row(3, make_student_record(1, 2), hours=61, sent_hours=30),
    make_feed_row(4, make_student_record(9, 2), hours=62),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: sorted_rows(
        JOBS[job_name](spark, write_snapshot(tmp_path, **tables))
    )


def roommates(room, ages, sexes="F" * 9):
    return [
        (10 * room + n, datetime(2024 - age, 1, 1), "Name", room, sexes[n])
        for n, age in enumerate(ages)
    ]


def after(hours):
    return START_TIME + timedelta(hours=hours)


def test_stored_table_audit_detects_every_violation_type(run):
    birthday = datetime(2001, 2, 3)
    rooms = [(1, "A"), (1, "B"), (2, None), (3, "x" * 256), (4, " "), (5, "")]
    students = [(1, birthday, "A", 1, "F")] * 3 + [
        (2, None, "A", 1, "M"),
        (3, birthday, "A", 1, "FF"),
        (4, birthday, "", 1, "F"),
    ]
    students += [
        (5, birthday, "A", 9, "f"),
        (6, datetime(2024, 3, 10, 0, 0, 1), "x" * 256, 1, "F"),
    ]
    assert run("stored_table_audit", room=rooms, student=students) == [
        *(
            ("room", "blank_name", 2, 4),
            ("room", "null_field", 1, 2),
            ("room", "repeated_id", 2, 1),
        ),
        *(
            ("room", "too_long", 1, 3),
            ("student", "blank_name", 1, 4),
            ("student", "future_birthday", 1, 6),
        ),
        *(
            ("student", "null_field", 1, 2),
            ("student", "other_sex", 2, 3),
            ("student", "repeated_id", 3, 1),
        ),
        *(("student", "too_long", 2, 3), ("student", "unknown_room", 1, 5)),
    ]


def test_reconciliation_counts_changed_missing_and_extra_rows(spark):
    modified_rooms = [
        EXAMPLE_ROOMS[0],
        *((room, "Altered") for room in (2, 3, 4, 8, 9)),
    ]
    result = reconcile_tables(
        create_table_df(spark, "room", EXAMPLE_ROOMS),
        create_table_df(spark, "room", modified_rooms),
        ROOM,
    )
    assert rows_of(result, "equal", "changed", "missing", "extra") == [(1, 3, 1, 2)]


def test_roommate_age_gaps(run):
    # The pairwise age gaps are 0, 365, 365, 366, 366 and 1 days.
    students = [
        (n, datetime(2001, 1, 1) + timedelta(days), "A", 1, "F")
        for n, days in enumerate([0, 0.9, 365, 366])
    ]
    assert run("roommate_age_gaps", student=students + roommates(2, [20])) == [
        (1, 6, 4, 1463 / 6)
    ]


def test_room_rankings(run):
    assert run("room_rankings", room=EXAMPLE_ROOMS, student=EXAMPLE_STUDENTS) == [
        (1, 2, 24.0, 0.08, 1, 4, 2),
        (2, 2, 22.5, 0.0, 1, 2, 3),
        (4, 1, 23.0, 0.0, 4, 3, 3),
        (5, 2, 9.0, 21.26, 1, 1, 1),
    ]


def test_age_outliers_in_rooms(run):
    students = (
        roommates(1, [9, 20, 21, 31])
        + roommates(2, [20, 20, 30])
        + roommates(3, [20, 90])
    )
    assert run("age_outliers_in_rooms", student=students) == [
        (10, 1, 9, 20.5),
        (13, 1, 31, 20.5),
    ]


def test_mixed_room_minorities(run):
    students = (
        roommates(1, [20] * 3, "FMM")
        + roommates(2, [20] * 2, "fF")
        + roommates(3, [20] * 2, "MM")
    )
    assert run("mixed_room_minorities", student=students) == [
        (10, 1, "F", "M", 2),
        (20, 2, "f", "F", 1),
    ]


def test_student_room_history(run):
    assert run(
        "student_room_history",
        student=EXAMPLE_STUDENTS[:2],
        student_feed=ROOM_CHANGE_ROWS * 2,
    ) == [
        (1, 1, 1, None, after(1)),
        (1, 2, 2, after(1), after(49)),
        (1, 3, 1, after(49), None),
        (2, 1, 1, None, None),
        (9, 1, 2, after(62), None),
    ]


def test_occupancy_over_time(run):
    first_day = date(2024, 2, 25)
    third_day = date(2024, 2, 27)
    assert run(
        "occupancy_over_time",
        student=EXAMPLE_STUDENTS[:3],
        student_feed=ROOM_CHANGE_ROWS,
    ) == [
        (1, first_day, 0, 1, 1),
        (1, third_day, 1, 0, 2),
        (2, first_day, 1, 0, 2),
        (2, third_day, 1, 1, 2),
    ]


def test_feed_field_profile(run):
    feed = [
        make_feed_row(seq, {"id": None, "name": name})
        for seq, name in enumerate(["b", "a", "b", "a", " ", "🏠🏠", None])
    ]
    assert run("feed_field_profile", room_feed=feed + feed[:1])[:2] == [
        ("room", "id", 7, 7, 0, 0, None, None, None),
        ("room", "name", 7, 1, 1, 4, 2, "a", 2),
    ]


def test_birthday_spikes(run):
    # With one other birthday in the surrounding window, the spike threshold is 3 * (1 + 1 / 60).
    # Six students on the same date reach it; three do not.
    day_offsets = [0] * 6 + [30] + [100] * 3 + [130]
    students = [
        (n, datetime(2000, 1, 1) + timedelta(offset), "A", 1, "F")
        for n, offset in enumerate(day_offsets)
    ]
    assert run("birthday_spikes", student=students) == [(date(2000, 1, 1), 6, 1 / 60)]
