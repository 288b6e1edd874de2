"""Tests for the data shuffled during file-level validation. All records are synthetic."""

from bunkhouse.loading.all_or_nothing import load_all_or_nothing
from bunkhouse.operators.picking import first_per_key
from bunkhouse.schema import ROOM, STUDENT
from tests.comparing import rows_of, sorted_rows
from tests.snapshots import (
    EXAMPLE_ROOMS,
    make_file_rows,
    create_table_df,
    make_student_record,
)


def test_raw_fields_are_shuffled_only_for_records_with_unknown_room(
    spark, database, monkeypatch
):
    shuffled_raw_rows = []

    def first_per_key_spy(df, keys, order):
        shuffled_raw_rows.extend(rows_of(df.where("raw IS NOT NULL"), "id", "raw.room"))
        return first_per_key(df, keys, order)

    monkeypatch.setattr(
        "bunkhouse.loading.all_or_nothing.first_per_key", first_per_key_spy
    )
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    files = make_file_rows(
        [make_student_record(1, 1), make_student_record(1, 99)],
        [make_student_record(2, 99), make_student_record(2, 1)],
    )
    file_status_df = load_all_or_nothing(
        database, STUDENT, create_table_df(spark, "student_files", files)
    )
    assert sorted_rows(file_status_df, "file_id", "status") == [
        (1, "accepted"),
        (2, "rejected"),
    ]
    assert sorted(shuffled_raw_rows) == [(1, "99"), (2, "99")]
