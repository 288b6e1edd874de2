"""Tests for each load strategy's stored rows, reported outcomes and idempotency.

All records and malformed files are synthetic.
"""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from bunkhouse.jobs.common import get_or_create_database, cast_decimals_to_double
from bunkhouse.jobs.common_sql import FILE_TABLES
from bunkhouse.jobs.reports_sql import ROOM_SUMMARY
from bunkhouse.loading.all_or_nothing import load_all_or_nothing
from bunkhouse.loading.daily import load_daily
from bunkhouse.loading.first_wins import LoadBatch, load, with_outcome
from bunkhouse.loading.keys import doubtful_keys
from bunkhouse.loading.stored_summary import MaterializedSummary
from bunkhouse.loading.upsert import upsert_feed
from bunkhouse.operators.checks import restore_raw, compact_raw
from bunkhouse.plans.summary import SUMMARY_COLUMNS
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from tests.comparing import (
    assert_matches_sql,
    list_data_files,
    query_duckdb_rows,
    rows_of,
    sorted_rows,
)
from tests.snapshots import (
    EXAMPLE_ROOMS,
    EXAMPLE_STUDENTS,
    make_feed_row,
    make_file_rows,
    create_table_df,
    make_student_record,
)

UNKNOWN_ROOM = 99


@pytest.fixture
def house(spark, database):
    """Return a database seeded with rooms 1 to 5 and students 1 to 7."""
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    database.append(STUDENT, create_table_df(spark, "student", EXAMPLE_STUDENTS))
    return database


def get_new_students(database):
    return sorted_rows(database.read(STUDENT).where("id > 7"), "id", "room")


def test_standard_load_reports_every_record_and_is_idempotent(spark, house):
    cases = [
        (make_student_record(1, UNKNOWN_ROOM), "stored"),
        (make_student_record(1, 1, name=None), "invalid"),
        (make_student_record(10, UNKNOWN_ROOM), "unknown_room"),
        (make_student_record("010", 2), "inserted"),
        (make_student_record(10, 3), "duplicate"),
        (make_student_record(10, UNKNOWN_ROOM), "duplicate"),
    ]
    files = make_file_rows([record for record, _ in cases], "[", [])
    batch = LoadBatch.of_files(STUDENT, create_table_df(spark, "student_files", files))
    result = load(house, batch)
    ordered_df = result.records.orderBy("file_id", "record_no")
    assert rows_of(ordered_df, "outcome") == [
        *((outcome,) for _, outcome in cases),
        ("unreadable",),
    ]
    assert sorted_rows(
        result.quarantine, "file_id", "record_no", "raw.room", "violations"
    ) == [
        (1, 2, "1", [("name", "null")]),
        (1, 3, str(UNKNOWN_ROOM), None),
        (2, None, None, None),
    ]
    assert load(house, batch).inserted.isEmpty()
    assert get_new_students(house) == [(10, 2)] and house.read(STUDENT).count() == 8


def test_validates_small_batch_against_tables_too_large_to_broadcast(
    strained, tmp_path
):
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", "10kb")
    database = get_or_create_database(strained, str(tmp_path))
    large_df = strained.range(50_000).selectExpr("id", "'' AS name")
    database.append(ROOM, large_df)
    database.append(
        STUDENT,
        large_df.selectExpr(
            "*", "TIMESTAMP_NTZ'2001-02-03' AS birthday", "id AS room", "'F' AS sex"
        ),
    )
    feed_rows = [
        make_feed_row(seq, make_student_record(*keys))
        for seq, keys in enumerate([(7, -1), (-7, -1), (-7, 49_999)])
    ]
    result = load(
        database,
        LoadBatch.of_feed(
            STUDENT, create_table_df(strained, "student_feed", feed_rows)
        ),
    )
    assert sorted_rows(result.records, "seq", "outcome") == [
        (0, "stored"),
        (1, "unknown_room"),
        (2, "inserted"),
    ]


def simulate_sequential_load(data_dir):
    """Return each file's load result and each student's room by processing the records sequentially in Python."""
    stored = {"room": dict(query_duckdb_rows("SELECT id, id FROM room", data_dir))}
    stored["student"] = dict(
        query_duckdb_rows("SELECT id, room FROM student", data_dir)
    )
    file_results = []
    for table, room_col in (("room", "id"), ("student", "room")):
        query = f"""
            WITH {FILE_TABLES}
            SELECT file_id, file_id IN (SELECT file_id FROM {table}_readable),
                   (SELECT list([valid::INT, id, {room_col}] ORDER BY record_no) FROM {table}_records r
                    WHERE r.file_id = f.file_id)
            FROM {table}_files f ORDER BY file_id"""
        for file_id, readable, records in query_duckdb_rows(query, data_dir):
            status = "loaded" if readable else "unreadable"
            failed_record_no = None
            inserted = 0
            skipped = 0
            for record_no, (valid, key, room_id) in enumerate(records or [], start=1):
                if valid and key in stored[table]:
                    skipped += 1
                elif valid and (table == "room" or room_id in stored["room"]):
                    stored[table][key] = room_id
                    inserted += 1
                else:
                    status = "unknown_room" if valid else "invalid"
                    failed_record_no = record_no
                    break
            file_results.append(
                (table, file_id, status, failed_record_no, inserted, skipped)
            )
    return file_results, sorted(stored["student"].items())


def test_rejected_file_inserts_nothing_and_logs_all_bad_records(spark, house):
    rejected = [
        make_student_record(10, 1),
        make_student_record(11, 1, sex="female"),
        make_student_record(12, UNKNOWN_ROOM),
    ]
    accepted = [
        make_student_record(10, 2),
        make_student_record(10, UNKNOWN_ROOM),
        make_student_record(1, UNKNOWN_ROOM),
    ]
    file_status_df = load_all_or_nothing(
        house,
        STUDENT,
        create_table_df(spark, "student_files", make_file_rows(rejected, accepted)),
    )
    assert sorted_rows(file_status_df) == [
        (1, "rejected", 3, 2, 0),
        (2, "accepted", 3, 0, 1),
    ]
    assert get_new_students(house) == [(10, 2)]
    bad_records_df = spark.read.parquet(house.log_path("bad_student_records"))
    assert sorted_rows(bad_records_df, "record_no", "raw.id", "violations") == [
        (2, "11", [("sex", "length")]),
        (3, "12", [("room", "foreign_key")]),
    ]


def test_daily_load_inserts_pending_student_when_room_arrives(spark, house):
    students = [
        make_feed_row(1, make_student_record(10, 6)),
        make_feed_row(2, make_student_record(11, UNKNOWN_ROOM)),
    ]
    students.append(make_feed_row(3, make_student_record(1, UNKNOWN_ROOM)))
    first_run = load_daily(
        house,
        create_table_df(spark, "room_feed", []),
        create_table_df(spark, "student_feed", students),
    )
    assert first_run.inserted.isEmpty() and sorted_rows(first_run.waiting, "id") == [
        (10,),
        (11,),
    ]

    rooms_df = create_table_df(
        spark, "room_feed", [make_feed_row(1, {"id": 6, "name": "Late"}, hours=50)]
    )
    second_run = load_daily(
        house, rooms_df, create_table_df(spark, "student_feed", []), first_run.waiting
    )
    assert rows_of(second_run.inserted, "id", "load_date", "waited_days") == [
        (10, date(2024, 2, 27), 2)
    ]
    assert rows_of(second_run.waiting, "id") == [(11,)] and get_new_students(house) == [
        (10, 6)
    ]


def test_upsert_feed_is_idempotent(spark, house):
    feed_rows = [
        make_feed_row(1, make_student_record(1, 2), hours=5, sent_hours=5),
        make_feed_row(2, make_student_record(1, 3), hours=6, sent_hours=4),
        make_feed_row(3, make_student_record(1, UNKNOWN_ROOM), hours=7),
        make_feed_row(4, make_student_record(10, 1)),
    ]
    feed_df = create_table_df(spark, "student_feed", feed_rows)
    changes_df = upsert_feed(house, STUDENT, feed_df)
    assert sorted_rows(changes_df, "id", "room", "action") == [
        (1, 2, "updated"),
        (10, 1, "inserted"),
    ]
    rejected_df = spark.read.parquet(house.log_path("refused_student_records"))
    assert rows_of(rejected_df, "seq", "outcome") == [(3, "unknown_room")]

    files_before = list_data_files(house.folder(STUDENT))
    assert (
        upsert_feed(house, STUDENT, feed_df).isEmpty()
        and list_data_files(house.folder(STUDENT)) == files_before
    )


def test_incremental_summary_matches_full_recompute(spark, awkward_dir, tmp_path):
    rooms_df = Snapshot(spark, awkward_dir).rooms
    students_df = Snapshot(spark, awkward_dir).students
    summary = MaterializedSummary(
        str(tmp_path),
        rooms_df.where("id < 5"),
        students_df.where("id < 10"),
        SNAPSHOT_DATE,
    )
    summary.add_students(0, students_df.where("id BETWEEN 10 AND 80"))
    summary.add_students(0, students_df.where("id BETWEEN 10 AND 80"))
    summary.add_rooms(1, rooms_df.where("id >= 5"))
    summary.add_students(2, students_df.where("id > 80"))
    assert_matches_sql(
        cast_decimals_to_double(summary.read().select(*SUMMARY_COLUMNS)),
        ROOM_SUMMARY,
        awkward_dir,
    )
    assert all(str(tmp_path) in path for path in summary.read().inputFiles())


def test_prefiltering_conflict_candidate_keys_preserves_outcomes(spark, house):
    keys = [
        (1, 1),
        (10, UNKNOWN_ROOM),
        (10, 2),
        (11, 2),
        (11, 3),
        (12, UNKNOWN_ROOM),
        (13, 1),
        (14, "x"),
        (14, 1),
    ]
    files = make_file_rows([make_student_record(*pair) for pair in keys], "[")
    batch = LoadBatch.of_files(STUDENT, create_table_df(spark, "student_files", files))
    checked_df = batch.checked().localCheckpoint()
    tables = (house.read(STUDENT), house.read(ROOM))
    with doubtful_keys(
        checked_df.where("valid"), STUDENT, *tables, batch.order
    ) as candidate_keys_df:
        assert sorted_rows(candidate_keys_df) == [(1,), (10,), (11,), (12,)]
        prefiltered_df, baseline_df = (
            with_outcome(checked_df, batch, *tables, keys_df)
            for keys_df in (candidate_keys_df, None)
        )
        assert sorted_rows(prefiltered_df) == sorted_rows(baseline_df)


def test_compact_raw_drops_redundant_values_and_round_trips(spark):
    records = [
        make_student_record("007", 2, sex=""),
        make_student_record(None, "x", birthday="2001-02-03 00:00:00"),
    ]
    checked_df = LoadBatch.of_files(
        STUDENT, create_table_df(spark, "student_files", make_file_rows(records))
    ).checked()
    compacted_df = compact_raw(checked_df, STUDENT)
    assert rows_of(compacted_df, "raw.*") == [
        ("2001-02-03", "007", None, None, ""),
        (None, None, None, "x", None),
    ]
    assert rows_of(restore_raw(compacted_df, STUDENT)) == rows_of(checked_df)


def test_tables_use_zstd_compression(house):
    file_metadata = [
        pq.read_metadata(path) for path in list_data_files(house.folder(STUDENT))
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
