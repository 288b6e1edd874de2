"""Test that streaming results match sequential processing regardless of micro-batch boundaries or restarts."""

import json
import os
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from bunkhouse.jobs.common_sql import FEED_TABLES
from bunkhouse.plans.reports import rank_age_reports
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.snapshot import SNAPSHOT_DATE
from bunkhouse.streaming.base import read_feed_stream
from bunkhouse.streaming.resends import ResentIdsJob
from bunkhouse.streaming.services import (
    build_live_reports,
    room_files,
    student_feed,
    student_files,
)
from tests.comparing import query_duckdb_rows, rows_of, sorted_rows
from tests.snapshots import (
    EXAMPLE_ROOMS,
    make_feed_row,
    create_table_df,
    make_student_record,
    write_table,
)


def write_input_file(input_dir, table_name, rows):
    write_table(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
    )


def run_until_failure(job, failure_context):
    with failure_context, pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up()


def make_room_feed_row(seq, room_id, name="Room", **time_kwargs):
    return make_feed_row(seq, {"id": room_id, "name": name}, **time_kwargs)


def replay_feed_sequentially(data_dir):
    """Replay the feed in sequence order and return each student's room and the mixed-sex room alerts."""
    room_ids = {room for (room,) in query_duckdb_rows("SELECT id FROM room", data_dir)}
    room_by_student = {}
    sexes_by_room = defaultdict(set)
    alerts = []
    for student_id, room, sex in query_duckdb_rows(
        "SELECT id, room, sex FROM student", data_dir
    ):
        room_by_student[student_id] = room
        sexes_by_room[room].add(sex)
    query = f"WITH {FEED_TABLES} SELECT room, seq, id, sex, received_at FROM valid_student ORDER BY seq"
    for room, seq, student_id, sex, received_at in query_duckdb_rows(query, data_dir):
        if room in room_ids and student_id not in room_by_student:
            if len(sexes_by_room[room]) == 1 and sex not in sexes_by_room[room]:
                alerts.append((room, seq, student_id, sex, received_at))
            room_by_student[student_id] = room
            sexes_by_room[room].add(sex)
    return room_by_student, alerts


def test_live_reports_include_late_arriving_rooms(spark, database, tmp_path):
    input_dir = tmp_path / "inbox"
    write_input_file(
        input_dir, "student_feed", [make_feed_row(1, make_student_record(1, 2))]
    )
    stream = student_feed(database, str(input_dir), str(tmp_path), SNAPSHOT_DATE)
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS[:2]))
    stream.catch_up()
    live_reports = build_live_reports(database, str(tmp_path), SNAPSHOT_DATE)
    assert rows_of(live_reports.occupancy.read()) == [
        (1, "Room #1", 0),
        (2, "Room #2", 1),
    ]
    rankings = sorted_rows(
        live_reports.age_reports.read(), "report", "place", "id", "value"
    )
    assert rankings == [(2, 1, 2, 23), (2, 2, 1, None), (3, 1, 2, 0)]


def test_file_stream_loads_incrementally_and_continues_after_malformed_file(
    spark, database, tmp_path
):
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The truncated file is synthetic.
    batches = [
        {
            "1.json": json.dumps(
                [make_student_record(1, 1), make_student_record(2, 99)]
            ),
            "2.json": '[{"id": 3',
        },
        {"3.json": json.dumps([make_student_record(1, 2), make_student_record(2, 2)])},
    ]
    for batch in batches:
        for name, body in batch.items():
            (input_dir / name).write_text(body)
        job = student_files(database, str(input_dir), str(tmp_path))
        job.catch_up()
    assert sorted_rows(database.read(STUDENT), "id", "room") == [(1, 1), (2, 2)]
    quarantined = sorted_rows(job.ledger().quarantine, "file_id", "outcome")
    assert quarantined == [
        (f"file:{input_dir}/1.json", "unknown_room"),
        (f"file:{input_dir}/2.json", "unreadable"),
    ]


def test_empty_file_is_quarantined_once(database, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, body in (("1.json", ""), ("2.json", "[]"), ("3.json", "")):
        (input_dir / name).write_text(body)
        job = room_files(database, str(input_dir), str(tmp_path))
        job.catch_up()
    quarantined = sorted_rows(job.ledger().quarantine, "file_id", "outcome")
    assert quarantined == [
        (f"file:{input_dir}/1.json", "unreadable"),
        (f"file:{input_dir}/3.json", "unreadable"),
    ]


@pytest.mark.parametrize("cuts", [[0, 7], [0, 3, 4, 7]])
def test_late_duplicates_are_counted_regardless_of_batch_boundaries(
    spark, tmp_path, cuts
):
    input_dir = tmp_path / "inbox"
    duplicate_row = make_feed_row(1, make_student_record(4, 1), hours=24)
    feed = [
        *[duplicate_row] * 3,
        make_feed_row(2, make_student_record(5, 1), hours=2000),
        *[duplicate_row] * 3,
    ]
    for start, stop in pairwise(cuts):
        write_input_file(input_dir, "student_feed", feed[start:stop])
        job = ResentIdsJob(
            read_feed_stream(spark, str(input_dir), STUDENT), str(tmp_path)
        )
        job.catch_up()
    assert rows_of(job.read()) == [(date(2024, 2, 26), "4", 6)]
