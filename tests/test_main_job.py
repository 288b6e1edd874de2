"""End-to-end tests for the main job and CLI, from JSON input files to exported reports."""

import json
from datetime import date
from functools import partial
from pathlib import Path
from xml.etree import ElementTree

import pytest

from bunkhouse.cli import main
from bunkhouse.jobs.main_job import load_and_report
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.storage.database import Database
from bunkhouse.streaming import services
from tests.comparing import list_data_files, sorted_rows
from tests.snapshots import (
    EXAMPLE_ROOMS,
    EXAMPLE_STUDENTS,
    SCHEMAS,
    make_feed_row,
    create_table_df,
    make_student_record,
    write_table,
)
from tests.stops import Stopped, inject_failure

ROOM_NAMES = dict(EXAMPLE_ROOMS)
EXPECTED_REPORTS = [
    [
        {"id": room_id, "name": ROOM_NAMES[room_id], column: value}
        for room_id, value in values.items()
    ]
    for column, values in [
        ("count", {1: 2, 2: 2, 3: 0, 4: 1, 5: 2}),
        ("average_age", {5: 9.0, 2: 22.5, 4: 23.0, 1: 24.0, 3: None}),
        ("age_difference", {5: 21.26, 1: 0.08, 2: 0.0, 4: 0.0}),
    ]
] + [[{"id": 1, "name": "Room #1"}, {"id": 5, "name": "Room #5"}]]


@pytest.fixture
def inputs(tmp_path):
    """Write a student file and a room file, each ending with a duplicate ID, and return their paths."""
    students = [
        dict(zip(SCHEMAS["student"].names, row)) for row in EXAMPLE_STUDENTS
    ] + [make_student_record(1, 999)]
    rooms = [
        {"id": room_id, "name": name}
        for room_id, name in [*EXAMPLE_ROOMS, (1, "Duplicate")]
    ]
    paths = tmp_path / "students.json", tmp_path / "rooms.json"
    for path, records in zip(paths, (students, rooms)):
        path.write_text(json.dumps(records, indent=4, default=str))
    return [str(path) for path in paths]


@pytest.fixture
def run(inputs, database, tmp_path):
    return partial(
        load_and_report,
        *inputs,
        database=database,
        out_dir=str(tmp_path),
        as_of=date(2024, 3, 10),
    )


@pytest.fixture
def where(database):
    """Return the CLI arguments that select the test database."""
    return ["--database", database.name, "--location", database.location]


def read_json_outputs(out_dir):
    report_dirs = sorted(out_dir.glob("output_*"))
    return [
        [
            row
            for path in list_data_files(report_dir)
            for row in json.loads(path.read_bytes())
        ]
        for report_dir in report_dirs
    ]


def test_json_pipeline_writes_expected_reports_and_is_idempotent(
    run, database, tmp_path
):
    run("json")
    assert read_json_outputs(tmp_path) == EXPECTED_REPORTS
    second_run = run("json")
    assert (
        read_json_outputs(tmp_path) == EXPECTED_REPORTS
        and sorted_rows(database.read(ROOM)) == EXAMPLE_ROOMS
    )
    assert sorted_rows(second_run.students.counts()) == [("stored", 8)]


def test_xml_keeps_two_decimals_and_writes_null_as_none(run, tmp_path):
    run("xml")
    (average_age_path,) = list_data_files(tmp_path / "output_2")
    ages = [
        element.text
        for element in ElementTree.parse(average_age_path).iterfind("row/average_age")
    ]
    assert ages == ["9.00", "22.50", "23.00", "24.00", "None"]


@pytest.mark.parametrize(
    ("step", "call", "after"),
    [("append", 1, True), ("append", 2, False), ("append", 2, True)],
)
def test_restart_after_failure_matches_uninterrupted_run(
    run, database, tmp_path, step, call, after
):
    with inject_failure(Database, step, call, after), pytest.raises(Stopped):
        run("json")
    run("json")
    assert read_json_outputs(tmp_path) == EXPECTED_REPORTS
    assert (
        sorted_rows(database.read(STUDENT), *SCHEMAS["student"].names)
        == EXAMPLE_STUDENTS
    )


def test_failure_during_existing_table_rewrite_loses_no_data(
    spark, run, database, tmp_path
):
    database.append(STUDENT, create_table_df(spark, "student", EXAMPLE_STUDENTS[:2]))
    with inject_failure(Database, "rewrite"), pytest.raises(Stopped):
        run("json")
    run("json")
    assert read_json_outputs(tmp_path) == EXPECTED_REPORTS


def test_strict_mode_fails_on_invalid_input_and_preserves_existing_reports(
    inputs, where, database, tmp_path
):
    command = [
        "run",
        *inputs,
        "json",
        *where,
        "--out-dir",
        str(tmp_path),
        "--as-of",
        "2024-03-10",
        "--mode",
        "strict",
    ]
    main(command)
    # The invalid record and the truncated file are synthetic.
    body = json.dumps(
        [
            make_student_record(10, 1),
            make_student_record(11, 99),
            make_student_record(12, 1),
        ]
    )
    for invalid_body, error_pattern in (
        (body[:-9], "students.json: unreadable"),
        (body, "record 2: unknown_room .*Student 11"),
    ):
        Path(inputs[0]).write_text(invalid_body)
        with pytest.raises(SystemExit, match=error_pattern):
            main(command)
    assert read_json_outputs(tmp_path) == EXPECTED_REPORTS and sorted_rows(
        database.read(STUDENT).where("id > 7"), "id"
    ) == [(10,)]


@pytest.mark.parametrize(
    ("mode", "status", "students"),
    [("until_error", "invalid", 1), ("all_or_nothing", "rejected", 0)],
)
def test_mode_selects_per_file_loader(run, inputs, database, mode, status, students):
    Path(inputs[0]).write_text(
        json.dumps(
            [
                make_student_record(10, 1),
                make_student_record("x", 1),
                make_student_record(12, 1),
            ]
        )
    )
    assert sorted_rows(run("json", mode=mode).students.counts()) == [(status, 1)]
    assert database.read(STUDENT).count() == students


def test_unknown_output_format_fails_before_loading(run, database):
    with pytest.raises(ValueError, match="Unknown output format 'csv'"):
        run("csv")
    assert database.read(ROOM).isEmpty()


def test_run_command_defaults_to_today_and_accepts_sql_file(
    inputs, where, tmp_path, capsys
):
    start_date = date.today()
    sql_path = tmp_path / "mine.sql"
    sql_path.write_text(
        "SELECT report_date() AS day, count(*) AS students FROM student"
    )
    main(
        [
            "run",
            *inputs,
            "json",
            *where,
            "--out-dir",
            str(tmp_path),
            "--sql-file",
            str(sql_path),
        ]
    )
    run_summary = json.loads(capsys.readouterr().out)
    assert start_date <= date.fromisoformat(run_summary["report_date"]) <= date.today()
    assert run_summary["students"] == {"duplicate": 1, "inserted": 7}
    assert read_json_outputs(tmp_path) == [
        [{"day": run_summary["report_date"], "students": 7}]
    ]


def test_watch_and_compact_commands(where, database, tmp_path):
    rooms_dir = tmp_path / "rooms"
    feed_dir = tmp_path / "feed"
    out_dir_args = ["--out-dir", str(tmp_path)]
    rooms_dir.mkdir()
    (rooms_dir / "1.json").write_text('[{"id": 1, "name": "Attic"}]')
    main(["watch", "room_files", str(rooms_dir), *where, *out_dir_args])
    for seq in (1, 2):
        write_table(
            feed_dir / f"{seq}.parquet",
            "student_feed",
            [make_feed_row(seq, make_student_record(seq, 1))],
        )
        main(
            [
                "watch",
                "student_feed",
                str(feed_dir),
                "--as-of",
                "2024-03-10",
                *where,
                *out_dir_args,
            ]
        )
    main(["compact", *where])
    main(["compact", *where, "--table", "room", "--by", "name"])
    assert (
        database.folder(ROOM).endswith("by_name") and database.read(ROOM).count() == 1
    )
    assert sorted_rows(database.read(STUDENT), "id", "room") == [(1, 1), (2, 1)]
    assert len(list_data_files(database.folder(STUDENT))) == 1


@pytest.mark.parametrize(
    "stream", ["hourly_intake", "resent_ids", "awaited_rooms", "room_updates"]
)
def test_stream_starts_with_empty_source_directory(where, database, tmp_path, stream):
    (tmp_path / "inbox").mkdir()
    source_dirs = [str(tmp_path / "inbox")] * (2 if stream == "awaited_rooms" else 1)
    main(["watch", stream, *source_dirs, *where, "--out-dir", str(tmp_path)])
    assert (
        getattr(services, stream)(database, *source_dirs, str(tmp_path))
        .read()
        .isEmpty()
    )


def test_job_command_forwards_options_and_writes_result(spark, sample_dir, tmp_path):
    main(
        [
            "job",
            "student_ages",
            sample_dir,
            "--as-of",
            "1800-01-01",
            "--out-dir",
            str(tmp_path),
        ]
    )
    ages_df = spark.read.parquet(str(tmp_path / "student_ages"))
    assert not ages_df.isEmpty() and ages_df.where("years >= 0").isEmpty()
