"""Tests for running user-supplied SQL and exporting its results."""

from datetime import date

import pytest

from bunkhouse.jobs.scripts import export_custom_sql
from bunkhouse.plans.custom_sql import SqlRunner, StatementError
from bunkhouse.sources.sql_files import split_statements
from tests.comparing import list_data_files, rows_of, sorted_rows
from tests.snapshots import (
    EXAMPLE_ROOMS,
    EXAMPLE_STUDENTS,
    create_table_df,
    write_snapshot,
)

FAILING_QUERIES = ["SELEKT 1", "SELECT absent FROM room", "SELECT int(name) FROM room"]


@pytest.fixture
def workspace(strained):
    rooms = create_table_df(strained, "room", EXAMPLE_ROOMS)
    students = create_table_df(strained, "student", EXAMPLE_STUDENTS)
    return SqlRunner(rooms, students, date(2024, 3, 10))


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT 'a;b', 'it\\'s;' AS `c;d`; ;\n-- it's; a note\n;SELECT /* ; */ 2 -- last; one"
    assert split_statements(script) == [
        "SELECT 'a;b', 'it\\'s;' AS `c;d`",
        "SELECT /* ; */ 2 -- last; one",
    ]


def test_results_preserve_statement_order_row_order_and_column_names(workspace):
    age_query = "SELECT name, age_years(birthday) AS age FROM student WHERE room = 2 ORDER BY age DESC"
    results = workspace.run(
        ["SELECT id FROM room ORDER BY id DESC", " ", "-- nothing", age_query]
    )
    assert [(result.columns, rows_of(result)) for result in results] == [
        (["id"], [(5,), (4,), (3,), (2,), (1,)]),
        (["name", "age"], [("Birthday Today", 23), ("One Second Short", 22)]),
    ]


@pytest.mark.parametrize("failing", FAILING_QUERIES)
def test_batch_stops_at_first_failing_statement(workspace, strained, failing):
    with pytest.raises(StatementError) as exc_info:
        workspace.run(
            ["SELECT 1", "", failing, "CREATE TEMPORARY VIEW reached AS SELECT 1"]
        )
    assert (exc_info.value.number, exc_info.value.statement) == (2, failing)
    assert not strained.catalog.tableExists("reached")


@pytest.mark.parametrize("failing", FAILING_QUERIES)
def test_nothing_is_exported_if_a_statement_fails(workspace, tmp_path, failing):
    with pytest.raises(StatementError):
        workspace.export(["SELECT id FROM room", failing], str(tmp_path), "json")
    assert list_data_files(tmp_path) == []


@pytest.mark.parametrize("output_format", ["json", "xml", "jsonl"])
def test_exports_each_result_set_from_sql_file(strained, tmp_path, output_format):
    data_dir = write_snapshot(
        tmp_path / "data", room=EXAMPLE_ROOMS, student=EXAMPLE_STUDENTS
    )
    script = tmp_path / "mine.sql"
    script.write_text(
        "SELECT name FROM room WHERE id > 3 ORDER BY id DESC;\nSELECT count(student.id) FROM student;\n"
    )
    cells = export_custom_sql(
        strained, data_dir, str(script), output_format, out_dir=str(tmp_path)
    )
    assert sorted_rows(cells) == [
        (1, 1, "name", "Room #5"),
        (1, 2, "name", "Café <4> & co"),
        (2, 1, "count(id)", "7"),
    ]


@pytest.mark.parametrize("output_format", ["json", "xml"])
def test_duplicate_column_names_get_numeric_suffixes(spark, tmp_path, output_format):
    data_dir = write_snapshot(
        tmp_path / "data", room=EXAMPLE_ROOMS, student=EXAMPLE_STUDENTS
    )
    script = tmp_path / "mine.sql"
    script.write_text(
        "CREATE OR REPLACE TEMPORARY VIEW fifth AS SELECT * FROM student WHERE id = 5;"
        "SELECT *, 0 AS id_2, 1 AS `a b`, 2 AS A_B FROM room JOIN fifth ON room.id = fifth.room"
    )
    cells = dict(
        rows_of(
            export_custom_sql(spark, data_dir, str(script), output_format),
            "column_name",
            "value",
        )
    )
    assert list(cells) == [
        "id",
        "name",
        "birthday",
        "id_3",
        "name_2",
        "room",
        "sex",
        "id_2",
        "a b",
        "A_B_2",
    ]
    assert (cells["id"], cells["id_3"], cells["name_2"], cells["A_B_2"]) == (
        "4",
        "5",
        "Short February",
        "2",
    )


def test_ages_can_be_sorted_compared_and_aggregated(workspace):
    sorted_df, max_age_df, matching_df = workspace.run(
        [
            "SELECT id, age_length(birthday) AS age FROM student ORDER BY age",
            "SELECT max(age_length(birthday)) = length_of(24, 1, 10) FROM student",
            "SELECT id FROM student WHERE age_length(birthday) = length_of(22, 11, 30)",
        ]
    )
    # Student 4's age is 22 years, 11 months, 30 days and some hours, which compares greater than 23 years.
    assert [student_id for student_id, _ in rows_of(sorted_df)] == [6, 7, 3, 4, 5, 2, 1]
    assert rows_of(max_age_df) == [(True,)] and rows_of(matching_df) == [(3,)]


def test_exported_numbers_round_trip_without_read_amplification(spark, tmp_path):
    script = tmp_path / "numbers.sql"
    script.write_text(
        "SELECT id, 1e10D AS price, array(id, 1) AS pair FROM range(2000); SELECT 1 AS one WHERE false"
    )

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_bytes_read()
    cells = sorted_rows(
        export_custom_sql(spark, write_snapshot(tmp_path / "snapshot"), str(script))
    )
    assert get_bytes_read() - bytes_before < 1_000_000
    assert cells == [
        (1, n + 1, *cell)
        for n in range(2000)
        for cell in (("id", str(n)), ("pair", f"[{n},1]"), ("price", "1.0E10"))
    ]
