"""Test table storage, data layouts and checkpoints, including recovery from interrupted writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from bunkhouse.jobs.common import get_or_create_database, get_or_create_working_copy
from bunkhouse.jobs.layouts import write_layout_copies
from bunkhouse.jobs.main_job import load_and_report_json
from bunkhouse.operators.skew import ROWS_PER_SLICE_CONF
from bunkhouse.schema import ROOM, STUDENT
from bunkhouse.sources.snapshot import Snapshot
from bunkhouse.storage import files, layouts, scratch
from bunkhouse.storage.database import Database
from bunkhouse.storage.layouts import Arrangement, RoomBucketedTables
from bunkhouse.storage.results import save_table
from tests.comparing import (
    list_data_files,
    get_physical_plan,
    count_scanned_rows,
    sorted_rows,
)
from tests.snapshots import (
    EXAMPLE_ROOMS,
    EXAMPLE_STUDENTS,
    create_table_df,
    write_table,
)
from tests.stops import Stopped, inject_failure


def create_failing_rooms_df(spark):
    return spark.range(100, 200, numPartitions=4).selectExpr(
        "id", "if(id < 199, 'New', raise_error('late')) AS name"
    )


def test_repeated_create_preserves_rows_even_with_empty_catalog(spark, database):
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    assert sorted_rows(database.create().read(ROOM)) == EXAMPLE_ROOMS
    new_database = replace(database, name=f"{database.name}_again").create()
    assert (
        sorted_rows(spark.sql(f"SELECT * FROM {new_database.name}.room"))
        == EXAMPLE_ROOMS
    )


def test_creating_existing_database_at_different_location_raises(database, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        replace(database, location=str(tmp_path / "elsewhere")).create()


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Database(spark, "a`; b", str(tmp_path))


def test_database_location_supports_spaces_and_quotes(spark, tmp_path):
    database = Database(spark, "quoted", f"{tmp_path}/it's 100% here/").create()
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    assert sorted_rows(database.create().read(ROOM)) == EXAMPLE_ROOMS


@pytest.mark.parametrize("write", [Database.append, Database.rewrite])
def test_failed_write_leaves_table_unchanged(spark, database, write):
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    with pytest.raises(PySparkException, match="late"):
        write(database, ROOM, create_failing_rooms_df(spark))
    assert sorted_rows(database.create().read(ROOM)) == EXAMPLE_ROOMS


@pytest.mark.parametrize(
    "leftover", ["_temporary/0/task_1_0000_m_000000", "_staging-1/load=1"]
)
def test_append_retry_ignores_uncommitted_files(spark, database, leftover):
    write_table(
        Path(database.folder(ROOM)) / leftover / "part-0.parquet", "room", EXAMPLE_ROOMS
    )
    database.append(ROOM, create_table_df(spark, "room", EXAMPLE_ROOMS))
    assert sorted_rows(database.read(ROOM)) == EXAMPLE_ROOMS


def test_failure_between_rewrite_and_location_swap_loses_no_rows(spark, database):
    database.append(STUDENT, create_table_df(spark, "student", EXAMPLE_STUDENTS[:4]))
    with inject_failure(Database, "_point_at"), pytest.raises(Stopped):
        database.compact(STUDENT, Arrangement.BY_ROOM)
    assert database.read(STUDENT).count() == 4
    database.create().append(
        STUDENT, create_table_df(spark, "student", EXAMPLE_STUDENTS[4:])
    )
    assert (
        sorted_rows(database.read(STUDENT), "id", "birthday", "name", "room", "sex")
        == EXAMPLE_STUDENTS
    )


def test_compaction_merges_loads_into_one_sorted_file(spark, database):
    for student in EXAMPLE_STUDENTS[::-2]:
        database.append(STUDENT, create_table_df(spark, "student", [student]))
    assert len(list_data_files(database.folder(STUDENT))) == 4
    database.compact(STUDENT, Arrangement.BY_ROOM)
    (compacted_file,) = list_data_files(database.folder(STUDENT))
    assert pq.ParquetFile(compacted_file).read()["room"].to_pylist() == [1, 2, 4, 5]


def test_table_with_sort_layout_is_not_rewritten_after_append(spark, database):
    database.ensure_arranged(STUDENT, Arrangement.FOR_LOOKUPS)
    table_dir = database.folder(STUDENT)
    database.append(STUDENT, create_table_df(spark, "student", EXAMPLE_STUDENTS))
    database.ensure_arranged(STUDENT, Arrangement.FOR_LOOKUPS)
    assert database.folder(STUDENT) == table_dir
    assert pq.ParquetFile(list_data_files(table_dir)[-1]).read()["id"].to_pylist() == [
        1,
        5,
        6,
        2,
        3,
        4,
        7,
    ]


def test_birthday_layout_files_have_non_overlapping_ranges(
    strained, sample_dir, tmp_path
):
    students = Snapshot(strained, sample_dir).students
    layouts.save_by_birthday(students, str(tmp_path))
    assert sorted_rows(
        layouts.save_by_birthday(students, str(tmp_path)), *STUDENT.columns
    ) == sorted_rows(students)
    birthdays_by_file = [
        pq.read_table(path)["birthday"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    birthdays = [
        birthday for file_birthdays in birthdays_by_file for birthday in file_birthdays
    ]
    assert len(birthdays_by_file) > 1 and birthdays == sorted(birthdays)


def test_main_job_layout_enables_data_skipping(spark, largest_sample_dir, tmp_path):
    load_and_report_json(spark, largest_sample_dir, out_dir=str(tmp_path))
    database = get_or_create_database(spark, str(tmp_path))
    students = database.for_lookups(STUDENT)
    total_rows = database.read(STUDENT).count()
    born_in_2003 = layouts.filter_by_birthday_range(
        students, date(2003, 1, 1), date(2004, 1, 1)
    )
    assert sorted_rows(born_in_2003) == sorted_rows(
        database.read(STUDENT).where("year(birthday) = 2003")
    )
    assert count_scanned_rows(born_in_2003) < total_rows / 3
    assert (
        count_scanned_rows(database.read(STUDENT).where("sex = 'X'")) < total_rows / 10
    )
    assert (
        count_scanned_rows(database.read(STUDENT).where("room = 12")) < total_rows / 2
    )
    data_files = list_data_files(f"{database.location}/student")
    assert (
        sum(pq.ParquetFile(path).metadata.num_rows for path in data_files) == total_rows
    )


def test_layout_copies_enable_data_skipping_on_chosen_columns(
    spark, larger_sample_dir, tmp_path
):
    snapshot = Snapshot(spark, larger_sample_dir)
    by_birthday, by_name = write_layout_copies(
        snapshot, [("student", ["birthday"]), ("student", ["name"])], str(tmp_path)
    )
    born_in_2003 = layouts.filter_by_birthday_range(
        by_birthday, date(2003, 1, 1), date(2004, 1, 1)
    )
    for filtered_df in (born_in_2003, by_name.where("name LIKE 'K%'")):
        assert (
            0
            < filtered_df.count()
            <= count_scanned_rows(filtered_df)
            < snapshot.students.count() / 3
        )


@pytest.mark.parametrize("bad", [("hall", ["name"]), ("room", ["sex"]), ("room", [])])
def test_invalid_layout_spec_leaves_existing_copies_unchanged(
    spark, sample_dir, tmp_path, bad
):
    write_layout_copies(
        Snapshot(spark, sample_dir), [("room", ["name"])] * 2, str(tmp_path)
    )
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="choose from"):
        write_layout_copies(
            Snapshot(spark, sample_dir), [("room", ["name"]), bad], str(tmp_path)
        )
    assert files_before and list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("renames", "takes_effect"), [(0, False), (1, True), (2, True), (3, True)]
)
def test_replace_rows_rewrites_one_file_and_recovers_from_failure(
    strained, sample_dir, tmp_path, renames, takes_effect
):
    snapshot = Snapshot(strained, sample_dir)
    database = get_or_create_working_copy(
        snapshot, str(tmp_path), [STUDENT], student_order=Arrangement.FOR_LOOKUPS
    )
    files_before, (target_id,) = (
        set(list_data_files(database.folder(STUDENT))),
        snapshot.students.select("id").first(),
    )
    updated_df = snapshot.students.withColumn(
        "name", when(col("id") == target_id, "New").otherwise(col("name"))
    )
    with inject_failure(files, "move", renames + 1), pytest.raises(Stopped):
        database.replace_rows(STUDENT, *[updated_df.where(col("id") == target_id)] * 2)
    assert sorted_rows(database.create().read(STUDENT)) == sorted_rows(
        updated_df if takes_effect else snapshot.students
    )
    assert (
        len(files_before) == 3
        and len(files_before - set(list_data_files(database.folder(STUDENT))))
        == takes_effect
    )


def test_compacts_small_loads_without_rewriting_large_load(
    spark, database, monkeypatch
):
    monkeypatch.setattr("bunkhouse.storage.database._MOST_LOAD_FOLDERS", 3)
    database.append(
        ROOM, spark.range(10, 5000, numPartitions=1).selectExpr("id", "'Large' AS name")
    )
    (large_file,) = list_data_files(database.folder(ROOM))
    for room in EXAMPLE_ROOMS:
        database.append(ROOM, create_table_df(spark, "room", [room]))
        database.fold_loads(ROOM)
        assert (
            len(files.list_entries(spark, database.folder(ROOM))) <= 3
            and large_file.exists()
        )
    assert sorted_rows(database.read(ROOM).where("id < 10")) == EXAMPLE_ROOMS


def test_filter_by_sex_uses_partition_pruning(spark, awkward_dir, tmp_path):
    students = Snapshot(spark, awkward_dir).students
    partitioned_df = layouts.save_by_sex(students, str(tmp_path))
    for sex in ("f", " ", "🌱"):
        assert sorted_rows(layouts.filter_by_sex(partitioned_df, sex)) == sorted_rows(
            students.where(col("sex") == sex)
        )
    assert "PartitionFilters: [isnotnull(sex_code" in get_physical_plan(
        layouts.filter_by_sex(partitioned_df, "F")
    )


def test_bucketed_tables_join_without_shuffle_and_use_bucket_pruning(
    strained, sample_dir, tmp_path
):
    strained.conf.set(ROWS_PER_SLICE_CONF, "100")
    snapshot = Snapshot(strained, sample_dir)
    RoomBucketedTables.save(snapshot.rooms, snapshot.students, str(tmp_path), buckets=4)
    bucketed_tables = RoomBucketedTables.save(
        snapshot.rooms, snapshot.students, str(tmp_path), buckets=4
    )
    assert bucketed_tables.overfull.rows and sorted_rows(
        bucketed_tables.students
    ) == sorted_rows(snapshot.students)
    assert "Exchange hashpartitioning" not in get_physical_plan(
        bucketed_tables.joined()
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
        bucketed_tables.joined().where("room = 7")
    )


def test_overwrite_archives_previous_result_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    save_table(spark.range(1), str(tmp_path / "result"))
    assert save_table(spark.range(2), str(tmp_path / "result")).count() == 2
    (archived_path,) = tmp_path.glob("_replaced/*/result")
    assert (
        pq.read_table(archived_path).num_rows == 1
        and (tmp_path / "notes.txt").read_text() == "mine"
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.startswith(f"file://{checkpoint_dir}/")
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(spark)
