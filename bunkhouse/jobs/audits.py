"""Read-only data quality audits of input files, feeds and stored tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.common import STUDENT_COLUMNS, resolve_output_dir
from bunkhouse.loading.first_wins import LoadBatch
from bunkhouse.loading.keys import with_foreign_key_check, drop_existing_keys
from bunkhouse.operators.checks import check
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans import consistency, feed_audits, file_audits, table_audits
from bunkhouse.schema import ROOM, STUDENT, TABLES, Table
from bunkhouse.sources.feeds import (
    FEED_ORDER,
    select_feed_keys,
    parse_valid_rows,
    valid_records,
)
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.storage.results import save_table


def scan_student_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return raw student file records with their source positions; unreadable files are listed under ``out_dir``."""
    return _scan(Snapshot(spark, data_dir), STUDENT, resolve_output_dir(spark, out_dir))


def scan_room_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return raw room file records with their source positions; unreadable files are listed under ``out_dir``."""
    return _scan(Snapshot(spark, data_dir), ROOM, resolve_output_dir(spark, out_dir))


def typed_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast student feed records to the table schema, with nulls for fields that fail validation."""
    return check(Snapshot(spark, data_dir).feed(STUDENT).distinct(), STUDENT).select(
        "seq", *STUDENT_COLUMNS, "valid"
    )


def typed_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast room feed records to the table schema, with nulls for fields that fail validation."""
    return check(Snapshot(spark, data_dir).feed(ROOM).distinct(), ROOM).select(
        "seq", *ROOM.columns, "valid"
    )


def first_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid feed record for each student id."""
    valid_df = parse_valid_rows(Snapshot(spark, data_dir).feed(STUDENT), STUDENT)
    return first_per_key(valid_df.select("seq", *STUDENT_COLUMNS), ["id"], FEED_ORDER)


def unstored_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert candidates: valid feed records whose id is not yet in the student table."""
    snapshot = Snapshot(spark, data_dir)
    feed_df = snapshot.feed(STUDENT)
    valid_df = valid_records(feed_df, STUDENT).select("seq", *STUDENT_COLUMNS)
    return drop_existing_keys(
        valid_df,
        snapshot.students,
        "id",
        FEED_ORDER,
        sample_from=select_feed_keys(feed_df, STUDENT),
    )


def roomless_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed records that reference a missing room, which a load would reject until that room exists."""
    snapshot = Snapshot(spark, data_dir)
    feed_df = snapshot.feed(STUDENT)
    valid_df = valid_records(feed_df, STUDENT).select("seq", *STUDENT_COLUMNS)
    fk_checked_df = with_foreign_key_check(
        valid_df,
        STUDENT,
        snapshot.rooms,
        FEED_ORDER,
        sample_from=select_feed_keys(feed_df, STUDENT),
    )
    return fk_checked_df.where("NOT parent_known").drop("parent_known")


def file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null, type and length violation in the input files, with its source position."""
    return _audit_all_tables(
        file_audits.violations_in_files, Snapshot(spark, data_dir).files
    )


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null, type and length violation in both feeds."""
    return _audit_all_tables(
        feed_audits.violations_in_feed, Snapshot(spark, data_dir).feed
    )


def feed_misfit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in both feeds that a load would reject, or silently truncate or pad, because of their length."""
    return _audit_all_tables(feed_audits.misfit_texts, Snapshot(spark, data_dir).feed)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field of both feeds for review before loading."""
    return _audit_all_tables(feed_audits.field_profile, Snapshot(spark, data_dir).feed)


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's parse status, invalid record count and whether it duplicates an earlier file."""
    return _audit_all_tables(file_audits.file_intake, Snapshot(spark, data_dir).files)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files' JSON keys and value types to detect schema drift, as loads ignore unknown and miscased keys."""
    return _audit_all_tables(file_audits.key_usage, Snapshot(spark, data_dir).files)


def unknown_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms referenced by the student feed but missing from both the room table and the room feed."""
    snapshot = Snapshot(spark, data_dir)
    return feed_audits.find_missing_rooms(
        snapshot.rooms, snapshot.students, snapshot.feed(ROOM), snapshot.feed(STUDENT)
    )


def stored_table_audit(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Check the stored tables for constraint violations and suspicious values."""
    snapshot = Snapshot(spark, data_dir)
    results_by_table = {
        ROOM.name: table_audits.audit_rooms(snapshot.rooms),
        STUDENT.name: table_audits.audit_students(
            snapshot.rooms, snapshot.students, as_of
        ),
    }
    return union_with_label("table_name", results_by_table)


def route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose file and feed records conflict, making the stored values depend on load order."""
    snapshot = Snapshot(spark, data_dir)
    return consistency.find_source_conflicts(
        snapshot.files(STUDENT), snapshot.feed(STUDENT), STUDENT
    )


def room_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms with duplicate normalized names, which are ambiguous in reports."""
    return consistency.find_duplicate_room_names(Snapshot(spark, data_dir).rooms)


def birthday_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find birth dates that are far more frequent than nearby dates, such as a form's default date."""
    return consistency.find_birth_date_spikes(Snapshot(spark, data_dir).students)


def _scan(snapshot: Snapshot, table: Table, out_dir: str) -> DataFrame:
    """Parse and save the files once and return their records. Partition ``readable=false`` lists unreadable files."""
    records_df = LoadBatch.of_files(table, snapshot.files(table)).records
    return (
        save_table(records_df, f"{out_dir}/{table.name}_scan", ["readable"])
        .where("readable")
        .drop("readable")
    )


def _audit_all_tables(
    audit: Callable[[DataFrame, Table], DataFrame],
    read_source: Callable[[Table], DataFrame],
) -> DataFrame:
    return union_with_label(
        "kind", {table.name: audit(read_source(table), table) for table in TABLES}
    )
