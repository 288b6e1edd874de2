"""Export jobs for the stored tables. Each job reads its output back, so its result reflects what was written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_extract, size

from bunkhouse.jobs.common import get_or_create_database, resolve_output_dir
from bunkhouse.loading.first_wins import LoadBatch, load_rooms_and_students
from bunkhouse.operators.stacking import union_with_label
from bunkhouse.plans.consistency import reconcile_tables
from bunkhouse.plans.reports import standard_reports
from bunkhouse.plans.rosters import paginate_rosters, roster
from bunkhouse.plans.summary import SUMMARY_COLUMNS, summarize_rooms
from bunkhouse.schema import TABLES
from bunkhouse.sources import exports
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.storage.documents import export, export_combined_xml, export_numbered
from bunkhouse.storage.scratch import materialize


def export_reports_json(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the four reports as JSON arrays to ``output_1`` through ``output_4``."""
    return _export_reports(
        Snapshot(spark, data_dir), "json", as_of, resolve_output_dir(spark, out_dir)
    )


def export_reports_xml(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the four reports as XML documents to ``output_1`` through ``output_4``."""
    return _export_reports(
        Snapshot(spark, data_dir), "xml", as_of, resolve_output_dir(spark, out_dir)
    )


def export_reports_combined_xml(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all four reports as one XML document to ``reports``."""
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    export_combined_xml(
        standard_reports(snapshot.rooms, snapshot.students, as_of), base_dir, "reports"
    )
    return exports.with_row_no(exports.read_combined_xml(spark, f"{base_dir}/reports"))


def export_students_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the student table, sorted by id, to ``students`` as JSON array files that the loader can ingest."""
    return _export_table(
        Snapshot(spark, data_dir).students,
        "students",
        resolve_output_dir(spark, out_dir),
    )


def export_rooms_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the room table, sorted by id, to ``rooms`` so that exported students can be loaded into a new database."""
    return _export_table(
        Snapshot(spark, data_dir).rooms, "rooms", resolve_output_dir(spark, out_dir)
    )


def restore_from_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify a backup: export both tables as JSON, restore into an empty database and reconcile with the source."""
    snapshot = Snapshot(spark, data_dir)
    backup_dir = f"{resolve_output_dir(spark, out_dir)}/backup"
    for table in TABLES:
        export(snapshot.stored(table), backup_dir, table.name, "json")
    restored = get_or_create_database(spark, out_dir=None)
    load_rooms_and_students(
        restored,
        *(
            LoadBatch.at_path(table, spark, f"{backup_dir}/{table.name}")
            for table in TABLES
        ),
    )
    counts = {
        table.name: reconcile_tables(
            snapshot.stored(table), restored.read(table), table
        )
        for table in TABLES
    }
    return union_with_label("table_name", counts)


def export_summary_xml(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write per-room summary statistics as XML to ``summary``."""
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    summary = materialize(
        summarize_rooms(snapshot.rooms, snapshot.students, as_of).select(
            *SUMMARY_COLUMNS
        )
    )
    export(summary.orderBy("id"), base_dir, "summary", "xml")
    return exports.read_export(spark, f"{base_dir}/summary", "xml", summary.schema)


def export_roster_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rooms joined to their students, including empty rooms, as XML to ``roster``."""
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    roster_df = roster(snapshot.rooms, snapshot.students).orderBy(
        "room_id", "student_id"
    )
    export(roster_df, base_dir, "roster", "xml")
    return exports.read_export(spark, f"{base_dir}/roster", "xml", roster_df.schema)


def export_room_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each room with a nested array of its students, up to 100 per page, as JSON Lines to ``rooms``."""
    snapshot = Snapshot(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    pages = paginate_rosters(snapshot.rooms, snapshot.students)
    export(pages, base_dir, "rooms", "jsonl")
    exported_df = exports.read_export(spark, f"{base_dir}/rooms", "jsonl", pages.schema)
    student_ids = concat_ws(",", col("students.id").cast("array<string>"))
    return exported_df.withColumns(
        {"student_ids": student_ids, "students": size("students")}
    )


def _export_table(df: DataFrame, name: str, out_dir: str) -> DataFrame:
    export(df.orderBy("id"), out_dir, name, "json")
    json_df = exports.read_json_object_texts(df.sparkSession, f"{out_dir}/{name}")
    return json_df.select(
        regexp_extract("json", r'"id":(-?\d+)', 1).cast("long").alias("id"), "json"
    )


def _export_reports(
    snapshot: Snapshot, output_format: str, as_of: date, out_dir: str
) -> DataFrame:
    export_numbered(
        standard_reports(snapshot.rooms, snapshot.students, as_of),
        out_dir,
        output_format,
    )
    return exports.with_row_no(
        exports.read_reports(snapshot.spark, out_dir, output_format)
    )
