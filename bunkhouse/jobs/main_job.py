"""The main job: create the tables, load rooms and students, run the four reports and export them."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.functions.ages import get_current_date
from bunkhouse.jobs.common import resolve_output_dir, get_or_create_working_copy
from bunkhouse.loading.all_or_nothing import load_all_or_nothing
from bunkhouse.loading.first_wins import (
    LoadBatch,
    LoadAuditLog,
    load_rooms_and_students,
    load_fail_fast,
)
from bunkhouse.loading.until_error import load_until_error
from bunkhouse.plans.custom_sql import SqlRunner
from bunkhouse.plans.reports import standard_reports
from bunkhouse.schema import ROOM, STUDENT, Table
from bunkhouse.sources.exports import read_reports
from bunkhouse.sources.json_files import read_files
from bunkhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from bunkhouse.sources.sql_files import read_statements
from bunkhouse.storage.database import Database
from bunkhouse.storage.documents import export_numbered, get_writer
from bunkhouse.storage.layouts import Arrangement
from bunkhouse.storage.results import save_table


@dataclass(frozen=True)
class FileStatuses:
    """The ``status`` of each input file in a per-file load."""

    files: DataFrame

    def counts(self) -> DataFrame:
        """Return the number of files per status."""
        return self.files.groupBy("status").count()


@dataclass(frozen=True)
class RunResult:
    """The report date and per-table load outcomes of one run."""

    report_date: date
    rooms: LoadAuditLog | FileStatuses
    students: LoadAuditLog | FileStatuses


def _load_with_quarantine(
    database: Database, paths: dict[Table, str]
) -> tuple[LoadAuditLog, ...]:
    return load_rooms_and_students(
        database,
        *(
            LoadBatch.at_path(table, database.spark, path)
            for table, path in paths.items()
        ),
    )


def _load_strictly(database: Database, paths: dict[Table, str]) -> list[LoadAuditLog]:
    batches = [
        LoadBatch.at_path(table, database.spark, path) for table, path in paths.items()
    ]
    return [load_fail_fast(database, batch) for batch in batches]


def _load_by_file(
    loader: Callable[..., DataFrame], database: Database, paths: dict[Table, str]
) -> list[FileStatuses]:
    files_by_table = {
        table: read_files(database.spark, path) for table, path in paths.items()
    }
    return [
        FileStatuses(
            save_table(
                loader(database, table, files),
                database.new_log_path(f"{table.name}_file_verdicts"),
            )
        )
        for table, files in files_by_table.items()
    ]


LOAD_MODES = {
    "quarantine": _load_with_quarantine,
    "until_error": partial(_load_by_file, load_until_error),
    "all_or_nothing": partial(_load_by_file, load_all_or_nothing),
    "strict": _load_strictly,
}


def load_and_report(
    students_path: str,
    rooms_path: str,
    output_format: str,
    *,
    database: Database,
    out_dir: str,
    as_of: date | None = None,
    sql_file: str | None = None,
    mode: str = "quarantine",
) -> RunResult:
    """Load both inputs into ``database`` and write the reports to ``out_dir/output_1`` through ``output_4``.

    The report date ``as_of`` defaults to today. If ``sql_file`` is given, its statements replace the
    four reports. The job is idempotent and can be restarted after an interruption at any point:
    existing ids are skipped and the outputs are overwritten.

    ``mode`` controls how bad input is handled: 'quarantine' quarantines it, 'until_error' stops loading
    the file at the first error, and 'all_or_nothing' rejects the whole file; the last two accept only
    JSON arrays. 'strict' aborts the run with a ``LoadError`` and leaves existing outputs in place.
    """
    spark = database.spark
    get_writer(output_format)
    if mode not in LOAD_MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(LOAD_MODES)}.")
    statements = read_statements(spark, sql_file) if sql_file else None
    report_date = as_of or get_current_date(spark)

    # Set the sort layout before loading so that each new row is written to the table only once.
    database.create().ensure_arranged(STUDENT, Arrangement.FOR_LOOKUPS)
    load_results = LOAD_MODES[mode](
        database, {ROOM: rooms_path, STUDENT: students_path}
    )
    rooms = database.read(ROOM)
    students = database.read(STUDENT)
    if statements is None:
        export_numbered(
            standard_reports(rooms, students, report_date), out_dir, output_format
        )
    else:
        SqlRunner(rooms, students, report_date).export(
            statements, out_dir, output_format
        )
    return RunResult(report_date, *load_results)


def load_and_report_json(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the main job on the snapshot's input files and return the contents of its JSON outputs."""
    return _run_on_snapshot(
        Snapshot(spark, data_dir), "json", as_of, resolve_output_dir(spark, out_dir)
    )


def load_and_report_xml(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the main job on the snapshot's input files and return the contents of its XML outputs."""
    return _run_on_snapshot(
        Snapshot(spark, data_dir), "xml", as_of, resolve_output_dir(spark, out_dir)
    )


def _run_on_snapshot(
    snapshot: Snapshot, output_format: str, as_of: date, out_dir: str
) -> DataFrame:
    load_and_report(
        snapshot.files_path(STUDENT),
        snapshot.files_path(ROOM),
        output_format,
        database=get_or_create_working_copy(
            snapshot, out_dir, student_order=Arrangement.FOR_LOOKUPS
        ),
        out_dir=out_dir,
        as_of=as_of,
    )
    return read_reports(snapshot.spark, out_dir, output_format).drop("_place")
