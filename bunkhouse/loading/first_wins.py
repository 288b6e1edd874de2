"""The standard load: insert the first acceptable record for each new id and log every record's outcome.

Existing rows are never updated and a rejected record does not reserve its id, so a load is idempotent
and can be restarted at any point without losing or duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, struct, when

from bunkhouse.concurrency import run_concurrently
from bunkhouse.loading.keys import (
    doubtful_keys,
    read_parent_table,
    with_foreign_key_check,
)
from bunkhouse.operators.checks import check, violations, restore_raw, compact_raw
from bunkhouse.operators.sizes import (
    estimate_bytes,
    is_broadcastable,
    prefilter_by_keys,
)
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.sources.feeds import FEED_ORDER
from bunkhouse.sources.json_files import (
    FILE_ORDER,
    LINE_ORDER,
    read_files,
    scan_files,
    scan_json_lines,
)
from bunkhouse.storage import files
from bunkhouse.storage.database import Database
from bunkhouse.storage.results import save_table
from bunkhouse.storage.scratch import COMPRESSION_OPTIONS, materialized

REJECTED_OUTCOMES = ("unreadable", "invalid", "unknown_room")

# Each key is broadcast with a record position, which can include a long path. Above this limit, use a shuffle join.
_MAX_SUSPECT_KEYS = 250_000

_log = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when a fail-fast load hits an 'unreadable' file, or an 'invalid' or 'unknown_room' record."""

    def __init__(
        self,
        table: Table,
        outcome: str,
        file_id: int | str,
        record_no: int | None,
        details: object,
    ) -> None:
        location = f"{table.name} file {file_id}" + (
            f", record {record_no}" if record_no else ""
        )
        super().__init__(
            f"The load stopped at {location}: {outcome}"
            + (f" {details}" if details else "")
        )
        self.table = table
        self.outcome = outcome
        self.file_id = file_id
        self.record_no = record_no


@dataclass(frozen=True)
class LoadBatch:
    """Raw text ``records`` to load into ``table``, and the columns that define their ``order``.

    A row with ``readable`` set to false represents a file or line that could not be parsed. This
    includes the files whose ids are in ``unopened``.
    """

    table: Table
    records: DataFrame
    order: tuple[str, ...]
    has_copies: bool = False
    unopened: DataFrame | None = None

    @classmethod
    def of_files(cls, table: Table, files_df: DataFrame) -> LoadBatch:
        """Create a batch from JSON array files, ordered by file and then by array position."""
        records_df = scan_files(files_df, table).where(
            "record_no IS NOT NULL OR NOT readable"
        )
        return cls(
            table,
            records_df,
            FILE_ORDER,
            unopened=files_df.where("body IS NULL").select("file_id"),
        )

    @classmethod
    def of_feed(cls, table: Table, feed_df: DataFrame) -> LoadBatch:
        """Create a batch from a feed, in arrival order. Exact duplicates count as one record."""
        return cls(
            table,
            feed_df.withColumn("readable", lit(True)),
            FEED_ORDER,
            has_copies=True,
        )

    @classmethod
    def at_path(cls, table: Table, spark: SparkSession, path: str) -> LoadBatch:
        """Read ``path`` as JSON Lines if it ends in ``.jsonl``, and otherwise as JSON array files."""
        if path.rstrip("/").endswith(".jsonl"):
            return cls(table, scan_json_lines(spark, path, table), LINE_ORDER)
        return cls.of_files(table, read_files(spark, path))

    def checked(self) -> DataFrame:
        """Validate the batch and return one row per record, with typed fields, ``raw`` and ``valid``."""
        return check(
            self.records.distinct() if self.has_copies else self.records, self.table
        )


@dataclass(frozen=True)
class LoadAuditLog:
    """The ``outcome`` of each record in a load, partitioned by ``shelf``: inserted, skipped or quarantine.

    Skipped records retain only their input position and keys.
    """

    records: DataFrame
    delivery: LoadBatch

    @classmethod
    def read(cls, path: str, delivery: LoadBatch) -> LoadAuditLog:
        """Read an audit log, or a directory of audit logs, for batches with the same schema as ``delivery``."""
        schema = _build_audit_rows(
            delivery.checked().withColumn("outcome", lit("")), delivery.table
        ).schema
        return cls(
            delivery.records.sparkSession.read.schema(schema).parquet(path), delivery
        )

    @property
    def inserted(self) -> DataFrame:
        """The inserted records, with typed fields and their input position."""
        return self.records.where("shelf = 'inserted'").drop(
            "shelf", "outcome", "raw", "violations"
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected records and unreadable files, with ``outcome``, ``violations`` and ``raw`` fields."""
        return self.records.where("shelf = 'quarantine'").drop("shelf")

    def counts(self) -> DataFrame:
        """Count the records per outcome."""
        return self.records.groupBy("outcome").agg(count("*").alias("records"))

    def to_retry(self) -> LoadBatch:
        """Return the raw records rejected only for an unknown room, to retry after more rooms are loaded."""
        table = self.delivery.table
        order_by = self.delivery.order
        orphans_df = self.quarantine.where("outcome = 'unknown_room'")
        return LoadBatch(
            table,
            orphans_df.select(*order_by, "raw.*", lit(True).alias("readable")),
            order_by,
        )


def load(
    database: Database, delivery: LoadBatch, audit_log_path: str | None = None
) -> LoadAuditLog:
    """Append the batch's new rows and write its audit log, by default to ``TABLE_ledger``.

    The audit log is written before the table changes. If one already exists at ``audit_log_path``, the
    interrupted load is resumed: its recorded outcomes are reused, and only missing rows are appended.
    """
    table = delivery.table
    if audit_log_path and files.exists(database.spark, audit_log_path):
        _log.info("Completing the stopped load whose ledger is %s", audit_log_path)
        audit_log = LoadAuditLog.read(audit_log_path, delivery)
        database.append(
            table, audit_log.inserted.join(database.read(table), table.key, "left_anti")
        )
        return audit_log
    with (
        _validate_and_materialize(delivery) as checked,
        _judged(database, delivery, checked) as outcomes_df,
    ):
        return _write_load_results(database, delivery, outcomes_df, audit_log_path)


def load_rooms_and_students(
    database: Database, room_batch: LoadBatch, student_batch: LoadBatch
) -> tuple[LoadAuditLog, LoadAuditLog]:
    """Load rooms and then students, parsing and validating the students concurrently with the room load."""
    with ExitStack() as stack:
        tasks = [
            lambda: load(database, room_batch),
            lambda: stack.enter_context(_validate_and_materialize(student_batch)),
        ]
        room_audit_log, checked = run_concurrently(database.spark, tasks)
        return room_audit_log, _write_load_results(
            database,
            student_batch,
            stack.enter_context(_judged(database, student_batch, checked)),
        )


def load_fail_fast(database: Database, delivery: LoadBatch) -> LoadAuditLog:
    """Load files in order, raising ``LoadError`` at the first unreadable file or bad record.

    Rows before the failure are committed, and the audit log ends at the failure. A file that could not
    be opened is quarantined without failing the load. Up to the first failure, outcomes match the standard load.
    """
    table = delivery.table
    position = struct(*delivery.order)
    with (
        _validate_and_materialize(delivery) as checked,
        _judged(database, delivery, checked) as lazy_outcomes_df,
        materialized(lazy_outcomes_df, COMPRESSION_OPTIONS) as outcomes_df,
    ):
        failures_df = restore_raw(outcomes_df, table).where(
            col("outcome").isin(*REJECTED_OUTCOMES)
        )
        if delivery.unopened is not None:
            failures_df = lookup_join(
                failures_df,
                delivery.unopened,
                "file_id",
                "left_anti",
                spread_by=delivery.order,
            )
        failure = failures_df.orderBy(*delivery.order).first()
        if failure is None:
            return _write_load_results(database, delivery, outcomes_df)
        failure_position = (
            lit(failure[name]).cast(outcomes_df.schema[name].dataType).alias(name)
            for name in delivery.order
        )
        _write_load_results(
            database, delivery, outcomes_df.where(position <= struct(*failure_position))
        )
    details = failure.readable and failure.raw.asDict()
    raise LoadError(
        table,
        failure.outcome,
        failure.file_id,
        failure.asDict().get("record_no"),
        details,
    )


def with_outcome(
    checked: DataFrame,
    delivery: LoadBatch,
    existing_df: DataFrame,
    parent_df: DataFrame | None,
    suspect_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add the ``outcome`` each record would have if the batch were loaded sequentially on top of ``existing_df``.

    No sequential pass is needed, because the position of an id's first acceptable record determines
    the rest: later valid records are duplicates, and earlier ones must reference an unknown room.
    Only record keys and positions are shuffled to find it. If ``suspect_keys_df`` provides a small
    result of ``doubtful_keys``, records with other keys are not shuffled at all.
    """
    table = delivery.table
    key = delivery.table.key
    order_by = delivery.order
    position = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    candidates_df = (
        checked
        if suspect_keys_df is None
        else checked.join(broadcast(suspect_keys_df), key, "left_semi")
    )
    lookup_keys_df = checked if suspect_keys_df is None else suspect_keys_df
    existing_df = prefilter_by_keys(
        existing_df.select(key), lookup_keys_df, [key]
    ).withColumn("was_stored", lit(True))
    key_status_df = (
        with_foreign_key_check(candidates_df.where("valid"), table, parent_df, order_by)
        .groupBy(key)
        .agg(
            F.min(when(col("parent_known"), position)).alias("first_acceptable"),
            lit(True).alias("claimed"),
        )
        .join(existing_df, key, "left")
    )
    outcome = (
        when(~col("readable"), "unreadable")
        .when(~col("valid"), "invalid")
        .when(isnull("claimed"), "inserted")
        .when(col("was_stored"), "stored")
        .when(position > col("first_acceptable"), "duplicate")
        .when(position == col("first_acceptable"), "inserted")
        .otherwise("unknown_room")
    )
    if suspect_keys_df is None:
        joined_df = lookup_join(checked, key_status_df, key, "left", spread_by=order_by)
    else:
        joined_df = checked.join(broadcast(key_status_df), key, "left")
    return joined_df.select(*checked.columns, outcome.alias("outcome"))


def _validate_and_materialize(delivery: LoadBatch) -> AbstractContextManager[DataFrame]:
    return materialized(
        compact_raw(delivery.checked(), delivery.table), COMPRESSION_OPTIONS
    )


@contextmanager
def _judged(
    database: Database, delivery: LoadBatch, checked: DataFrame
) -> Iterator[DataFrame]:
    """Yield the records with their ``outcome``.

    A batch larger than its target table must be mostly new, so it is first screened for suspect keys.
    """
    table = delivery.table
    existing_df = database.read(table)
    parent_df = read_parent_table(database, table)
    suspect_keys_df = None
    with ExitStack() as stack:
        if not is_broadcastable(checked) and estimate_bytes(checked) > estimate_bytes(
            existing_df
        ):
            keys_df = stack.enter_context(
                doubtful_keys(
                    checked.where("valid"),
                    table,
                    existing_df,
                    parent_df,
                    delivery.order,
                )
            )
            if is_broadcastable(keys_df) and keys_df.count() <= _MAX_SUSPECT_KEYS:
                suspect_keys_df = keys_df
        yield with_outcome(checked, delivery, existing_df, parent_df, suspect_keys_df)


def _write_load_results(
    database: Database,
    delivery: LoadBatch,
    outcomes_df: DataFrame,
    audit_log_path: str | None = None,
) -> LoadAuditLog:
    table = delivery.table
    audit_log_path = audit_log_path or database.new_log_path(f"{table.name}_ledger")
    audit_df = _build_audit_rows(restore_raw(outcomes_df, table), table)
    audit_log = LoadAuditLog(
        save_table(audit_df, audit_log_path, partition_by=["shelf"]), delivery
    )
    database.append(table, audit_log.inserted)
    _log.info(
        "Loaded %s.%s; the ledger is %s", database.name, table.name, audit_log_path
    )
    return audit_log


def _build_audit_rows(outcomes_df: DataFrame, table: Table) -> DataFrame:
    outcome = col("outcome")
    is_rejected = outcome.isin(*REJECTED_OUTCOMES)
    detail_columns = [field.name for field in table.fields if field.kind != "integer"]
    return outcomes_df.drop("readable", "valid").withColumns(
        {
            **{
                name: when(is_rejected | (outcome == "inserted"), col(name))
                for name in detail_columns
            },
            "raw": when(is_rejected, col("raw")),
            "violations": when(outcome == "invalid", violations(table)),
            "shelf": when(is_rejected, "quarantine")
            .when(outcome == "inserted", "inserted")
            .otherwise("skipped"),
        }
    )
