"""Stop-on-error loading: each file stops at its first bad record, and earlier rows are kept."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nvl,
    struct,
    when,
)

from bunkhouse.loading.keys import (
    read_parent_table,
    read_existing_keys,
    with_foreign_key_check,
    drop_existing_keys,
)
from bunkhouse.operators.checks import check
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.sources.json_files import FILE_ORDER, scan_files
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import materialize, materialized, create_scratch_folder


def load_until_error(
    database: Database, table: Table, delivered: DataFrame
) -> DataFrame:
    """Load the files as if sequentially, checking each record against all earlier inserts.

    Returns one row per file: ``file_id``, ``status`` ('loaded', 'unreadable', 'invalid' or
    'unknown_room'), ``stop_record``, and the ``inserted`` and ``skipped`` counts before that record.
    """
    checked = materialize(check(scan_files(delivered, table), table).drop("raw"))
    file_stats = checked.groupBy("file_id", "readable").agg(
        count("record_no").alias("records"),
        F.min(when(~col("valid"), col("record_no"))).alias("invalid_at"),
    )
    valid = checked.where("valid")
    new_records = drop_existing_keys(
        valid, read_existing_keys(database, table, valid), table.key, FILE_ORDER
    )
    candidates = _filter_before_stop(
        new_records,
        file_stats.select("file_id", col("invalid_at").alias("stop")),
        sample_from=valid,
    )
    if table.foreign_key:
        candidates = materialize(
            with_foreign_key_check(
                candidates, table, read_parent_table(database, table), FILE_ORDER, valid
            )
        )
        stop_positions = _find_foreign_key_failures(candidates, table.key)
        candidates = _filter_before_stop(candidates, stop_positions)
        file_stats = file_stats.join(stop_positions, "file_id", "left")
    else:
        file_stats = file_stats.withColumn("stop", lit(None).cast("long"))

    inserted = materialize(first_per_key(candidates, [table.key], FILE_ORDER))
    database.append(table, inserted)

    stop_record = coalesce("stop", "invalid_at")
    status = (
        when(~col("readable"), "unreadable")
        .when(isnotnull("stop"), "unknown_room")
        .when(isnotnull("invalid_at"), "invalid")
        .otherwise("loaded")
    )
    load_stats = file_stats.join(
        inserted.groupBy("file_id").count(), "file_id", "left"
    ).fillna({"count": 0})
    return load_stats.select(
        "file_id",
        status.alias("status"),
        stop_record.alias("stop_record"),
        col("count").alias("inserted"),
        (coalesce(stop_record - 1, "records") - col("count")).alias("skipped"),
    )


def _find_foreign_key_failures(candidates: DataFrame, key: str) -> DataFrame:
    """Return the ``stop`` position of each file that fails on an orphan (a record with an unknown parent).

    An orphan is skipped as a duplicate if an earlier record inserted its id, which depends on where
    that record's file stopped. Each iteration resolves the orphans whose outcome is already determined,
    always including the first, then repeats on the remaining orphans and the records that share their ids.
    """
    spark = candidates.sparkSession
    scratch_folder = create_scratch_folder(candidates.sparkSession)
    pending = _filter_by_orphan_ids(
        candidates.select(key, *FILE_ORDER, "parent_known"), key
    )
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                records = stack.enter_context(materialized(pending))
            if records.isEmpty():
                break
            orphans = stack.enter_context(materialized(_classify_orphans(records, key)))
            stop_positions = _first_record_no_per_file(orphans.where("fatal"))
            stop_positions.write.mode("append").parquet(scratch_folder)
            unresolved = orphans.where("NOT fatal AND NOT harmless").select(
                records.columns
            )
            pending = _filter_by_orphan_ids(
                _filter_before_stop(
                    records.where("parent_known").union(unresolved), stop_positions
                ),
                key,
            )
    failures = spark.read.schema(_first_record_no_per_file(candidates).schema).parquet(
        scratch_folder
    )
    return failures.groupBy("file_id").agg(F.min("stop").alias("stop"))


def _classify_orphans(records: DataFrame, key: str) -> DataFrame:
    """Flag an orphan as ``fatal`` if no earlier record can insert its id, or ``harmless`` if one is guaranteed to."""
    position = struct(*FILE_ORDER)
    orphans = records.where("NOT parent_known")
    candidates = lookup_join(
        records.where("parent_known"),
        _first_record_no_per_file(orphans),
        "file_id",
        "left",
        spread_by=[key],
    )
    guaranteed_position = when(
        isnull("stop") | (col("record_no") < col("stop")), position
    )
    first_positions = candidates.groupBy(key).agg(
        F.min(position).alias("possibly"), F.min(guaranteed_position).alias("surely")
    )
    return lookup_join(
        orphans, first_positions, key, "left", spread_by=FILE_ORDER
    ).select(
        *records.columns,
        nvl(position < col("possibly"), lit(True)).alias("fatal"),
        nvl(position > col("surely"), lit(False)).alias("harmless"),
    )


def _filter_by_orphan_ids(records: DataFrame, key: str) -> DataFrame:
    orphan_ids = records.where("NOT parent_known").select(key).distinct()
    return lookup_join(records, orphan_ids, key, "left_semi", spread_by=FILE_ORDER)


def _first_record_no_per_file(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id").agg(F.min("record_no").alias("stop"))


def _filter_before_stop(
    records: DataFrame, stop_positions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Keep the records before each file's ``stop`` position, or all of them if the file has none."""
    joined = lookup_join(
        records,
        stop_positions,
        "file_id",
        "left",
        spread_by=["record_no"],
        sample_from=sample_from,
    )
    return joined.where("stop IS NULL OR record_no < stop").drop("stop")
