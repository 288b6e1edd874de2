"""All-or-nothing loading: a file with any bad record is rejected in full, so its sender can fix and resend it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, struct, when

from bunkhouse.loading.keys import (
    get_first_new_records,
    read_parent_table,
    read_existing_keys,
    drop_existing_keys,
)
from bunkhouse.operators.checks import (
    check,
    filter_valid,
    violations,
    restore_raw,
    compact_raw,
)
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.sources.json_files import FILE_ORDER, scan_files
from bunkhouse.storage.database import Database
from bunkhouse.storage.results import save_table
from bunkhouse.storage.scratch import COMPRESSION_OPTIONS, materialize


def load_all_or_nothing(
    database: Database, table: Table, delivered: DataFrame
) -> DataFrame:
    """Load the files that have no bad records, and write every bad record to the ``bad_TABLE_records`` log.

    Returns one row per file: ``file_id``, ``status`` ('accepted', 'rejected' or 'unreadable') and
    the ``records``, ``bad_records`` and ``inserted`` counts.
    """
    compacted_df = compact_raw(check(scan_files(delivered, table), table), table)
    checked_df = restore_raw(materialize(compacted_df, COMPRESSION_OPTIONS), table)
    existing_keys_df = read_existing_keys(database, table, checked_df)
    bad_records_df = checked_df.where("record_no IS NOT NULL AND NOT valid").select(
        *FILE_ORDER, violations(table), "raw"
    )
    if table.foreign_key:
        bad_records_df = bad_records_df.unionByName(
            _find_orphans(
                checked_df, table, existing_keys_df, read_parent_table(database, table)
            )
        )
    bad_records_df = save_table(
        bad_records_df, database.new_log_path(f"bad_{table.name}_records")
    )
    rejected_files_df = bad_records_df.groupBy("file_id").agg(
        count("*").alias("bad_records")
    )

    accepted_df = lookup_join(
        filter_valid(checked_df),
        rejected_files_df,
        "file_id",
        "left_anti",
        spread_by=["record_no"],
    )
    inserted_df = materialize(
        get_first_new_records(accepted_df, existing_keys_df, table.key, FILE_ORDER),
        COMPRESSION_OPTIONS,
    )
    database.append(table, inserted_df)

    status = (
        when(~col("readable"), "unreadable")
        .when(col("bad_records") > 0, "rejected")
        .otherwise("accepted")
    )
    return (
        checked_df.groupBy("file_id", "readable")
        .agg(count("record_no").alias("records"))
        .join(rejected_files_df, "file_id", "left")
        .join(
            inserted_df.groupBy("file_id").agg(count("*").alias("inserted")),
            "file_id",
            "left",
        )
        .fillna({"bad_records": 0, "inserted": 0})
        .select("file_id", status.alias("status"), "records", "bad_records", "inserted")
    )


def _find_orphans(
    checked_df: DataFrame,
    table: Table,
    existing_keys_df: DataFrame,
    parent_df: DataFrame,
) -> DataFrame:
    """Return the foreign key violations among the records that each file would insert if loaded on its own.

    Records whose id already exists in the table or earlier in the file would be skipped, so they are not reported.
    """
    fk_column = table.foreign_key.column
    valid_df = checked_df.where("valid").select(
        *FILE_ORDER, table.key, fk_column, "raw"
    )
    parent_keys_df = parent_df.select(
        col(table.foreign_key.parent.key).alias(fk_column)
    )
    missing_keys_df = materialize(
        valid_df.groupBy(fk_column)
        .count()
        .join(parent_keys_df, fk_column, "left_anti")
        .select(fk_column)
    )
    # Keep the raw text only for records with a missing parent.
    flagged_df = lookup_join(
        valid_df,
        missing_keys_df.withColumn("unplaced", lit(True)),
        fk_column,
        "left",
        spread_by=FILE_ORDER,
    )
    projected_df = flagged_df.select(
        *FILE_ORDER, table.key, when(col("unplaced"), col("raw")).alias("raw")
    )
    unmatched_df = first_per_key(
        projected_df, ["file_id", table.key], ["record_no"]
    ).where("raw IS NOT NULL")
    orphans_df = drop_existing_keys(
        unmatched_df, existing_keys_df, table.key, FILE_ORDER, sample_from=valid_df
    )
    violation = struct(lit(fk_column).alias("field"), lit("foreign_key").alias("rule"))
    return orphans_df.select(*FILE_ORDER, array(violation).alias("violations"), "raw")
