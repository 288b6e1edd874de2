"""Upsert loading: the latest version of a student record replaces the stored row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from bunkhouse.loading.keys import read_parent_table, with_foreign_key_check
from bunkhouse.operators.bloom import split_by_keys
from bunkhouse.operators.checks import check, violations, restore_raw, compact_raw
from bunkhouse.operators.picking import last_per_key
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.schema import Table
from bunkhouse.sources.feeds import FEED_ORDER, select_feed_keys, event_time
from bunkhouse.storage.database import Database
from bunkhouse.storage.results import save_table
from bunkhouse.storage.scratch import COMPRESSION_OPTIONS, materialized


def upsert_feed(database: Database, table: Table, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid record for each id into the table, ordering by event time and then ``seq``.

    Returns the changed rows, with ``action`` set to 'inserted' or 'updated'. Changes and rejected
    records are written to the database's logs. Only files that contain an updated row are rewritten.
    """
    stored = database.read(table)
    row = struct(*table.columns)
    is_accepted = col("valid") & col("parent_known")
    checked = compact_raw(check(feed.distinct(), table), table)
    fk_checked = with_foreign_key_check(
        checked,
        table,
        read_parent_table(database, table),
        FEED_ORDER,
        select_feed_keys(feed, table),
    )
    fk_checked = restore_raw(fk_checked, table).withColumn(
        "raw", when(~is_accepted, col("raw"))
    )
    with materialized(fk_checked, COMPRESSION_OPTIONS) as records:
        outcome = (
            when(col("valid"), "unknown_room").otherwise("invalid").alias("outcome")
        )
        rejected = records.where(~is_accepted).select(
            "seq", "received_at", outcome, violations(table), "raw"
        )
        save_table(rejected, database.new_log_path(f"refused_{table.name}_records"))

        versions = records.where(is_accepted).select(
            *table.columns, event_time().alias("time"), "seq"
        )
        possible_matches, _ = split_by_keys(stored, versions, table.key)
        existing = prefilter_by_keys(possible_matches, versions, [table.key]).select(
            table.key, row.alias("before")
        )
        joined = last_per_key(versions, [table.key], ["time", "seq"]).join(
            existing, table.key, "left"
        )
        action = when(isnull("before"), "inserted").otherwise("updated").alias("action")
        changed_rows = joined.where(~row.eqNullSafe(col("before"))).select(
            *table.columns, action
        )
        changes = save_table(
            changed_rows, database.new_log_path(f"{table.name}_changes")
        )
    database.replace_rows(table, changes.where("action = 'updated'"), changes)
    return changes
