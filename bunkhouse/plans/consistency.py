"""Cross-row consistency checks: table reconciliation, source conflicts and unusually frequent values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from bunkhouse.functions.ages import start_of_day
from bunkhouse.functions.names import normalized_name
from bunkhouse.operators.checks import check, filter_valid
from bunkhouse.operators.picking import last_per_key
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import Table
from bunkhouse.sources.feeds import event_time, parse_valid_rows
from bunkhouse.sources.json_files import FILE_ORDER, scan_files


def reconcile_tables(source: DataFrame, target: DataFrame, table: Table) -> DataFrame:
    """Return one row counting the keys that are ``equal``, ``changed``, ``missing`` or ``extra`` in ``target``."""
    value_columns = [name for name in table.columns if name != table.key]

    def mark_present(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*table.columns, lit(True).alias("present")).alias(alias)

    def build_struct(alias: str) -> Column:
        return when(
            col(f"{alias}.present"),
            struct(*(f"{alias}.{name}" for name in value_columns)),
        ).alias(alias)

    # Build the structs after the join, since flat columns take less space in a shuffle.
    joined = (
        mark_present(source, "a")
        .join(mark_present(target, "b"), table.key, "full")
        .select(build_struct("a"), build_struct("b"))
    )
    conditions = {
        "equal": "a = b",
        "changed": "a <> b",
        "missing": "b IS NULL",
        "extra": "a IS NULL",
    }
    return joined.agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )


def find_source_conflicts(
    delivered: DataFrame, feed: DataFrame, table: Table
) -> DataFrame:
    """Return the keys whose latest valid record differs between the files and the feed, with a diff flag per field."""
    value_columns = [name for name in table.columns if name != table.key]
    values = struct(*value_columns)
    file_rows = filter_valid(check(scan_files(delivered, table), table)).select(
        table.key, *FILE_ORDER, values.alias("filed")
    )
    feed_rows = parse_valid_rows(feed, table).select(
        table.key, "seq", event_time().alias("time"), values.alias("fed")
    )
    joined = last_per_key(file_rows, [table.key], FILE_ORDER).join(
        last_per_key(feed_rows, [table.key], ["time", "seq"]), table.key
    )
    diff_flags = (
        expr(f"filed.{name} <> fed.{name}").alias(f"{name}_differs")
        for name in value_columns
    )
    return joined.where("filed <> fed").select(
        table.key, *FILE_ORDER, "seq", *diff_flags
    )


def find_duplicate_room_names(rooms: DataFrame) -> DataFrame:
    """Return rooms that share a name, ignoring case and spacing, with their ``first_id`` and count (``namesakes``)."""
    normalized = rooms.withColumn("label", normalized_name(col("name")))
    groups = normalized.groupBy("label").agg(
        F.min("id").alias("first_id"), count("*").alias("namesakes")
    )
    return lookup_join(
        normalized, groups.where("namesakes > 1"), "label", spread_by=["id"]
    ).drop("label")


def find_birth_date_spikes(
    students: DataFrame, days_around: int = 30, factor: int = 3
) -> DataFrame:
    """Return each ``birth_date`` whose ``students`` count is at least ``factor * (usual + 1)``.

    The ``usual`` baseline is the daily mean over the surrounding days. The unpartitioned window has only one row per date.
    """
    counts = students.groupBy(col("birthday").cast("date").alias("birth_date")).agg(
        count("*").alias("students")
    )
    window = Window.orderBy(unix_date("birth_date")).rangeBetween(
        -days_around, days_around
    )
    baseline_total = F.sum("students").over(window) - col("students")
    num_days = 2 * days_around
    is_spike = col("students") * num_days >= factor * (baseline_total + num_days)
    return (
        counts.withColumns({"usual": baseline_total / num_days, "crowded": is_spike})
        .where("crowded")
        .drop("crowded")
    )


def filter_plausible_birthdays(students: DataFrame, as_of: date) -> DataFrame:
    """Return students born on or before ``as_of``, excluding dates flagged by ``find_birth_date_spikes``."""
    candidates = students.where(col("birthday") <= start_of_day(as_of)).withColumn(
        "birth_date", col("birthday").cast("date")
    )
    # Safe to broadcast: there are fewer than 750,000 calendar dates up to any realistic report date.
    spike_dates = (
        find_birth_date_spikes(students)
        .where(col("birth_date") <= as_of)
        .select("birth_date")
    )
    return candidates.join(broadcast(spike_dates), "birth_date", "left_anti").select(
        students.columns
    )
