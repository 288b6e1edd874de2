"""Feeds: records delivered individually as raw, unvalidated strings.

``seq`` is the arrival order. Delivery is at-least-once, so rows with the same ``seq`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from bunkhouse.functions.fields import cast_field
from bunkhouse.operators.checks import check, filter_valid
from bunkhouse.schema import Table

FEED_ORDER = ("seq",)


def feed_schema(table: Table) -> StructType:
    """Return the schema of the table's feed."""
    envelope = [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("sent_at", TimestampNTZType()),
    ]
    return StructType([*envelope, *table.text_schema])


def event_time() -> Column:
    """Return a record's event time: ``sent_at``, falling back to ``received_at``."""
    return coalesce("sent_at", "received_at")


def parse_valid_rows(feed: DataFrame, table: Table) -> DataFrame:
    """Return the feed's valid, typed rows without deduplicating. Use for duplicate-insensitive aggregates."""
    return filter_valid(check(feed, table))


def valid_records(feed: DataFrame, table: Table) -> DataFrame:
    """Return the feed's valid, typed records, deduplicated by ``seq``.

    Use this for joins, where a heavily duplicated record would cause skew that cannot be split across tasks.
    """
    return parse_valid_rows(feed, table).dropDuplicates(["seq"])


def select_feed_keys(feed: DataFrame, table: Table) -> DataFrame:
    """Select and cast only the integer fields, as a cheap input for hot key detection."""
    key_fields = (field for field in table.fields if field.kind == "integer")
    return feed.select(
        *(cast_field(field, col(field.name)).alias(field.name) for field in key_fields)
    )
