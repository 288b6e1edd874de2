"""Data quality reports for reviewing feeds before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from bunkhouse.functions.fields import is_blank, cast_field
from bunkhouse.operators.checks import check, violations
from bunkhouse.operators.sizes import prefilter_by_keys
from bunkhouse.operators.skew import lookup_join
from bunkhouse.schema import ROOM, STUDENT, Field, Table
from bunkhouse.sources.feeds import FEED_ORDER, parse_valid_rows, valid_records
from bunkhouse.storage.scratch import materialize


def violations_in_feed(feed: DataFrame, table: Table) -> DataFrame:
    """Return ``seq``, ``field`` and ``rule`` for every field of a feed record that fails validation."""
    return (
        check(feed, table)
        .where("NOT valid")
        .select("seq", inline(violations(table)))
        .distinct()
    )


def misfit_texts(feed: DataFrame, table: Table) -> DataFrame:
    """Return ``seq``, ``field``, ``length`` and ``action`` for strings that a load would reject, truncate or pad."""

    def check_length(field: Field) -> Column:
        raw_value = col(field.name)
        cast_value = cast_field(field, col(field.name))
        action = (
            when(raw_value.isNotNull() & cast_value.isNull(), "refused")
            .when(length(cast_value) < length(raw_value), "cut")
            .when(length(cast_value) > length(raw_value), "padded")
        )
        return struct(
            lit(field.name).alias("field"),
            length(raw_value).alias("length"),
            action.alias("action"),
        )

    findings = array(
        *(check_length(field) for field in table.fields if field.max_length)
    )
    return feed.select("seq", inline(findings)).where(isnotnull("action")).distinct()


def find_missing_rooms(
    rooms: DataFrame, students: DataFrame, room_feed: DataFrame, student_feed: DataFrame
) -> DataFrame:
    """Return rooms referenced by valid student records but missing from both ``rooms`` and the room feed."""
    records = materialize(
        valid_records(student_feed, STUDENT).select("seq", "received_at", "id", "room")
    )
    known_rooms = (
        rooms.select("id")
        .union(parse_valid_rows(room_feed, ROOM).select("id").distinct())
        .toDF("room")
    )
    orphans = lookup_join(
        records, known_rooms, "room", "left_anti", spread_by=FEED_ORDER
    )
    per_student = orphans.groupBy("room", "id").agg(
        F.count("*").alias("records"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    stored_ids = prefilter_by_keys(students.select("id"), records, ["id"]).withColumn(
        "stored", lit(True)
    )
    return (
        lookup_join(
            per_student,
            stored_ids,
            "id",
            "left",
            spread_by=["room"],
            sample_from=records,
        )
        .groupBy("room")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("students"),
            count_if(isnull("stored")).alias("new_students"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
    )


def field_profile(feed: DataFrame, table: Table) -> DataFrame:
    """Profile each field of a feed: null, blank and distinct counts, maximum length and most frequent raw value."""
    value, count = col("value"), col("count")
    counts = (
        feed.select("seq", *table.columns)
        .distinct()
        .unpivot([], table.columns, "field", "value")
    )
    counts = counts.groupBy("field", "value").count()
    # Ensure every field has an output row, even if the feed is empty.
    all_fields = feed.sparkSession.range(1).select(
        explode(lit(table.columns)).alias("field")
    )
    return (
        counts.unionByName(
            all_fields.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("field")
        .agg(
            F.sum(count).alias("records"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(when(value.isNotNull(), struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
    )
