"""Data quality reports for the stored tables, since their files do not enforce constraints."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from bunkhouse.functions.ages import start_of_day
from bunkhouse.functions.fields import is_blank
from bunkhouse.schema import ROOM, SPARK_TYPES, STUDENT, Table


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile a stored table's columns: ``column_name``, ``column_no``, ``kind`` and ``filled`` (non-null count)."""
    kind_by_type = {data_type: kind for kind, data_type in SPARK_TYPES.items()}
    profiles = (
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(kind_by_type[field.dataType]).alias("kind"),
            count(field.name).alias("filled"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def audit_rooms(rooms: DataFrame) -> DataFrame:
    """Return the number of ``failing`` rooms and their lowest id (``first_id``) per ``check_name``."""
    return _count_failures(
        _with_unit_count(rooms), _build_row_checks(ROOM)
    ).unionByName(_check_duplicate_ids(rooms))


def audit_students(rooms: DataFrame, students: DataFrame, as_of: date) -> DataFrame:
    """Return the number of ``failing`` students and their lowest id (``first_id``) per ``check_name``.

    In addition to constraint violations, this flags valid values that distort the reports.
    """
    anomaly_checks = {
        "future_birthday": col("birthday") > start_of_day(as_of),
        "other_sex": ~col("sex").isin("F", "M"),
    }
    per_room = students.groupBy("room").agg(
        F.min("id").alias("id"), count("*").alias("count")
    )
    unmatched = per_room.join(
        rooms.select(col("id").alias("room")), "room", "left_anti"
    )
    return (
        _count_failures(
            _with_unit_count(students), {**_build_row_checks(STUDENT), **anomaly_checks}
        )
        .unionByName(_check_duplicate_ids(students))
        .unionByName(_count_failures(unmatched, {"unknown_room": lit(True)}))
    )


def _build_row_checks(table: Table) -> dict[str, Column]:
    length_limited_fields = [field for field in table.fields if field.max_length]
    return {
        "null_field": reduce(or_, map(isnull, table.columns)),
        "too_long": reduce(
            or_,
            (length(field.name) > field.max_length for field in length_limited_fields),
        ),
        "blank_name": is_blank(col("name")),
    }


def _check_duplicate_ids(df: DataFrame) -> DataFrame:
    return _count_failures(
        df.groupBy("id").agg(count("id").alias("count")),
        {"repeated_id": col("count") > 1},
    )


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("count", lit(1))


def _count_failures(groups: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Run all checks in one pass over ``groups``, where each row holds a group's row ``count`` and lowest ``id``."""
    results = (
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(when(is_failing, col("count"))), lit(0)).alias("failing"),
            F.min(when(is_failing, col("id"))).alias("first_id"),
        )
        for name, is_failing in checks.items()
    )
    return groups.agg(array(*results).alias("results")).select(inline("results"))
