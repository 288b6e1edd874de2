"""Null, type and length checks on incoming records."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from bunkhouse.functions.fields import violated_rule, cast_field
from bunkhouse.schema import Field, Table


def check(records: DataFrame, table: Table) -> DataFrame:
    """Validate and cast the string fields of ``records`` to the table's types, in one pass without a shuffle.

    Fields that fail validation become null. Other columns pass through, and two are added:
    ``raw``, a struct of the original values, and ``valid``.
    """
    passthrough_columns = [
        name for name in records.columns if name not in table.columns
    ]
    # A generator blocks predicate pushdown, so downstream filters reuse these values instead of parsing again.
    typed = records.select(
        *passthrough_columns,
        inline(_cast_fields(table)),
        struct(*table.columns).alias("raw"),
    )
    return typed.withColumn(
        "valid", expr(" AND ".join(f"`{name}` IS NOT NULL" for name in table.columns))
    )


def filter_valid(checked: DataFrame) -> DataFrame:
    """Return the typed records that passed ``check``, dropping the ``valid`` and ``raw`` columns."""
    return checked.where("valid").drop("valid", "raw")


def compact_raw(checked: DataFrame, table: Table) -> DataFrame:
    """Null out ``raw`` values that match their typed field's string form, to avoid storing or shuffling them twice."""
    return _transform_raw(checked, table, nullif)


def restore_raw(compacted: DataFrame, table: Table) -> DataFrame:
    """Restore the ``raw`` values removed by ``compact_raw``."""
    return _transform_raw(compacted, table, coalesce)


@cache
def violations(table: Table) -> Column:
    """Return an array column with the ``field`` and ``rule`` of each violation, for use on the output of ``check``."""

    def field_violation(field: Field) -> Column:
        rule = violated_rule(field, col(f"raw.{field.name}"))
        violation = struct(lit(field.name).alias("field"), rule.alias("rule"))
        return when(isnull(field.name), array(violation)).otherwise(array())

    return concat(*map(field_violation, table.fields)).alias("violations")


def _transform_raw(
    checked: DataFrame, table: Table, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    raw_fields = (
        combine(col(f"raw.{name}"), col(name).cast("string")).alias(name)
        for name in table.columns
    )
    return checked.withColumn("raw", struct(*raw_fields))


@cache
def _cast_fields(table: Table) -> Column:
    return array(
        struct(
            *(
                cast_field(field, col(field.name)).alias(field.name)
                for field in table.fields
            )
        )
    )
