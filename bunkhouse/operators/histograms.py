"""Exact ranks and medians computed from value histograms.

A window over raw rows would sort an entire group in one task. These windows process one row per distinct
value, so they suit low-cardinality columns such as ages, dates and rounded averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bunkhouse.functions.numbers import integer_divide
from bunkhouse.operators.skew import lookup_join


def build_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and value, with its ``count``, the row count ``below`` it and the group ``total``."""
    window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, column).count()
    return counts.withColumns(
        {
            "below": F.sum("count").over(window.orderBy(column)) - col("count"),
            "total": F.sum("count").over(window),
        }
    )


def value_at(keys: Sequence[str], column: str, position: Column) -> Column:
    """Compute the value at zero-based ``position`` in each sorted group from a histogram."""
    return F.max(when(col("below") <= position, col(column))).over(
        Window.partitionBy(*keys)
    )


def median(keys: Sequence[str], column: str) -> Column:
    """Compute each group's median from a histogram, averaging the two middle values for even-sized groups."""
    total = col("total")
    return (
        value_at(keys, column, integer_divide(total - 1, 2))
        + value_at(keys, column, integer_divide(total, 2))
    ) / 2


def leave_one_out_median(keys: Sequence[str], column: str) -> Column:
    """Compute each group's median from a histogram, excluding one occurrence of the current value.

    Groups must have at least two rows.
    """

    def leave_one_out_value_at(position: Column) -> Column:
        is_before_current = position < col("below")
        return when(is_before_current, value_at(keys, column, position)).otherwise(
            value_at(keys, column, position + 1)
        )

    other_count = col("total") - 1
    return (
        leave_one_out_value_at(integer_divide(other_count - 1, 2))
        + leave_one_out_value_at(integer_divide(other_count, 2))
    ) / 2


def with_ranks(df: DataFrame, key: str, **order_exprs: Column) -> DataFrame:
    """Add a rank column per named expression: 1 plus the number of rows with a lower value. Values must not be null."""
    with_values = df.withColumns(
        {f"_{name}": expr for name, expr in order_exprs.items()}
    )
    ranked = with_values
    for name in order_exprs:
        value_column = f"_{name}"
        ranks = build_histogram(with_values, [], value_column).select(
            value_column, (col("below") + 1).alias(name)
        )
        ranked = lookup_join(
            ranked, ranks, value_column, spread_by=[key], sample_from=with_values
        )
    return ranked.select(*df.columns, *order_exprs)
