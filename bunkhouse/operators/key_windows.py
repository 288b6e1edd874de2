"""Skew-aware window functions that spread the rows of a hot key across multiple tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from bunkhouse.operators.skew import find_hot_keys

# Sampling this many rows per boundary yields slices of roughly equal size.
_SAMPLES_PER_BOUNDARY = 8


class KeyWindow:
    """Window functions over ``PARTITION BY key ORDER BY order``, for keys whose rows fit in one task."""

    def __init__(self, key: str, order: Sequence[str]) -> None:
        self._within = Window.partitionBy(key).orderBy(*order)

    def with_row_number(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return df.withColumn(
            output_column, F.row_number().over(self._within).cast("long")
        )

    def with_previous(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the value of ``column`` from the key's previous row, or null for the first row."""
        return df.withColumn(output_column, lag(column).over(self._within))

    def with_next(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the value of ``column`` from the key's next row, or null for the last row."""
        return df.withColumn(output_column, lead(column).over(self._within))


def apply_key_window(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, KeyWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window)``. Requires a non-null integer ``key`` and an ``order`` without ties.

    Non-skewed keys use a standard window. Any hot keys are split into slices and processed
    separately, which does not change the result.
    """
    hot_keys = find_hot_keys(df, col(key))
    if not hot_keys.rows:
        return transform(df, KeyWindow(key, order))
    is_hot = hot_keys.holds(col(key))
    sliced = _with_slice(df.where(is_hot), struct(key, *order), hot_keys.slice_rows)
    non_skewed = transform(df.where(~is_hot), KeyWindow(key, order))
    return non_skewed.unionByName(
        transform(sliced, _SlicedWindow(key, order)).drop("_slice")
    )


class _SlicedWindow(KeyWindow):
    """Evaluates a window function within each ``_slice``, then adjusts it using a summary with one row per slice.

    The summary is safe to broadcast: there are only a few slices per shuffle partition, regardless of data size.
    """

    def __init__(self, key: str, order: Sequence[str]) -> None:
        self._slice = [key, "_slice"]
        self._position = struct(*order)
        self._within = Window.partitionBy(self._slice).orderBy(*order)
        self._across = Window.partitionBy(key).orderBy("_slice")

    def with_row_number(self, df: DataFrame, output_column: str) -> DataFrame:
        slice_offset = F.sum("_summary").over(self._across) - col("_summary")
        row_number = col("_carried") + F.row_number().over(self._within)
        return self._carry(df, count("*"), slice_offset).select(
            *df.columns, row_number.alias(output_column)
        )

    def with_previous(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        return self._with_neighbour(
            df, column, output_column, lag, max_by(column, self._position)
        )

    def with_next(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        return self._with_neighbour(
            df, column, output_column, lead, min_by(column, self._position)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        column: str,
        output_column: str,
        shift: Callable[..., Column],
        boundary_value: Column,
    ) -> DataFrame:
        in_same_slice = shift(lit(True)).over(self._within)
        value = when(in_same_slice, shift(column).over(self._within)).otherwise(
            col("_carried")
        )
        with_carry = self._carry(
            df, boundary_value, shift("_summary").over(self._across)
        )
        return with_carry.select(*df.columns, value.alias(output_column))

    def _carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        summaries = df.groupBy(self._slice).agg(summary_expr.alias("_summary"))
        carry_values = summaries.select(*self._slice, carry_expr.alias("_carried"))
        return df.join(broadcast(carry_values), self._slice, "left")


def _with_slice(df: DataFrame, sort_key: Column, rows_per_slice: float) -> DataFrame:
    """Add ``_slice``: the number of sampled range boundaries at or below ``sort_key``, found by binary search."""
    sample = df.select(sort_key.alias("cut")).sample(
        min(1.0, _SAMPLES_PER_BOUNDARY / rows_per_slice), seed=0
    )
    sampled_boundaries = F.filter(
        sort_array(collect_list("cut")), lambda _, i: i % _SAMPLES_PER_BOUNDARY == 0
    )
    boundary_count, boundaries_json = sample.agg(
        size(sampled_boundaries), to_json(sampled_boundaries)
    ).first()
    # A literal keeps the boundaries stable across task retries. Sort them again because JSON rounds timestamps.
    boundaries = sort_array(
        from_json(lit(boundaries_json), ArrayType(sample.schema["cut"].dataType))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = lit([2**power for power in range(boundary_count.bit_length(), -1, -1)])
    return df.withColumn("_slice", aggregate(step_sizes, lit(0), advance_search))
