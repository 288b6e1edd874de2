"""Salted joins that spread a hot key, such as the room of all unallocated students, over many tasks.

Sampling only affects how the data is partitioned. Every row takes part in the join, so results
never depend on the sample.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bunkhouse.operators.sizes import is_broadcastable

# Session config: the per-key row count above which a key is salted.
ROWS_PER_SLICE_CONF = "spark.bunkhouse.rowsPerSlice"

_DEFAULT_ROWS_PER_SLICE = 20_000
_SAMPLES_PER_SLICE = 50
_SLICES_PER_PARTITION = 4
# Keys beyond this limit each hold under 0.1% of the rows and are not salted.
_MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the hot keys, and the target number of rows per slice (salt bucket)."""

    rows: Mapping[int, float]
    slice_rows: float

    def slices(self, key: Column) -> Column:
        """Return the number of slices for ``key``, or 1 if it is not a hot key."""
        if not self.rows:
            return lit(1)
        map_entries = ", ".join(
            f"{value}L, {math.ceil(count / self.slice_rows)}"
            for value, count in self.rows.items()
        )
        return when(self.holds(key), expr(f"map({map_entries})")[key]).otherwise(1)

    def holds(self, key: Column) -> Column:
        """Return whether ``key`` is a hot key."""
        return key.isin(list(self.rows))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured limit on rows per key for a single task."""
    return int(spark.conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE)))


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Estimate which values of an integer ``key`` have too many rows for one task."""
    spark = df.sparkSession
    threshold = get_rows_per_slice(spark)
    fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
    top_keys = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg((F.count("key") / fraction).alias("rows"))
        .where(col("rows") > threshold)
        .orderBy(desc("rows"))
        .take(_MAX_HOT_KEYS)
    )
    estimates = dict(top_keys)
    max_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return HotKeys(estimates, max(threshold, sum(estimates.values()) / max_slices))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per join key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, hot keys are salted
    with a hash of the ``spread_by`` columns, and their lookup rows are replicated for each salt value.
    Unlike a random salt, the hash sends a row to the same partition when a task is retried.

    ``sample_from`` is a cheaper DataFrame with the same keys, to sample when ``df`` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    if is_broadcastable(df):
        # An input small enough to broadcast cannot overload an executor, so skip salting.
        return df.join(lookup, join_keys, how)
    key_hash = xxhash64(*join_keys)
    hot_keys = find_hot_keys(df if sample_from is None else sample_from, key_hash)
    if not hot_keys.rows:
        return df.join(lookup, join_keys, how)
    num_slices = hot_keys.slices(key_hash)
    salted = df.withColumn("_slice", pmod(F.hash(*spread_by), num_slices))
    # Align the key types, since equal values of different types can hash differently.
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in join_keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        "_slice", explode(sequence(lit(0), num_slices - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_slice"], how).drop("_slice")
