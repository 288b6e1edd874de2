"""Broadcast and partitioning decisions based on the optimizer's size estimates, without running a job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_EXPANDING_TASK = 8 << 20
# The optimizer returns a huge estimate when the size is unknown.
_MAX_PLAUSIBLE_TASKS = 1 << 20
_KEY_SIZE_MARGIN = 3


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_bytes(df) <= conf.autoBroadcastJoinThreshold()


def are_keys_broadcastable(keys: DataFrame) -> bool:
    """Like ``is_broadcastable``, with a margin because key columns in well-compressed files are underestimated."""
    conf = keys.sparkSession._jsparkSession.sessionState().conf()
    return _KEY_SIZE_MARGIN * estimate_bytes(keys) <= conf.autoBroadcastJoinThreshold()


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in ``table`` whose keys occur in ``batch``.

    If the batch's keys are small enough, a large table is filtered during the scan by a broadcast semi
    join, so a small load never shuffles the table. Otherwise the table is returned unfiltered.
    """
    batch_keys = batch.select(*keys)
    if is_broadcastable(table) or not are_keys_broadcastable(batch_keys):
        return table
    return table.join(broadcast(batch_keys.distinct()), list(keys), "left_semi")


def estimate_expansion_partitions(df: DataFrame) -> int:
    """Return a partition count that scales with ``df`` and leaves room for each partition to expand many times over."""
    spark = df.sparkSession
    num_partitions = math.ceil(estimate_bytes(df) / _BYTES_PER_EXPANDING_TASK)
    if num_partitions > _MAX_PLAUSIBLE_TASKS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, num_partitions)


def has_full_parallelism(df: DataFrame) -> bool:
    """Return whether a scan is large enough to give every core a full partition."""
    partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        estimate_bytes(df)
        >= df.sparkSession.sparkContext.defaultParallelism * partition_bytes
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan ahead of expensive processing if it has too few bytes and files to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = math.ceil(estimate_bytes(df) / _MIN_BYTES_PER_TASK)
    if (
        max_partitions <= 1
        or has_full_parallelism(df)
        or len(df._jdf.inputFiles()) >= cores
    ):
        return df
    return df.repartition(min(cores, max_partitions), key)
