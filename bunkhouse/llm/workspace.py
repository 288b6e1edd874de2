"""Scratch space for multi-step operators, which would otherwise retain the shuffle files of every step."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.storage.scratch import materialized

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared checkpoint directory until the context exits.

    Spark can recover from executor loss using those tables, so each step's shuffle files are deleted
    as soon as it finishes.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ExitStack() as stack:
            yield lambda df: stack.enter_context(materialized(df))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
