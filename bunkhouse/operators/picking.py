"""Select the first, last or top N rows per key.

These operators are built on aggregations, so partial aggregation reduces the rows before the shuffle
and even a heavily duplicated key causes no skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    get,
    isnull,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
)

_BUCKETS_PER_RANK = 8


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_per_key(df, keys, order_by, max_by)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], score: str, key: str, places: int
) -> DataFrame:
    """Return the top ``places`` rows per group by ascending ``score`` (nulls last), then ``key``, ranked as ``place``.

    The number of groups must be small. Rows are hashed into buckets, and any row scoring above the
    minimums of ``places`` different buckets is pruned, which leaves very little to sort.
    Even with many ties, Spark limits each task to ``places`` rows per group before the shuffle.
    """
    bucket = pmod(F.hash(key), _BUCKETS_PER_RANK * places)
    bucket_mins = df.groupBy(*group_by, bucket).agg(F.min(score).alias("_best"))
    thresholds = bucket_mins.groupBy(*group_by).agg(
        get(sort_array(collect_list("_best")), places - 1).alias("_bar")
    )
    candidates = df.join(broadcast(thresholds), list(group_by)).where(
        isnull("_bar") | (col(score) <= col("_bar"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_by).orderBy(asc_nulls_last(score), key)
    )
    return candidates.select(*df.columns, rank.alias("place")).where(
        col("place") <= places
    )


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_picked")
    )
    return selected.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
