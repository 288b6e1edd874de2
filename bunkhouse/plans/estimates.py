"""Sketches and sampling: approximate results with known error bounds and small, fixed-size state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from bunkhouse.operators.skew import lookup_join

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 registers take 16 kB and give a standard error of 0.8%.
_HLL_PRECISION = 14
_SAMPLING_RESOLUTION = 1_000_000


def estimate_age_quantiles(
    students: DataFrame, as_of: date, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return the exact ``students`` count and approximate ``age_days`` percentile per ``sex`` and ``percent``."""
    age_days = datediff(lit(as_of), "birthday")
    quantiles = percentile_approx(
        age_days, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    per_sex = students.groupBy("sex").agg(
        count("*").alias("students"), quantiles.alias("age_days")
    )
    exploded = per_sex.select(
        "sex",
        "students",
        inline(arrays_zip(lit(list(percents)).alias("percent"), "age_days")),
    )
    return exploded.select("sex", "percent", "students", "age_days")


def daily_id_sketches(records: DataFrame) -> DataFrame:
    """Return the number of ``records`` and a HyperLogLog ``sketch`` of their ids per ``received_date``."""
    return records.groupBy(col("received_at").cast("date").alias("received_date")).agg(
        count("*").alias("records"),
        hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
    )


def distinct_ids_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct student counts. The unpartitioned window has only one row per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_date"))
    return sketches.select(
        "received_date",
        "records",
        hll_sketch_estimate("sketch").alias("students"),
        hll_sketch_estimate(cumulative_sketch).alias("students_so_far"),
    )


def distinct_ids_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct ``students`` in an inclusive date range."""
    in_range = sketches.where(col("received_date").between(start_date, end_date))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("students"))


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.005
) -> DataFrame:
    """Return each ``raw_value`` making up at least ``min_support`` of the non-null rows, with its count as ``estimate``.

    The first pass keeps 2 / ``min_support`` counters per task and has no false negatives. The second
    counts only those candidates, so the many rare values are never shuffled.
    """
    values = df.select(col(column).alias("raw_value")).dropna()
    candidates = values.freqItems(["raw_value"], min_support / 2).select(
        explode("raw_value_freqItems").alias("candidate")
    )
    labelled = values.join(
        broadcast(candidates), col("raw_value") == col("candidate"), "left"
    )
    counts = labelled.groupBy("candidate").count()
    frequencies = counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy())
    )
    frequent = frequencies.where(isnotnull("candidate") & (col("share") >= min_support))
    return frequent.select(
        col("candidate").alias("raw_value"), col("count").alias("estimate")
    )


def sample_rooms(
    rooms: DataFrame, students: DataFrame, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return a sample of rooms and all of their students. Sampling depends only on the room id and ``seed``."""

    def is_sampled(room_column: str) -> Column:
        return (
            pmod(xxhash64(lit(seed), room_column), _SAMPLING_RESOLUTION)
            < fraction * _SAMPLING_RESOLUTION
        )

    sampled_rooms = rooms.where(is_sampled("id"))
    # Prefilter students with the same predicate, so the join only has to drop those in unknown rooms.
    sampled_students = lookup_join(
        students.where(is_sampled("room")),
        sampled_rooms.select(col("id").alias("room")),
        "room",
        "left_semi",
        spread_by=["id"],
    )
    return sampled_rooms, sampled_students.select(students.columns)
