"""Bounded, deterministic stratified sampling of labelled texts for training small classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 500

_OVERSAMPLING = 2
_SAMPLING_HASH_BITS = 53


@dataclass(frozen=True)
class Stratum:
    """The sampled texts for one label and that label's row count before sampling."""

    texts: list[str]
    rows: int


def sample_by_label(
    texts_df: DataFrame, labels_df: DataFrame, max_per_label: int, max_chars: int
) -> dict[object, Stratum]:
    """Sample distinct excerpts from up to ``max_per_label`` texts per label, given (key, text) and (key, label) rows.

    A key's hash determines whether it is sampled and where its excerpt of at most ``max_chars`` characters
    starts, so the sample does not depend on partitioning. Only sampled keys are broadcast, and unsampled
    texts are never shuffled. Rows containing nulls are dropped.
    """
    labels_df = labels_df.toDF("key", "label").dropna()
    label_counts = dict(labels_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not label_counts:
        return {}
    thresholds = [
        2.0**_SAMPLING_HASH_BITS * _OVERSAMPLING * max_per_label / n_rows
        for n_rows in label_counts.values()
    ]
    sampled_keys_df = (
        labels_df.withColumn(
            "lot", shiftrightunsigned(xxhash64("key"), 64 - _SAMPLING_HASH_BITS)
        )
        .where(
            col("lot")
            < map_from_arrays(lit(list(label_counts)), lit(thresholds))[col("label")]
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        .where(col("place") <= max_per_label)
    )
    start = pmod("lot", greatest(length("text") - max_chars, lit(0)) + 1).cast("int")
    excerpts_df = (
        texts_df.toDF("key", "text")
        .dropna()
        .join(broadcast(sampled_keys_df), "key")
        .groupBy("label", "lot")
        .agg(F.min(col("text").substr(start + 1, lit(max_chars))))
    )
    excerpts_by_label = {}
    for label, _, excerpt in sorted(excerpts_df.collect()):
        excerpts_by_label.setdefault(label, {})[excerpt] = None
    return {
        label: Stratum(list(excerpts), label_counts[label])
        for label, excerpts in excerpts_by_label.items()
    }
