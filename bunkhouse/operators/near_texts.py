"""Find texts within edit distance 1 without pairwise comparison.

An edit inserts, deletes or substitutes one code point. Input rows have ``text``, ``block`` (the blocking
key) and a row key, and only texts in the same block can match. Each text has a wildcard pattern for every
edit position, e.g. ``anna``, ``anja`` and ``ana`` all have ``an_a``, and two texts share a pattern if and
only if they match. Texts are shuffled before being expanded into patterns, and each task outputs only
the shared patterns or the edges derived from them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)
from pyspark.sql.types import StructType

from bunkhouse.functions.numbers import integer_divide
from bunkhouse.operators.sizes import estimate_expansion_partitions
from bunkhouse.operators.skew import find_hot_keys, lookup_join, get_rows_per_slice
from bunkhouse.storage.scratch import materialize
from bunkhouse.workers import ship_library

PATTERN_COLUMNS = ("block", "gap", "rest")

_NUM_SEGMENTS = 4
# Splitting a block replicates its texts about five times, so it is only worthwhile for very large blocks.
_MAX_SLICES_PER_UNSPLIT_BLOCK = 10
_HASH_BASE = 0x9E3779B97F4A7C15


def link_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return edges (``id``, ``linked_id``) that connect all near-duplicate texts.

    The edges form star graphs: ids connected within a task are linked to their minimum id, which
    yields the same connected components as linking all pairs. Two stars share an id only if that id
    has multiple rows, or if its block is skewed and therefore split by signature.
    """
    non_null = texts.select("id", "block", "text").dropna()
    skewed_blocks = _find_skewed_blocks(texts)
    num_partitions = estimate_expansion_partitions(texts)
    is_skewed = _block_hash().isin(skewed_blocks)
    edges = _link_within_cells(
        non_null.where(~is_skewed), _block_hash(), num_partitions
    )
    if not skewed_blocks:
        return edges
    skewed_rows = non_null.where(is_skewed)
    distinct_texts = materialize(
        skewed_rows.groupBy("block", "text").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    duplicated_texts = materialize(
        distinct_texts.where("id < last_id").select(
            "block", "text", col("id").alias("linked_id")
        )
    )
    exact_edges = lookup_join(
        skewed_rows, duplicated_texts, ["block", "text"], spread_by=["id"]
    ).select("id", "linked_id")
    fuzzy_edges = _link_within_cells(
        _with_signatures(distinct_texts.drop("last_id")), col("outline"), num_partitions
    )
    return edges.unionByName(exact_edges.where("id <> linked_id")).unionByName(
        fuzzy_edges
    )


def find_one_edit_candidates(
    texts: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``texts`` exactly one edit from a ``reference`` text. May include false positives."""
    signatures = _with_signatures(texts)
    text_hash = xxhash64("text")
    reference_signatures = _with_signatures(reference).select(
        "outline", text_hash.alias("spelling"), *keys
    )
    relevant = lookup_join(
        reference_signatures,
        signatures.select("outline").distinct(),
        "outline",
        "left_semi",
        spread_by=keys,
    )
    hash_ranges = relevant.groupBy("outline").agg(
        F.min("spelling").alias("a"), F.max("spelling").alias("b")
    )
    matched = lookup_join(
        signatures, materialize(hash_ranges), "outline", spread_by=keys
    )
    return materialize(
        matched.where((col("a") != text_hash) | (col("b") != text_hash))
        .select(texts.columns)
        .distinct()
    )


def with_shared_patterns(texts: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Explode each row by the patterns (``PATTERN_COLUMNS``) it shares with a different text in its block.

    May include extra patterns. Each block runs in one task, unless skewed: then its distinct texts are split by signature.
    """
    non_null = texts.where(isnotnull("text"))
    skewed_blocks = _find_skewed_blocks(texts)
    num_partitions = estimate_expansion_partitions(texts)
    is_skewed = _block_hash().isin(skewed_blocks)
    patterns = _with_shared_gaps(
        non_null.where(~is_skewed), _block_hash(), num_partitions
    )
    if skewed_blocks:
        skewed_rows = non_null.where(is_skewed)
        signatures = _with_signatures(skewed_rows.select("block", "text").distinct())
        gaps = materialize(
            _with_shared_gaps(signatures, col("outline"), num_partitions)
            .drop("outline")
            .distinct()
        )
        patterns = patterns.unionByName(
            lookup_join(skewed_rows, gaps, ["block", "text"], spread_by=keys)
        )
    remainder = concat(
        left("text", "gap"), substr("text", col("gap") + col("width") + 1)
    )
    return materialize(patterns.select(*texts.columns, "gap", remainder.alias("rest")))


def _block_hash() -> Column:
    return xxhash64("block")


def _find_skewed_blocks(texts: DataFrame) -> list[int]:
    """Return the hashes of blocks that are too large for a single task."""
    max_rows = _MAX_SLICES_PER_UNSPLIT_BLOCK * get_rows_per_slice(texts.sparkSession)
    return [
        block_hash
        for block_hash, size in find_hot_keys(texts, _block_hash()).rows.items()
        if size > max_rows
    ]


def _group_into_buckets(
    df: DataFrame, cell: Column, num_partitions: int
) -> GroupedData:
    """Add ``cell`` (a block or signature hash) and bucket the rows by it for processing in a Python UDF."""
    ship_library(df.sparkSession)
    # Multiple buckets per partition balance the load and keep each Arrow table small.
    bucketed = df.withColumn("bucket", pmod(cell, 4 * num_partitions)).repartition(
        num_partitions, "bucket"
    )
    return bucketed.withColumn("cell", cell).groupBy("bucket")


def _link_within_cells(df: DataFrame, cell: Column, num_partitions: int) -> DataFrame:
    """Return edges (``id``, ``linked_id``) that connect all near-duplicates within each ``cell``."""
    id_type = df.schema["id"].dataType
    schema = StructType().add("id", id_type).add("linked_id", id_type)
    return _group_into_buckets(df, cell, num_partitions).applyInArrow(
        _build_star_edges, schema
    )


def _build_star_edges(bucket: pa.Table) -> pa.Table:
    """Link each id to the minimum id in its connected component. Hash matches are verified against the texts."""
    row_indices = np.arange(len(bucket))
    first_indices = _first_occurrence_indices(bucket.select(["cell", "block", "text"]))
    distinct_indices = row_indices[row_indices == first_indices]
    positions, gaps, widths = _find_shared_gaps(bucket.take(distinct_indices))
    candidates = distinct_indices[positions]
    text_gaps = zip(
        bucket["text"].take(candidates).to_pylist(), gaps.tolist(), widths.tolist()
    )
    remainders = pa.array(
        (text[:gap] + text[gap + width :] for text, gap, width in text_gaps),
        pa.large_string(),
    )
    matches = candidates[
        _first_occurrence_indices(
            pa.table(
                [bucket["block"].take(candidates), gaps, remainders], PATTERN_COLUMNS
            )
        )
    ]

    ids, nodes = np.unique(bucket["id"].to_numpy(), return_inverse=True)
    labels = _label_components(
        len(ids),
        nodes[np.append(row_indices, candidates)],
        nodes[np.append(first_indices, matches)],
    )
    # Keep each component's edges contiguous for better compression and aggregation.
    sorted_nodes = np.argsort(labels, kind="stable")
    leaves = sorted_nodes[labels[sorted_nodes] != sorted_nodes]
    ids = pa.array(ids, bucket["id"].type)
    return pa.table({"id": ids.take(leaves), "linked_id": ids.take(labels[leaves])})


def _first_occurrence_indices(table: pa.Table) -> np.ndarray:
    """Return the index of each row's first occurrence."""
    codes = [
        column.combine_chunks().dictionary_encode().indices.to_numpy()
        for column in table.columns
    ]
    return (
        pd.Series(np.arange(len(table)))
        .groupby(codes, sort=False)
        .transform("first")
        .to_numpy(np.int64)
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its connected component, given edges between ``src`` and ``dst``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _with_shared_gaps(df: DataFrame, cell: Column, num_partitions: int) -> DataFrame:
    """Explode each row by the patterns shared in its ``cell``, adding the wildcard's offset (``gap``) and ``width``."""

    def explode_gaps(bucket: pa.Table) -> pa.Table:
        indices, gaps, widths = _find_shared_gaps(bucket).astype(np.int32)
        return pa.table(
            [*bucket.select(input_schema.names).take(indices).columns, gaps, widths],
            [*input_schema.names, "gap", "width"],
        )

    input_schema = df.schema.toNullable()
    output_schema = StructType(
        [*input_schema, *StructType.fromDDL("gap INT, width INT")]
    )
    return _group_into_buckets(df, cell, num_partitions).applyInArrow(
        explode_gaps, output_schema
    )


def _find_shared_gaps(bucket: pa.Table) -> np.ndarray:
    """Find row indices, gaps and widths of shared patterns by polynomial hash. Collisions only add false positives."""
    text = bucket["text"]
    lengths = pc.utf8_length(text).to_numpy()
    codes = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32) + 1
    offsets = np.cumsum(lengths) - lengths
    cells = bucket["cell"].to_numpy().view(np.uint64)

    def iter_hash_terms() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        active_rows = np.arange(len(lengths))
        for gap in range(lengths.max() + 1):
            longer_rows = active_rows[lengths[active_rows] > gap]
            weight = np.uint64(pow(_HASH_BASE, gap, 1 << 64))
            yield gap, active_rows, longer_rows, codes[
                offsets[longer_rows] + gap
            ].astype(np.uint64) * weight
            active_rows = longer_rows

    full_hash, prefix_hash = np.zeros((2, len(lengths)), np.uint64)
    for _, _, longer_rows, term in iter_hash_terms():
        full_hash[longer_rows] += term
    text_ids = text.combine_chunks().dictionary_encode().indices.to_numpy()
    results = []
    for gap, active_rows, longer_rows, term in iter_hash_terms():
        insertion_hash = prefix_hash[active_rows] + (
            full_hash[active_rows] - prefix_hash[active_rows]
        ) * np.uint64(_HASH_BASE)
        indices = np.concatenate([active_rows, longer_rows])
        shared = _find_multi_value_keys(
            np.concatenate([insertion_hash, full_hash[longer_rows] - term])
            + cells[indices],
            text_ids[indices],
        )
        results.append(
            np.broadcast_arrays(indices[shared], gap, shared >= len(active_rows))
        )
        prefix_hash[longer_rows] += term
    return np.concatenate(results, axis=1)


def _find_multi_value_keys(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of keys that have more than one distinct value."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    same_key = keys[1:] == keys[:-1]
    group_ids = np.concatenate([[0], np.cumsum(~same_key)])
    is_multi_value = np.zeros(len(keys), bool)
    is_multi_value[group_ids[1:][same_key & (values[1:] != values[:-1])]] = True
    return order[is_multi_value[group_ids]]


def _with_signatures(texts: DataFrame) -> DataFrame:
    """Explode each row into a few signature hashes (``outline``). Near-duplicates share at least one.

    Split the shorter of two matching texts into equal segments. A single edit affects only one segment,
    so both texts share the prefix before it and a suffix as long as the segments after it.
    """
    text = col("text")
    segment_length = col("part_length")

    def hash_without_segment(segment: int) -> Column:
        prefix_len = segment_length * segment
        suffix_len = segment_length * (_NUM_SEGMENTS - 1 - segment)
        return xxhash64(
            "block",
            segment_length,
            lit(segment),
            left(text, prefix_len),
            substr(text, -suffix_len, suffix_len),
        )

    min_length, max_length = (
        integer_divide(length(text) - deletions, _NUM_SEGMENTS).cast("int")
        for deletions in (1, 0)
    )
    segmented = texts.withColumn(
        "part_length", explode(sequence(min_length, max_length))
    )
    return segmented.select(
        *texts.columns,
        explode(array(*map(hash_without_segment, range(_NUM_SEGMENTS)))).alias(
            "outline"
        ),
    )
