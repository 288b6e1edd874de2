"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The
dimensions are split into ``m`` slices. On each partition, every slice produces one list of partial
scores per query, and a row's score is the sum of its ``m`` partial scores.

1. Take the top ``k`` rows of each list. The ``k``-th highest score among them is a safe cutoff.
2. Broadcast the cutoff. A row that meets it must score at least ``cutoff / m`` in some list, so only
   rows with a partial score at or above that uniform threshold are candidates.
3. Look up the remaining partial scores of the candidates to compute their exact scores.

All slices of a row are processed in the same task, so the lookups need no shuffle. Each task emits at
most ``k`` rows per query, regardless of ties.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    size,
    transform,
)

from bunkhouse.llm.rows import MEGABYTE, map_batches, quoted_col
from bunkhouse.storage.scratch import materialized, create_scratch_folder

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
_QUERIES_PER_TILE = 128
_ROWS_PER_TILE = 4096
_NO_SCORE = np.iinfo(np.int64).min


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    slices: int = 2,
    broadcast_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Return the top ``k`` rows of ``vectors`` per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and a vector column; other columns are ignored. Each component ``x``
    is quantized to ``floor(scale * x)``, so scores are exact integers. Ties are broken by lowest id,
    and a query never matches the row with its own id. Shorter vectors are zero-padded.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its scaled
    squared norm is at least 2^62. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, the result is empty.

    Queries are broadcast in blocks of at most ``broadcast_bytes``, and each block scans the rows twice.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1.")
    spark = vectors.sparkSession
    results_path = create_scratch_folder(spark)
    quantize = partial(
        _quantize_vectors, id_column=id_column, vector=vector, scale=scale
    )
    with materialized(quantize(vectors)) as vectors_df, materialized(
        quantize(queries)
    ) as queries_df:
        num_dims = queries_df.agg(F.max(size("vector"))).first()[0] or 1
        for query_block in _blocks(
            queries_df, num_dims, max(1, broadcast_bytes // (8 * (num_dims + k)))
        ):
            queries_bc = spark.sparkContext.broadcast(query_block)
            candidates_df = _rank_candidates(
                vectors_df, queries_bc, slices, k, partial(_select_top_per_list, k + 1)
            )
            cutoffs_bc = spark.sparkContext.broadcast(
                _get_score_cutoffs(candidates_df.where(col("rank") == k), query_block)
            )
            top_k_df = _rank_candidates(
                vectors_df,
                queries_bc,
                slices,
                k,
                partial(_select_by_cutoff, cutoffs_bc),
            )
            top_k_df.write.mode("append").parquet(results_path)
            queries_bc.destroy()
            cutoffs_bc.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, num_dims: int) -> "_Vectors":
        vectors = pc.list_slice(rows["vector"], 0, num_dims)
        matrix = np.zeros((len(vectors), num_dims), np.int64)
        matrix[
            np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors).to_numpy()
        return cls(rows["id"].to_numpy(), matrix)


# Takes partial scores of shape (slices, queries, rows) and the range of queries they cover.
# Returns the query index, row index and exact score of each candidate.
_CandidateSelector = Callable[
    [np.ndarray, slice], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def _quantize_vectors(
    rows: DataFrame, id_column: str, vector: str, scale: int
) -> DataFrame:
    def apply_scale(component: Column) -> Column:
        return component.cast("double") * scale

    # Null and NaN components propagate through the sum and fail the comparison.
    squared_norm = aggregate(
        quoted_col(vector), lit(0.0), lambda acc, x: acc + F.pow(apply_scale(x), 2)
    )
    valid_df = rows.where(quoted_col(id_column).isNotNull() & (squared_norm < 2.0**62))
    quantized = transform(
        quoted_col(vector), lambda component: floor(apply_scale(component))
    )
    return valid_df.groupBy(quoted_col(id_column).cast("long").alias("id")).agg(
        F.min(quantized).alias("vector")
    )


def _blocks(queries: DataFrame, num_dims: int, block_size: int) -> Iterator[_Vectors]:
    """Yield the queries in id order, in blocks of at most ``block_size`` rows."""
    remaining_df = queries
    while len(block := remaining_df.orderBy("id").limit(block_size).toArrow()):
        yield _Vectors.of(block, num_dims)
        remaining_df = queries.where(col("id") > block["id"][-1].as_py())


def _select_top_per_list(
    depth: int, lists: np.ndarray, _: slice
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select rows that rank in the top ``depth`` of any partial score list (phase 1)."""
    depth = min(depth, lists.shape[2])
    candidate_mask = np.zeros(lists.shape[1:], bool)
    for top_indices in np.argpartition(lists, -depth)[:, :, -depth:]:
        np.put_along_axis(candidate_mask, top_indices, True, axis=1)
    return _compute_exact_scores(lists, candidate_mask)


def _get_score_cutoffs(kth_rank_df: DataFrame, query_block: _Vectors) -> np.ndarray:
    """Return the cutoff for each query in the block, or ``_NO_SCORE`` if it has fewer than ``k`` candidates."""
    kth_scores = kth_rank_df.select("query_id", "score").toArrow()
    cutoffs = np.full(len(query_block.ids), _NO_SCORE)
    cutoffs[np.searchsorted(query_block.ids, kth_scores["query_id"].to_numpy())] = (
        kth_scores["score"].to_numpy()
    )
    return cutoffs


def _select_by_cutoff(
    cutoffs: Broadcast, lists: np.ndarray, queries: slice
) -> tuple[np.ndarray, ...]:
    """Prune rows by the uniform threshold, then keep those whose exact score meets the cutoff (phases 2 and 3)."""
    cutoff = cutoffs.value[queries]
    query_idx, row_idx, scores = _compute_exact_scores(
        lists, (lists >= (cutoff // len(lists))[:, None]).any(axis=0)
    )
    meets_cutoff = scores >= cutoff[query_idx]
    return query_idx[meets_cutoff], row_idx[meets_cutoff], scores[meets_cutoff]


def _compute_exact_scores(
    lists: np.ndarray, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_idx, row_idx = np.nonzero(candidate_mask)
    return query_idx, row_idx, lists[:, query_idx, row_idx].sum(axis=0)


def _rank_candidates(
    rows: DataFrame,
    queries_bc: Broadcast,
    slices: int,
    k: int,
    selector: _CandidateSelector,
) -> DataFrame:
    """Rank the candidates chosen by ``selector`` and return the top ``k`` per query."""

    def get_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_block: _Vectors = queries_bc.value
        num_queries, num_dims = query_block.matrix.shape
        top_k = {
            offset: np.empty((3, 0), np.int64)
            for offset in range(0, num_queries, _QUERIES_PER_TILE)
        }
        for tile in _iter_tiles(batches, num_dims):
            for offset, prev_entries in top_k.items():
                query_range = slice(offset, offset + _QUERIES_PER_TILE)
                query_idx, row_idx, scores = selector(
                    _compute_partial_scores(
                        query_block.matrix[query_range], tile.matrix, slices
                    ),
                    query_range,
                )
                entries = np.stack(
                    [query_block.ids[offset + query_idx], tile.ids[row_idx], scores]
                )
                top_k[offset] = _best(
                    np.hstack([prev_entries, entries[:, entries[0] != entries[1]]]), k
                )
        for entries in top_k.values():
            yield pa.record_batch(list(entries), ["query_id", "vec_id", "score"])

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    local_top_k_df = map_batches(
        rows, get_partition_top_k, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _iter_tiles(batches: Iterator[pa.RecordBatch], num_dims: int) -> Iterator[_Vectors]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_TILE):
            yield _Vectors.of(batch.slice(start, _ROWS_PER_TILE), num_dims)


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, slices: int
) -> np.ndarray:
    """Compute the inner products for each slice of dimensions.

    Uses float64 when every sum stays below 2^53, where it is exact and much faster than int64.
    """
    max_sum = int(np.abs(queries).max()) * int(np.abs(rows).max()) * rows.shape[1]
    dtype = np.float64 if max_sum < 2**53 else np.int64
    parts = (
        np.array_split(matrix.astype(dtype), slices, axis=1)
        for matrix in (queries, rows)
    )
    return np.array(
        [query_part @ row_part.T for query_part, row_part in zip(*parts)], np.int64
    )


def _best(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = entries
    entries = entries[:, np.lexsort((vec_ids, -scores, query_ids))]
    ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
    return entries[:, ranks < k]
