"""Exact similarity join on Jaccard distance using recursive Voronoi partitioning.

Each region finds all matches between its *home* sets (the members it owns) and all of its members.
An oversized region is split by sampling pivots from its home sets. Each home set is assigned to the
region of its nearest pivot. Each member is replicated to every region whose pivot is no farther than
the nearest pivot plus twice the maximum match distance. By the triangle inequality, each region then
contains every match of its home sets
(Jacox and Samet, "Metric space similarity joins", 2008; Das Sarma, He and Chaudhuri, "ClusterJoin", 2014).

Spark splits regions until each fits in a task, and each task then continues partitioning locally.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from bunkhouse.llm.arrays import owners, concat_ranges
from bunkhouse.llm.shingles import Threshold
from bunkhouse.llm.workspace import Materializer
from bunkhouse.operators.skew import lookup_join
from bunkhouse.workers import ship_library

_PIVOTS = 16
# Fixed overhead added to each set's shingle count. This also bounds the number of sets per task.
_LOAD_PER_SET = 400
# Stop splitting when a split leaves more than this fraction of the work in one partition.
_WORTHWHILE_SHARE = 0.75
_MATRIX_CELLS = 4_000_000
_LINKS = "a BIGINT, b BIGINT, similarity DOUBLE"


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    keep: Materializer,
    *,
    task_load: int,
    spanning: bool,
) -> DataFrame:
    """Return all matching pairs ``a < b`` with their ``similarity``. A pair may appear more than once.

    ``members`` has the columns ``region``, ``set_id``, ``size`` and ``home``, and ``sets`` maps each
    ``set_id`` to its ``shingles``. Each task receives about ``task_load`` shingles from home sets and as
    many from other members. With ``spanning``, a task only links each set to the lowest id in its local
    connected component, and ``similarity`` is null.
    """
    leaf_dfs = []
    members = members.withColumn("parent_load", lit(float("inf")))
    while True:
        members = keep(_with_region_loads(keep(members)))
        home_load = col("home_load")
        should_split = (home_load > task_load) & (
            home_load <= _WORTHWHILE_SHARE * col("parent_load")
        )
        leaf_dfs.append(members.where(~should_split))
        if members.where(should_split).isEmpty():
            break
        members = _divided(members.where(should_split), sets, threshold, keep)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _Tile(tile.sort_by("set_id"), threshold).links(spanning)

    ship_library(sets.sparkSession)
    tiles_df = _assign_tiles(
        reduce(DataFrame.unionByName, leaf_dfs).join(sets, "set_id"), task_load
    )
    return tiles_df.groupBy("region", "tile").applyInArrow(join_tile, _LINKS)


def intersection_size(left: Column, right: Column) -> Column:
    """Return the size of the intersection of two array columns."""
    return size(array_intersect(left, right)).cast("long")


def _with_region_loads(members: DataFrame) -> DataFrame:
    load = col("size") + _LOAD_PER_SET
    home_load = F.sum(when(col("home"), load)).alias("home_load")
    loads_df = members.groupBy("region").agg(home_load, F.sum(load).alias("load"))
    return lookup_join(members, loads_df.dropna(), "region", spread_by=["set_id"])


def _divided(
    members: DataFrame, sets: DataFrame, threshold: Threshold, keep: Materializer
) -> DataFrame:
    """Split each region into Voronoi subregions and return their members."""
    sample_hash = xxhash64("region", "set_id")
    pivot_ids_df = (
        members.where("home")
        .groupBy("region", pmod(sample_hash, _PIVOTS))
        .agg(min_by("set_id", sample_hash).alias("set_id"))
    )
    pivot = struct("set_id", "shingles")
    pivots_df = keep(
        pivot_ids_df.join(sets, "set_id")
        .groupBy("region")
        .agg(collect_list(pivot).alias("pivots"))
    )

    def compute_pivot_distance(pivot: Column) -> Column:
        total_size = col("size") + size(pivot["shingles"])
        distance = 2 - total_size / (
            total_size - intersection_size(col("shingles"), pivot["shingles"])
        )
        # Break ties by hash so that sets equidistant from all pivots are distributed evenly.
        tiebreaker = xxhash64("set_id", pivot["set_id"])
        region = xxhash64("region", pivot["set_id"])
        return struct(
            distance.alias("distance"), tiebreaker.alias("tie"), region.alias("region")
        )

    nearby_pivots = F.filter(
        "distances",
        lambda x: x["distance"] <= col("nearest.distance") + threshold.window,
    )
    return (
        lookup_join(
            members.join(sets, "set_id"),
            pivots_df,
            "region",
            spread_by=["set_id"],
            sample_from=members,
        )
        .withColumn("distances", transform("pivots", compute_pivot_distance))
        .withColumn("nearest", array_min("distances"))
        .withColumn("region", explode_outer(nearby_pivots["region"]))
        .withColumn("home", col("home") & (col("region") == col("nearest.region")))
        .select(
            "region",
            "set_id",
            "size",
            "home",
            col("home_load").cast("double").alias("parent_load"),
        )
    )


def _assign_tiles(members: DataFrame, task_load: int) -> DataFrame:
    """Partition each region into a grid of tiles, hashing home sets to rows and members to columns.

    A region that fits in one task becomes a single tile.
    """
    num_rows, num_cols = (
        ceil(col(load_col) / task_load) for load_col in ("home_load", "load")
    )
    row_idx, col_idx = (
        pmod(xxhash64("set_id"), num_buckets) for num_buckets in (num_rows, num_cols)
    )
    column_tiles = sequence(col_idx, (num_rows - 1) * num_cols + col_idx, num_cols)
    row_tiles = when(
        col("home"), sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
    ).otherwise(array())
    return members.withColumn(
        "tile", explode(array_union(column_tiles, row_tiles))
    ).select(
        "region",
        "tile",
        "set_id",
        "shingles",
        (col("home") & (floor(col("tile") / num_cols) == row_idx)).alias("home"),
        (col("tile") % num_cols == col_idx).alias("member"),
    )


class _Tile:
    """The sets processed by one task, with their shingles encoded as dense integer ids."""

    def __init__(self, tile: pa.Table, threshold: Threshold) -> None:
        self.tile, self.threshold = tile, threshold
        shingle_lists = tile["shingles"].combine_chunks()
        self.sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.shingles, shingle_counts = np.unique(
            shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        self.is_shared = shingle_counts > 1

    def links(self, spanning: bool) -> pa.Table:
        """Return all matching (home, member) pairs or, with ``spanning``, one star graph per connected component."""
        ids = self.tile["set_id"].to_numpy()
        home_sets, members = (
            np.flatnonzero(self.tile[role].to_numpy()) for role in ("home", "member")
        )
        matches = self._join(np.random.default_rng(0).permutation(home_sets), members)
        left, right, overlaps = np.hstack([np.empty((3, 0), np.int64), *matches])
        if spanning:
            roots = _label_components(left, right, len(ids))
            non_roots = np.flatnonzero(ids[roots] != ids)
            return pa.table(
                {
                    "a": ids[roots[non_roots]],
                    "b": ids[non_roots],
                    "similarity": pa.nulls(len(non_roots), pa.float64()),
                }
            )
        min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
        union_sizes = self.sizes[left] + self.sizes[right] - overlaps
        return pa.table(
            {"a": min_ids, "b": max_ids, "similarity": overlaps / union_sizes}
        )

    def _join(self, home_sets: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
        if not len(home_sets) or not len(members):
            return
        pivots, home_sets = home_sets[:_PIVOTS], home_sets[_PIVOTS:]
        all_sets = np.union1d(home_sets, members)
        overlaps = self._overlaps(pivots, all_sets)
        yield self._links_among(pivots, all_sets, overlaps)

        distances = 1 - overlaps / (
            self.sizes[pivots, None] + self.sizes[all_sets] - overlaps
        )
        home_distances, member_distances = (
            distances[:, np.searchsorted(all_sets, sets)]
            for sets in (home_sets, members)
        )
        nearest_pivot = home_distances.argmin(axis=0)
        region_masks = (
            member_distances <= member_distances.min(axis=0) + self.threshold.window
        )
        if region_masks.sum(axis=1)[nearest_pivot].sum() <= _WORTHWHILE_SHARE * len(
            home_sets
        ) * len(members):
            for region, mask in enumerate(region_masks):
                yield from self._join(home_sets[nearest_pivot == region], members[mask])
        else:
            yield self._links_among(
                home_sets, members, self._overlaps(home_sets, members)
            )

    def _links_among(
        self, left_sets: np.ndarray, right_sets: np.ndarray, shared: np.ndarray
    ) -> np.ndarray:
        is_match = self.threshold.reached(
            shared, self.sizes[left_sets, None] + self.sizes[right_sets] - shared
        )
        row_idx, col_idx = np.nonzero(is_match & (left_sets[:, None] != right_sets))
        return np.stack(
            [left_sets[row_idx], right_sets[col_idx], shared[row_idx, col_idx]]
        )

    def _overlaps(self, left_sets: np.ndarray, right_sets: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes by multiplying binary incidence matrices.

        The matrices cover only the shingles of ``left_sets`` that occur in more than one set in the tile.
        """
        shingle_mask = np.zeros_like(self.is_shared)
        shingle_mask[
            self.shingles[concat_ranges(self.starts[left_sets], self.sizes[left_sets])]
        ] = True
        shingle_mask &= self.is_shared
        num_shingles = int(shingle_mask.sum())
        if len(left_sets) > 1 and len(left_sets) * num_shingles > _MATRIX_CELLS:
            return np.vstack(
                [
                    self._overlaps(half, right_sets)
                    for half in np.array_split(left_sets, 2)
                ]
            )
        shingle_to_col = np.where(
            shingle_mask, np.cumsum(shingle_mask) - 1, num_shingles
        )

        def build_incidence_matrix(sets: np.ndarray) -> np.ndarray:
            matrix = np.zeros(
                (len(sets), num_shingles + 1),
                np.float32 if num_shingles < 2**24 else np.float64,
            )
            matrix[
                owners(self.sizes[sets]),
                shingle_to_col[
                    self.shingles[concat_ranges(self.starts[sets], self.sizes[sets])]
                ],
            ] = 1
            return matrix[:, :num_shingles]

        left_matrix = build_incidence_matrix(left_sets)
        blocks = np.array_split(
            right_sets, 1 + len(right_sets) * num_shingles // _MATRIX_CELLS
        )
        overlaps = np.hstack(
            [left_matrix @ build_incidence_matrix(block).T for block in blocks]
        ).astype(np.int64)
        return np.where(
            left_sets[:, None] == right_sets, self.sizes[right_sets], overlaps
        )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest node index in its connected component.

    Each pass attaches every tree to its lowest neighbouring root, then applies path compression.
    """
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
