"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-ranked neighbour. Every second iteration ranks nodes by a new
hash, which shrinks any graph by a constant factor, including long chains (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). The other iterations rank by id, which resolves in one
step the common case of a component whose nodes are all adjacent to its minimum node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from bunkhouse.operators.sizes import estimate_expansion_partitions
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize


def connected_components(edges: DataFrame, mostly_stars: bool = False) -> DataFrame:
    """Return ``node``, ``group_id`` (its component's minimum node) and ``group_size`` for every node with an edge.

    ``edges`` has two 64-bit integer columns. Edges are treated as undirected, and duplicates and
    self-loops are ignored.

    ``mostly_stars`` is a performance hint that never changes the result. It avoids most shuffling when
    most components are stars whose edges all have the same node in the second column.
    """
    labels = _label_by_stars(edges) if mostly_stars else _label_by_contraction(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, components, "label", spread_by=["node"]).drop("label")


def _label_by_stars(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the centre of its star, and contract only the stars that share a node."""
    star_edges = materialize(edges.toDF("node", "label").where("node <> label"))
    centres = materialize(star_edges.select("label").distinct())
    members = star_edges.unionByName(centres.withColumn("node", col("label")))
    # Few nodes are duplicated, so map-side aggregation would only waste memory.
    by_node = members.repartition(estimate_expansion_partitions(members), "node")
    star_counts = by_node.groupBy("node").agg(
        F.min("label").alias("label"), count("*").alias("stars")
    )
    shared_nodes = materialize(star_counts.where("stars > 1").drop("stars"))
    if shared_nodes.isEmpty():
        return members
    label_edges = lookup_join(
        members, shared_nodes.toDF("node", "other_label"), "node", spread_by=["label"]
    ).drop("node")
    merged_labels = _label_by_contraction(label_edges).toDF("label", "merged_label")
    deduplicated = lookup_join(
        members, shared_nodes.select("node"), "node", "left_anti", spread_by=["label"]
    ).unionByName(shared_nodes)
    resolved = lookup_join(
        deduplicated,
        merged_labels,
        "label",
        "left",
        spread_by=["node"],
        sample_from=members,
    )
    return materialize(
        resolved.select("node", coalesce("merged_label", "label").alias("label"))
    )


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    return materialize(_component_labels(materialize(_normalize_edges(edges))))


def _component_labels(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign each ``node`` a ``label`` that uniquely identifies its connected component."""

    def rank(node: str) -> Column:
        return xxhash64(lit(depth), node) if depth % 2 else col(node)

    symmetric_edges = edges.unionByName(edges.toDF("b", "a"))
    min_neighbours = symmetric_edges.groupBy("a").agg(min_by("b", rank("b")).alias("b"))
    leader = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    leaders = materialize(
        min_neighbours.select(col("a").alias("node"), leader.alias("leader"))
    )

    with_leader_a = lookup_join(
        edges, leaders.toDF("a", "leader_a"), "a", spread_by=["b"]
    )
    with_leaders = lookup_join(
        with_leader_a,
        leaders.toDF("b", "leader_b"),
        "b",
        spread_by=["a"],
        sample_from=edges,
    )
    contracted_edges = materialize(
        _normalize_edges(with_leaders.select("leader_a", "leader_b"))
    )

    if contracted_edges.isEmpty():
        return leaders.toDF("node", "label")
    leader_labels = materialize(_component_labels(contracted_edges, depth + 1))
    resolved = lookup_join(
        leaders,
        leader_labels.toDF("leader", "label"),
        "leader",
        "left",
        spread_by=["node"],
    )
    return resolved.select("node", coalesce("label", "leader").alias("label"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").where("a <> b")
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
