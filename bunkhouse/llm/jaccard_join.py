"""Exact near-duplicate detection using the Jaccard similarity of word shingles.

Unrelated texts are all at distance 1 from any pivot, so the triangle inequality cannot prune them.
The initial regions are therefore built from the shingles themselves, with no false negatives:

1. A prefilter counts occurrences of the lowest-hashed quarter of each set, and excludes texts with too
   many unique shingles among those to match another text. The remaining sets are deduplicated.
2. Each shared shingle uses the most typical set containing it as its pivot. A set is assigned to the pivot
   regions of its rarest shingles, enough of them that matching sets must share a region (the prefix
   filter of Chaudhuri, Ganti and Kaushik, 2006).
3. The regions are joined by ``voronoi.join_regions``.

Computing components never enumerates all pairs in a group: exact duplicates collapse to one set, and
near-duplicates that match their pivot are never compared with each other.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bunkhouse.llm.rows import annotate, quoted_col, pack, unpack
from bunkhouse.llm.shingles import ShingleSets, Threshold
from bunkhouse.llm.voronoi import join_regions, intersection_size
from bunkhouse.llm.workspace import Materializer, workspace
from bunkhouse.operators.bloom import BloomFilter
from bunkhouse.operators.components import connected_components
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize, materialized

# The prefilter extends each prefix by 1/N of the set, beyond the shingles that a matching set may lack.
_PREFILTER_MARGIN = 12
# A broadcast Bloom filter of at most 40 MB drops most texts excluded by the prefilter before the shuffle.
_FILTER_BLOCKS = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer words is a single shingle. Null or empty texts have no shingles and never match, nor
    do rows with a null id. Rows with duplicate ids are compared like any others. Only the integer
    ``id_column`` and ``text`` columns are used. ``task_load`` is the number of shingles on each side of
    one task's comparison; it does not affect the result.
    """

    similarity: float = 0.8
    words: int = 5
    id_column: str = "doc_id"
    text: str = "text"
    task_load: int = 500_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component)."""
        return self._components(docs).drop("text_hash")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one lowest-id document per component, plus all rows with a null id, preserving the input columns."""
        representatives = (
            self._components(docs)
            .where("doc_id = component_id")
            .select("doc_id", "text_hash")
        )
        packed = self._packed(docs)
        deduped = packed.join(
            representatives, representatives.columns, "left_semi"
        ).dropDuplicates(representatives.columns)
        return unpack(deduped.unionByName(packed.where(isnull("doc_id"))), self.text)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

        The first DataFrame has ``doc_a < doc_b`` and their ``similarity``, with each set represented by
        its lowest document id. The second maps each ``doc_id`` to that ``representative``.
        """
        with workspace(docs.sparkSession) as checkpoint:
            profiles, candidates, edges = self._join(docs, checkpoint, spanning=False)
            for side in ("a", "b"):
                ids = candidates.select(
                    col("set_id").alias(side), col("doc_id").alias(f"doc_{side}")
                )
                edges = checkpoint(
                    lookup_join(edges.distinct(), ids, side, spread_by=["a", "b"])
                )
            pairs = edges.select(
                least("doc_a", "doc_b"), greatest("doc_a", "doc_b"), "similarity"
            )
            membership = _label_rows(
                profiles, candidates.withColumnRenamed("doc_id", "label")
            )
            return (
                materialize(pairs.toDF("doc_a", "doc_b", "similarity")),
                materialize(
                    membership.select("doc_id", col("label").alias("representative"))
                ),
            )

    @property
    def _threshold(self) -> Threshold:
        return Threshold.of(self.similarity)

    def _packed(self, docs: DataFrame) -> DataFrame:
        return pack(
            docs,
            self.text,
            doc_id=quoted_col(self.id_column).cast("long"),
            text_hash=xxhash64(quoted_col(self.text)),
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as checkpoint:
            profiles, candidates, edges = self._join(docs, checkpoint, spanning=True)
            groups = connected_components(edges.select("a", "b")).withColumnRenamed(
                "node", "set_id"
            )
            grouped = checkpoint(
                candidates.join(groups, "set_id", "left").withColumn(
                    "group", nvl("group_id", "set_id")
                )
            )
            min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("label"))
            labelled = _label_rows(
                profiles,
                checkpoint(
                    lookup_join(grouped, min_ids, "group", spread_by=["set_id"])
                ),
            )
            columns = (
                "doc_id",
                col("size").alias("n_shingles"),
                col("label").alias("component_id"),
                "text_hash",
            )
            return materialize(labelled.select(*columns))

    def _join(
        self, docs: DataFrame, checkpoint: Materializer, spanning: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's size and fingerprint, the distinct candidate sets, and the edges between matching sets."""
        rows = self._packed(docs).drop("row")
        profiles = self._sieve(rows, checkpoint)
        candidates = checkpoint(_distinct_sets(profiles))
        sets = checkpoint(self._sets_of(candidates, rows))
        members = checkpoint(_build_initial_regions(sets, self._threshold, checkpoint))
        # Sets that match the same pivot are already connected, so skip comparing them when computing components.
        pivot_edges = checkpoint(
            _pivot_links(
                members if spanning else members.limit(0), sets, self._threshold
            )
        )
        regions = _with_home_flag(members, pivot_edges, checkpoint)
        edges = join_regions(
            regions,
            sets,
            self._threshold,
            checkpoint,
            task_load=self.task_load,
            spanning=spanning,
        )
        return (
            profiles,
            candidates,
            edges.unionByName(pivot_edges, allowMissingColumns=True),
        )

    def _sieve(self, rows: DataFrame, checkpoint: Materializer) -> DataFrame:
        """Compute each row's set ``size``, ``fingerprint``, unique-shingle ratio (``private``) and ``may_link`` flag.

        A set's prefix (``head``) is its lowest hashes: as many as a matching set may lack, plus a margin.
        The first shingles shared by two matching sets, up to the smaller margin, are in both prefixes.
        """
        threshold = self._threshold
        shingle_size = self.words

        def compute_profiles(texts: pa.Array) -> tuple:
            sets = ShingleSets.of(texts, shingle_size)
            min_overlap = threshold.least_shared(sets.sizes)
            prefix_len = np.minimum(
                sets.sizes,
                sets.sizes - min_overlap - (-sets.sizes // _PREFILTER_MARGIN),
            )
            return (
                sets.sizes,
                sets.fingerprints(),
                sets.lowest(prefix_len),
                prefix_len + (-min_overlap // _PREFILTER_MARGIN),
            )

        schema = (
            "size BIGINT, fingerprint BINARY, text ARRAY<BIGINT>, most_private BIGINT"
        )
        with materialized(
            annotate(rows, ["text"], compute_profiles, schema).withColumnRenamed(
                "text", "head"
            )
        ) as profiles:
            by_shingle = profiles.select(
                "doc_id", explode("head").alias("shingle")
            ).groupBy("shingle")
            unique = by_shingle.agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("holders")
            ).where("holders = 1")
            counts = unique.select(
                "doc_id", lit(1).alias("private"), lit(0).alias("rows")
            )
            counts = counts.union(profiles.select("doc_id", lit(0), lit(1)))
            by_id = checkpoint(
                counts.groupBy("doc_id").agg(
                    F.sum("private").alias("private"), F.sum("rows").alias("rows")
                )
            )
            # The count for a duplicate id covers several texts, so it cannot be used to exclude any of them.
            is_candidate = (col("size") > 0) & (
                (col("private") <= col("most_private")) | (col("rows") > 1)
            )
            with_counts = lookup_join(
                profiles.drop("head"), by_id, "doc_id", "left", spread_by=["text_hash"]
            )
            derived_columns = {
                "private": try_divide("private", "size"),
                "may_link": is_candidate,
            }
            return checkpoint(
                with_counts.withColumns(derived_columns).drop("most_private", "rows")
            )

    def _sets_of(self, candidates: DataFrame, rows: DataFrame) -> DataFrame:
        shingle_size = self.words

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            sets = ShingleSets.of(texts, shingle_size)
            return [sets.lowest(sets.sizes)]

        bloom_filter = BloomFilter.build(candidates, "text_hash", _FILTER_BLOCKS)
        flagged = replace(bloom_filter, blocks=broadcast(bloom_filter.blocks)).screen(
            rows, "text_hash", "wanted"
        )
        join_keys = ["doc_id", "text_hash"]
        texts = (
            flagged.where("wanted")
            .join(candidates.select(*join_keys, "set_id"), join_keys)
            .dropDuplicates(join_keys)
        )
        texts = texts.select("set_id", col("text").alias("shingles"))
        return annotate(texts, ["shingles"], compute_shingles, "shingles ARRAY<BIGINT>")


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Return a ``set_id`` and the first row for each distinct set. Typical sets make good pivots, so get low ids."""
    first_row = F.min(struct("doc_id", "text_hash")).alias("first")
    return (
        profiles.where("may_link")
        .groupBy("fingerprint")
        .agg(first_row, F.min("private").alias("private"), count("*").alias("copies"))
        .orderBy("private", desc("copies"), "fingerprint")
        .select(monotonically_increasing_id().alias("set_id"), "fingerprint", "first.*")
    )


def _build_initial_regions(
    sets: DataFrame, threshold: Threshold, checkpoint: Materializer
) -> DataFrame:
    """Return each member's ``region`` (pivot id), ``set_id``, ``size`` and top shingle frequency there (``holders``).

    Shingles are ordered by frequency, then by pivot. In both of two matching sets, their first shared
    shingle precedes all their other shared shingles. So a set only needs to be assigned to regions
    where enough of its shingles remain to reach the threshold.
    """
    postings = sets.select(
        "set_id",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    pivots = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("region")
    )
    shared = lookup_join(
        postings,
        checkpoint(pivots.where("holders > 1")),
        "shingle",
        spread_by=["set_id"],
    )
    remaining = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("holders"), desc("region"))
    )
    return (
        shared.groupBy("set_id", "size", "holders", "region")
        .count()
        .withColumn("left", remaining)
        .where(threshold.reached(col("left"), col("size")))
        .groupBy("set_id", "size", "region")
        .agg(F.max("holders").alias("holders"))
    )


def _pivot_links(
    members: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return an edge from each set ``b`` to the pivot ``a`` of its highest-frequency region, if the two match."""
    top_region = F.max(struct("holders", "region"))["region"]
    pairs = (
        members.groupBy(col("set_id").alias("b"))
        .agg(top_region.alias("a"))
        .where("a <> b")
    )
    with_shingles = pairs.join(sets.toDF("b", "own"), "b")
    with_pivot = lookup_join(
        with_shingles, sets.toDF("a", "pivot"), "a", spread_by=["b"], sample_from=pairs
    )
    with_overlap = with_pivot.withColumn(
        "shared", intersection_size(col("own"), col("pivot"))
    )
    union_size = size("own") + size("pivot") - col("shared")
    return with_overlap.where(threshold.reached(col("shared"), union_size)).select(
        "a", "b"
    )


def _with_home_flag(
    members: DataFrame, pivot_edges: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Flag members as ``home`` unless they belong to the region's largest cluster of already connected sets."""
    clusters = members.join(pivot_edges.toDF("pivot", "set_id"), "set_id", "left")
    clusters = checkpoint(
        clusters.select(
            "region", "set_id", "size", nvl("pivot", "set_id").alias("party")
        )
    )
    largest = F.max(struct("count", "party"))["party"].alias("largest")
    cluster_sizes = clusters.groupBy("region", "party").count()
    region_stats = cluster_sizes.groupBy("region").agg(
        largest, count("*").alias("parties")
    )
    multi_cluster = lookup_join(
        clusters, region_stats.where("parties > 1"), "region", spread_by=["set_id"]
    )
    return multi_cluster.select(
        "region", "set_id", "size", (col("party") != col("largest")).alias("home")
    )


def _label_rows(profiles: DataFrame, labelled_sets: DataFrame) -> DataFrame:
    """Assign each row the ``label`` of its set, or its own id if the prefilter excluded it."""
    labels = labelled_sets.select("fingerprint", "label")
    joined = lookup_join(profiles, labels, "fingerprint", "left", spread_by=["doc_id"])
    return joined.withColumn(
        "label", when(col("may_link"), col("label")).otherwise(col("doc_id"))
    )
