"""Cluster rooms into types with k-means, using occupancy, age and sex ratio features."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
)

from bunkhouse.functions.ages import age_years
from bunkhouse.learning.parameters import load_parameters, save_model
from bunkhouse.storage.scratch import materialize

_FEATURES = ("ln(students)", "mean_age", "age_range", "female_share")
_MODEL_NAME = "room_types"


def build_room_profiles(students_df: DataFrame, as_of: date) -> DataFrame:
    """Compute ``students``, ``mean_age``, ``age_range`` and ``female_share`` for each ``room``."""
    return (
        students_df.withColumn("age", age_years("birthday", as_of))
        .groupBy("room")
        .agg(
            count("*").alias("students"),
            avg("age").alias("mean_age"),
            (F.max("age") - F.min("age")).alias("age_range"),
            (count_if(col("sex") == "F") / count("*")).alias("female_share"),
        )
    )


@dataclass(frozen=True)
class RoomTypes:
    """K-means centroids, with the means and scale factors used to standardize features."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, num_clusters: int = 5, seed: int = 0
    ) -> RoomTypes:
        """Fit ``num_clusters`` centroids, or one per distinct profile if there are fewer."""
        feature_stats = (
            array(*(agg_fn(expr(feature)) for feature in _FEATURES))
            for agg_fn in (avg, stddev_pop)
        )
        room_count, means, stddevs = profiles_df.agg(count("*"), *feature_stats).first()
        if room_count == 0:
            zeros = [0.0] * len(_FEATURES)
            return cls(zeros, zeros, [zeros])
        model = cls(means, [1 / stddev if stddev else 0.0 for stddev in stddevs], [])
        # Most profiles are shared by many rooms, so train on distinct profiles weighted by count.
        points_df = materialize(
            profiles_df.groupBy(model._point().alias("point")).count()
        )
        # The block solver fails when there are fewer distinct points than centroids.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            maxIter=100,
            tol=0.005,
            solver="row",
        )
        k_means_model = k_means.fit(
            points_df.select(array_to_vector("point").alias("features"), "count")
        )
        model = replace(
            model,
            centres=[centroid.tolist() for centroid in k_means_model.clusterCenters()],
        )
        return model._with_all_centres_used(profiles_df, num_clusters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RoomTypes:
        """Load the model from ``model_dir``."""
        return cls(**load_parameters(spark, model_dir, _MODEL_NAME))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model under ``model_dir``, overwriting any previous version."""
        save_model(spark, model_dir, _MODEL_NAME, asdict(self))

    def assign(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid."""
        return self._measure(profiles_df).select(
            *profiles_df.columns, "nearest.cluster"
        )

    def _point(self) -> Column:
        scaling_params = zip(_FEATURES, self.means, self.scales)
        return array(
            *((expr(feature) - mean) * scale for feature, mean, scale in scaling_params)
        )

    def _measure(self, profiles_df: DataFrame) -> DataFrame:
        def squared_distance(centroid: list[float]) -> Column:
            return expr(
                " + ".join(
                    f"pow(point[{dim}] - ({value!r}D), 2)"
                    for dim, value in enumerate(centroid)
                )
            )

        cluster_distances = (
            struct(
                squared_distance(centroid).alias("distance"),
                lit(cluster_id).alias("cluster"),
            )
            for cluster_id, centroid in enumerate(self.centres)
        )
        return profiles_df.withColumn("point", self._point()).withColumn(
            "nearest", array_min(array(*cluster_distances))
        )

    def _with_all_centres_used(
        self, profiles_df: DataFrame, num_clusters: int
    ) -> RoomTypes:
        """Reinitialize any empty cluster left by k-means at the profile farthest from its nearest centroid."""
        farthest = F.max(struct("nearest.distance", "point"))
        farthest_by_cluster = dict(
            self._measure(profiles_df)
            .groupBy("nearest.cluster")
            .agg(farthest)
            .take(num_clusters)
        )
        used_centroids = [
            self.centres[cluster_id] for cluster_id in sorted(farthest_by_cluster)
        ]
        max_distance, farthest_point = max(farthest_by_cluster.values())
        if len(used_centroids) == num_clusters or max_distance == 0:
            return replace(self, centres=used_centroids)
        return replace(
            self, centres=[*used_centroids, farthest_point]
        )._with_all_centres_used(profiles_df, num_clusters)
