"""Estimate a new student's age from the ages of the room's current occupants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, least, lit, min_by, struct

from bunkhouse.functions.ages import age_years
from bunkhouse.learning.parameters import load_parameters, save_model
from bunkhouse.operators.histograms import build_histogram, median, leave_one_out_median
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize

_MODEL_NAME = "age_from_roommates"
_DEFAULT_AGE = 20.0
# Rooms with at least this many students share one learned weight.
_ROOMMATE_COUNT_CAP = 8
_WEIGHT_GRID = [step / 20 for step in range(21)]


@dataclass(frozen=True)
class AgeFromRoommates:
    """Age model with an ``estimated_age`` per occupied ``room``, falling back to the overall median.

    Each room's median is shrunk towards the overall median. The weight of the room median is
    fitted per roommate count by leave-one-out cross-validation on the existing students.
    """

    rooms: DataFrame
    overall_median: float
    weights: list[float]

    @classmethod
    def fit(cls, students_df: DataFrame, as_of: date) -> AgeFromRoommates:
        """Fit the model on all students, using their ages at ``as_of``."""
        ages_df = students_df.select("room", age_years("birthday", as_of).alias("age"))
        median_row = (
            build_histogram(ages_df, [], "age").select(median([], "age")).first()
        )
        overall_median = median_row[0] if median_row else _DEFAULT_AGE
        histogram_df = materialize(
            build_histogram(ages_df, ["room"], "age").withColumns(
                {
                    "room_median": median(["room"], "age"),
                    "others_median": leave_one_out_median(["room"], "age"),
                }
            )
        )
        weights = _fit_weights(histogram_df, overall_median)
        weight = element_at(
            lit(weights), least("total", lit(_ROOMMATE_COUNT_CAP)).cast("int")
        )
        rooms_df = histogram_df.where("below = 0").select(
            "room",
            _blend_medians(overall_median, "room_median", weight).alias(
                "estimated_age"
            ),
        )
        return cls(rooms_df, overall_median, weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> AgeFromRoommates:
        """Load the model from ``model_dir``."""
        rooms_df = spark.read.schema("room BIGINT, estimated_age DOUBLE").parquet(
            f"{model_dir}/{_MODEL_NAME}/rooms"
        )
        return cls(rooms_df, **load_parameters(spark, model_dir, _MODEL_NAME))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model under ``model_dir``, overwriting any previous version."""
        parameters = {"overall_median": self.overall_median, "weights": self.weights}
        save_model(spark, model_dir, _MODEL_NAME, parameters, rooms=self.rooms)

    def estimate(self, records_df: DataFrame, key: str) -> DataFrame:
        """Add ``estimated_age`` based only on ``room``. ``key`` is the column that identifies each record."""
        joined_df = lookup_join(records_df, self.rooms, "room", "left", spread_by=[key])
        return joined_df.select(*records_df.columns, "estimated_age").fillna(
            {"estimated_age": self.overall_median}
        )


def _blend_medians(
    overall_median: float, room_median_col: str, weight: Column
) -> Column:
    return overall_median + weight * (col(room_median_col) - overall_median)


def _fit_weights(histogram_df: DataFrame, overall_median: float) -> list[float]:
    """Grid-search the weight that minimizes leave-one-out absolute error for each roommate count."""
    roommate_count = least(col("total") - 1, lit(_ROOMMATE_COUNT_CAP)).alias(
        "roommates"
    )
    abs_error = F.abs(
        col("age") - _blend_medians(overall_median, "others_median", col("weight"))
    )
    best_weights_df = (
        histogram_df.where("total > 1")
        .groupBy(roommate_count, "age", "others_median")
        .agg(F.sum("count").alias("students"))
        .withColumn("weight", explode(lit(_WEIGHT_GRID)))
        .groupBy("roommates", "weight")
        .agg(F.sum(col("students") * abs_error).alias("error"))
        .groupBy("roommates")
        .agg(min_by("weight", struct("error", -col("weight"))))
    )
    weight_by_count = dict(best_weights_df.take(_ROOMMATE_COUNT_CAP))
    return [
        weight_by_count.get(count, 1.0) for count in range(1, _ROOMMATE_COUNT_CAP + 1)
    ]
