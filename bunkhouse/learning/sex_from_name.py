"""Predict 'F' or 'M' from a name for manual review. Predictions are never written to a student table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    posexplode,
    right,
    trim,
    when,
)

from bunkhouse.functions.names import given_name
from bunkhouse.learning.parameters import load_parameters, save_model
from bunkhouse.operators.skew import lookup_join

_MODEL_NAME = "sex_from_name"
_FEATURE_SCHEMA = "level INT, clue STRING, females BIGINT, students BIGINT"
_SUFFIX_LENGTHS = (0, 1, 2, 3, 4)


@dataclass(frozen=True)
class SexFromName:
    """Counts of ``females`` and ``students`` for increasingly specific features, from suffixes to the given name.

    Each level's female proportion is smoothed using the previous level as a prior, with ``smoothing`` as
    the pseudo-count. Known names are therefore predicted by their majority class, and unseen names back off
    to their suffixes. The counts grow with the vocabulary, so they are kept in a DataFrame and joined.
    """

    clues: DataFrame
    smoothing: float = 1.0

    @classmethod
    def fit(cls, students_df: DataFrame) -> SexFromName:
        """Fit the model on students whose sex is exactly 'F' or 'M'."""
        name_counts_df = (
            students_df.where(col("sex").isin("F", "M"))
            .groupBy(_given_name_column())
            .agg(
                count_if(col("sex") == "F").alias("females"),
                count("*").alias("students"),
            )
        )
        sum_exprs = (
            F.sum(count_col).alias(count_col) for count_col in ("females", "students")
        )
        return cls(
            _explode_features(name_counts_df).groupBy("level", "clue").agg(*sum_exprs)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SexFromName:
        """Load the model from ``model_dir``."""
        feature_counts_df = spark.read.schema(_FEATURE_SCHEMA).parquet(
            f"{model_dir}/{_MODEL_NAME}/clues"
        )
        return cls(feature_counts_df, **load_parameters(spark, model_dir, _MODEL_NAME))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model under ``model_dir``, overwriting any previous version."""
        save_model(
            spark,
            model_dir,
            _MODEL_NAME,
            {"smoothing": self.smoothing},
            clues=self.clues,
        )

    def suggest(self, records_df: DataFrame, key: str) -> DataFrame:
        """Return the records with a non-null ``name``, adding ``p_female`` and ``suggested``.

        ``key`` is the column that identifies each record.
        """
        named_df = records_df.where(isnotnull("name")).select("*", _given_name_column())
        features_df = _explode_features(named_df.select("given").distinct())
        feature_counts_df = lookup_join(
            features_df, self.clues, ["level", "clue"], "left", spread_by=["given"]
        )

        def count_at_level(level: int, count_col: str) -> Column:
            return coalesce(F.max(when(col("level") == level, col(count_col))), lit(0))

        p_female = lit(0.5)
        for level in range(len(_name_features())):
            female_count = count_at_level(level, "females")
            student_count = count_at_level(level, "students")
            p_female = (female_count + self.smoothing * p_female) / (
                student_count + self.smoothing
            )
        probabilities_df = feature_counts_df.groupBy("given").agg(
            p_female.alias("p_female")
        )
        prediction = when(col("p_female") >= 0.5, "F").otherwise("M").alias("suggested")
        return lookup_join(named_df, probabilities_df, "given", spread_by=[key]).select(
            *records_df.columns, "p_female", prediction
        )


def _given_name_column() -> Column:
    return given_name(trim("name")).alias("given")


def _name_features() -> list[Column]:
    lowercase_name = lower("given")
    return [
        *(right(lowercase_name, lit(length)) for length in _SUFFIX_LENGTHS),
        lowercase_name,
        col("given"),
    ]


def _explode_features(names_df: DataFrame) -> DataFrame:
    return names_df.select(
        "*", posexplode(array(*_name_features())).alias("level", "clue")
    )
