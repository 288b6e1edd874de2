"""Record linkage: estimate the probability that an incoming record matches an existing student, regardless of id.

Training needs no manual labels. A record resent under an existing id forms a positive pair with that
student, and its other candidate students form negative pairs that capture chance agreement.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from bunkhouse.functions.names import normalized_name
from bunkhouse.learning.parameters import load_parameters, save_model
from bunkhouse.operators.near_texts import (
    PATTERN_COLUMNS,
    find_one_edit_candidates,
    with_shared_patterns,
)
from bunkhouse.operators.picking import first_per_key
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage.scratch import materialize

_MODEL_NAME = "student_matching"

# Each blocking rule lists the fields on which two records must agree. Records share a "pattern" if
# their normalized names are within edit distance 1 and they agree on the next field in the rule.
_BLOCKING_RULES = (
    ("name",),
    ("name", "room"),
    ("name", "born"),
    ("name", "born", "room"),
    ("born", "room"),
    ("pattern", "born"),
    ("pattern", "born", "room"),
    ("pattern", "room"),
)
_EVIDENCE_FIELDS = {
    "same_name": {"name"},
    "similar_name": {"name", "pattern"},
    "same_birth_date": {"born"},
    "same_room": {"room"},
}
EVIDENCE = (*_EVIDENCE_FIELDS, "same_sex", "lookalikes")
# Bucket "lookalikes" on a log scale to keep the number of distinct training examples small.
_FEATURES = (*_EVIDENCE_FIELDS, "same_sex", "-ceil(log2(lookalikes))")


def find_candidates(students_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return ``seq``, ``id``, ``student_id`` and the ``EVIDENCE`` columns for each record's candidate matches.

    Students with the same sex and blocking key are equally likely matches, so each such group is
    represented by its lowest id and its size, ``lookalikes``. Each combination of matching fields has
    its own group. This loses no matches and avoids a pairwise join explosion on very common names.
    """
    existing_df = _select_match_fields(students_df, "id")
    incoming_df = _select_match_fields(records_df, "seq", "id")
    combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
    existing_patterns, incoming_patterns = {}, {}
    for block_col in ("born", "room"):
        patterns_df = with_shared_patterns(
            combined_df.withColumn("block", col(block_col)), ["seq", "id"]
        )
        incoming_names_df = incoming_df.withColumn("block", col(block_col))
        existing_patterns[block_col] = find_one_edit_candidates(
            patterns_df.where("seq IS NULL"), incoming_names_df, ["seq", "id"]
        )
        incoming_patterns[block_col] = patterns_df.where("seq IS NOT NULL")
    incoming_keys_df = materialize(_build_blocking_keys(incoming_df, incoming_patterns))
    distinct_keys_df = materialize(incoming_keys_df.select("likeness").distinct())
    groups_df = materialize(
        lookup_join(
            _build_blocking_keys(existing_df, existing_patterns),
            distinct_keys_df,
            "likeness",
            "left_semi",
            spread_by=["id"],
        )
        .groupBy("likeness", col("sex").alias("stored_sex"))
        .agg(F.min("id").alias("student_id"), count("*").alias("lookalikes"))
    )

    def matches_any_field(fields: set[str]) -> Column:
        return bool_or(
            col("way").isin(
                [
                    rule_id
                    for rule_id, rule in enumerate(_BLOCKING_RULES)
                    if fields.intersection(rule)
                ]
            )
        )

    matches_df = lookup_join(incoming_keys_df, groups_df, "likeness", spread_by=["seq"])
    return matches_df.groupBy("seq", "id", "student_id").agg(
        *(
            matches_any_field(fields).alias(name)
            for name, fields in _EVIDENCE_FIELDS.items()
        ),
        bool_or(col("sex") == col("stored_sex")).alias("same_sex"),
        F.min("lookalikes").alias("lookalikes"),
    )


@dataclass(frozen=True)
class StudentMatcher:
    """Logistic regression model over the comparison features from ``find_candidates``."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> StudentMatcher:
        """Fit the model with ``id = student_id`` as the label, deduplicating records that were sent repeatedly."""
        label = expr("double(id = student_id)").alias("label")
        examples_df = (
            candidates_df.drop("seq")
            .distinct()
            .groupBy(array(*_feature_columns()).alias("features"), label)
            .count()
        )
        # Add one positive (all fields agree) and one negative (none agree) so the fit is defined on empty input.
        prior_df = candidates_df.sparkSession.range(2).selectExpr(
            f"array_append(array_repeat(double(id), {len(_FEATURES) - 1}), 0D)",
            "double(id)",
            "1",
        )
        # There are at most a few thousand distinct examples, so a single partition is fastest.
        training_df = materialize(
            examples_df.union(prior_df).repartition(1)
        ).withColumn("features", array_to_vector("features"))
        lr_model = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=40, family="binomial"
        ).fit(training_df)
        return cls(lr_model.intercept, lr_model.coefficients.toArray().tolist())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StudentMatcher:
        """Load the model from ``model_dir``."""
        return cls(**load_parameters(spark, model_dir, _MODEL_NAME))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model under ``model_dir``, overwriting any previous version."""
        save_model(spark, model_dir, _MODEL_NAME, asdict(self))

    def best_matches(self, candidates_df: DataFrame) -> DataFrame:
        """Return the highest-scoring candidate for each record, with its match probability ``p_match``."""
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(self.coefficients, _feature_columns())
            ),
            self.intercept,
        )
        scored_df = candidates_df.withColumn("p_match", 1 / (1 + exp(-log_odds)))
        return first_per_key(scored_df, ["seq"], [-col("p_match"), "student_id"])


def _feature_columns() -> list[Column]:
    return [expr(feature).cast("double") for feature in _FEATURES]


def _select_match_fields(df: DataFrame, *keys: str) -> DataFrame:
    """Select the keys and comparison fields, with the normalized name as ``text``."""
    name = normalized_name(col("name"))
    birth_date = col("birthday").cast("date")
    return df.select(*keys, "sex", "room", name.alias("text"), birth_date.alias("born"))


def _build_blocking_keys(
    records_df: DataFrame, patterns_by_block: dict[str, DataFrame]
) -> DataFrame:
    """Explode records into blocking keys, with the rule index as ``way`` and the hashed key as ``likeness``."""
    columns = {
        "name": col("text"),
        "born": col("born"),
        "room": col("room"),
        "pattern": struct(*PATTERN_COLUMNS),
    }
    passthrough_cols = records_df.drop("text", "born", "room").columns

    def explode_keys(df: DataFrame, block_col: str | None) -> DataFrame:
        keys = (
            struct(
                lit(rule_id).alias("way"),
                xxhash64(lit(rule_id), *map(columns.get, rule)).alias("likeness"),
            )
            for rule_id, rule in enumerate(_BLOCKING_RULES)
            if block_col == (rule[1] if rule[0] == "pattern" else None)
        )
        return df.select(*passthrough_cols, inline(array(*keys)))

    pattern_key_dfs = (
        explode_keys(df, block_col) for block_col, df in patterns_by_block.items()
    )
    return reduce(DataFrame.union, pattern_key_dfs, explode_keys(records_df, None))
