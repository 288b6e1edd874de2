"""Save and load model parameters as a JSON file alongside the model's tables."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.storage import files

_PARAMETERS_FILE = "parameters.json"


def save_model(
    spark: SparkSession,
    model_dir: str,
    name: str,
    parameters: Mapping[str, Any],
    **tables: DataFrame,
) -> None:
    """Stage a model's parameters and tables, then publish them together to ``model_dir/name``."""
    with files.publishing(spark, model_dir) as staging_dir:
        files.write_text(
            spark,
            f"{staging_dir}/{name}/{_PARAMETERS_FILE}",
            json.dumps(parameters, indent=2),
        )
        for table_name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}/{table_name}")


def load_parameters(spark: SparkSession, model_dir: str, name: str) -> dict[str, Any]:
    """Load the parameters written by ``save_model``."""
    return json.loads(files.read_text(spark, f"{model_dir}/{name}/{_PARAMETERS_FILE}"))
