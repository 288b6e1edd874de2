"""Union DataFrames that share a schema."""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_column: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, prepending a ``label_column`` that holds each DataFrame's key in the mapping."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()),
    )
