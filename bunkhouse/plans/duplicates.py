"""Detect likely duplicate students stored under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from bunkhouse.functions.fields import is_blank
from bunkhouse.functions.names import normalized_name
from bunkhouse.operators.components import connected_components
from bunkhouse.operators.near_texts import link_near_duplicates


def find_duplicate_groups(students: DataFrame) -> DataFrame:
    """Return ``id``, ``group_id`` and ``group_size`` for students in a connected component of likely duplicates.

    Two students are linked if they have the same birth date and their normalized names are
    non-empty and within edit distance 1.
    """
    names = students.where(~is_blank(col("name"))).select(
        "id",
        unix_date(col("birthday").cast("date")).alias("block"),
        normalized_name(col("name")).alias("text"),
    )
    return connected_components(
        link_near_duplicates(names), mostly_stars=True
    ).withColumnRenamed("node", "id")
