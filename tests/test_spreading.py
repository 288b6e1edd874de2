"""Test when a scan is repartitioned to use all available cores."""

import pytest

from bunkhouse.operators.sizes import repartition_for_parallelism
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (4, False)])
def test_repartitions_only_when_fewer_files_than_cores(
    spark, tmp_path, files, shuffled
):
    archive_path = str(tmp_path / "archive")
    spark.range(0, 20_000, 1, files).selectExpr(
        "id", "sha2(string(id), 256) AS body"
    ).write.parquet(archive_path)
    result = repartition_for_parallelism(spark.read.parquet(archive_path), "id")
    assert ("Exchange" in get_physical_plan(result)) == shuffled
    assert result.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
