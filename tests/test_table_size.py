"""Tests for the on-disk size of published tables."""

from pathlib import Path

import pytest

from tests.support import collect_rows
from vitrine.sources.table_versions import TableVersions


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_hash_key_and_sequential_id_compress_to_half_size(
    spark, tmp_path, partition_by
):
    columns = ("id", "md5(string(id)) AS key", "date '2024-01-01' AS day")
    df = spark.range(20_000, numPartitions=1).selectExpr(*columns)
    output_dir = TableVersions(spark, str(tmp_path)).publish(df, partition_by, None)
    assert (
        sum(file.stat().st_size for file in Path(output_dir).rglob("*.parquet"))
        < 20_000 * 20
    )
    assert collect_rows(spark.read.parquet(output_dir)) == collect_rows(df)
