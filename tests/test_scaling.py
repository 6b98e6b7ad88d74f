"""Tests for the physical plan properties needed to scale to large tables and clusters."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan
from vitrine import scratch
from vitrine.errors import SettingsError
from vitrine.models.catalog import CUSTOMER_MART, STORED_MODELS, Tables
from vitrine.operators import joins
from vitrine.quality import checks


@pytest.fixture(scope="module")
def tables(spark, sample):
    return Tables.from_folder(spark, sample)


@pytest.mark.parametrize("model", STORED_MODELS)
def test_models_avoid_python_udfs_cross_joins_and_single_partitions(tables, model):
    plan = physical_plan(tables[model])
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "model", ["silver_vendas", "silver_clientes", "silver_preco_competidores"]
)
def test_deduplication_runs_map_side_before_single_shuffle(tables, model):
    plan = physical_plan(tables[model])
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_placeholder_products_prune_source_scans_to_product_id(tables):
    plan = physical_plan(tables["silver_produtos"])
    assert plan.count("ReadSchema: struct<id_produto:bigint>") == 3


def test_not_null_check_is_pushed_down_to_parquet_scan(tables):
    plan = physical_plan(checks.null_rows(tables["clientes"], ["estado", "pais"]))
    assert "PushedFilters: [Or(IsNull(estado),IsNull(pais))]" in plan


def test_customer_ranking_keeps_partitions_balanced(spark, sample, many_partitions):
    mart_df = Tables.from_folder(spark, sample)[CUSTOMER_MART]
    sizes = [
        size for _, size in mart_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 2 * min(sizes)


def test_lookup_join_splits_skewed_key_against_unmaterialized_aggregate(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    fact_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    joined_df = joins.lookup_join(fact_df, fact_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("excess", [0, 1])
def test_lookup_is_broadcast_only_within_row_limit(spark, configure, excess):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = joins.sized_lookup_join(
        spark.range(9), spark.range(3), joins.BROADCAST_ROWS + excess, "id"
    )
    assert ("BroadcastExchange" in physical_plan(joined_df)) == (excess == 0)


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (10_000, False)])
def test_long_strings_prevent_broadcast_despite_low_row_count(
    spark, configure, monkeypatch, length, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    lookup_df = spark.range(3).withColumn("name", F.lit("x" * length))
    joined_df = joins.measured_lookup_join(spark.range(9), lookup_df, "id")
    assert ("BroadcastExchange" in physical_plan(joined_df)) == broadcast


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
