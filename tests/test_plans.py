"""Tests for loading sources, publishing tables and restarting failed runs."""

import os
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, write_table
from vitrine.errors import (
    SPARK_ERRORS,
    BuildError,
    LoadError,
    ModelError,
    SettingsError,
    SourceError,
)
from vitrine.models.catalog import (
    BRONZE,
    BUILD_TIME_COLUMN,
    CUSTOMER_MART,
    MARTS,
    MODELS,
    SALES_MART,
    SILVER,
    Tables,
    select_models,
)
from vitrine.plans.erasure import Erasure
from vitrine.plans.refresh import refresh, refresh_summary
from vitrine.plans.transform import publish, transform
from vitrine.scratch import generate_unique_name
from vitrine.sources.files import read_source
from vitrine.sources.warehouse import Warehouse

ONE_SALE = [(7, "2024-03-01", 1, 10, "ecommerce", 2, "5")]


@pytest.fixture
def delivery(example, tmp_path) -> Path:
    """Return a copy of the example dataset that tests can modify."""
    return shutil.copytree(example, tmp_path / "delivery")


def is_published(warehouse, schema, name):
    return warehouse.spark.catalog.tableExists(warehouse.qualified(schema, name))


def list_data_files(warehouse, schema, name):
    current_path = warehouse.versions(schema, name).current()
    return sorted(Path(current_path.removeprefix("file:")).rglob("*.parquet"))


def test_unreadable_source_is_reported_before_any_write(warehouse, delivery):
    # Overwrite the source with dummy content that is not valid Parquet.
    (delivery / "preco_competidores.parquet").write_text("not a table")
    with pytest.raises(SourceError, match="source preco_competidores"):
        refresh(str(delivery), warehouse)
    assert not Path(warehouse.location).exists()


def test_failed_load_reports_table_and_skips_models(warehouse, example):
    Path(warehouse.location).mkdir()
    (Path(warehouse.location) / "raw").write_text("a file where the folder should be")
    with pytest.raises(LoadError, match="table vendas"):
        refresh(example, warehouse)
    assert not is_published(warehouse, "bronze", "bronze_clientes")


def test_refresh_publishes_views_and_timestamped_tables_by_namespace(
    spark, warehouse, example
):
    refresh(example, warehouse)
    for name, model in MODELS.items():
        table = spark.catalog.getTable(f"{warehouse.prefix}_{model.schema}.{name}")
        assert table.tableType == ("VIEW" if name in BRONZE else "EXTERNAL")
    silver_dfs = [warehouse.table("silver", name) for name in SILVER]
    build_times = {
        row for df in silver_dfs for row in collect_rows(df, BUILD_TIME_COLUMN)
    }
    assert len(build_times) == 1


def test_bronze_views_reflect_raw_table_changes(spark, warehouse, example):
    raw_df = read_source(spark, example, "clientes")
    warehouse.replace_table("raw", "clientes", raw_df.withColumn("extra", F.lit(1)))
    transform(warehouse, models=["bronze_clientes"])
    assert warehouse.table("bronze", "bronze_clientes").columns == raw_df.columns

    warehouse.replace_table(
        "raw", "clientes", raw_df.limit(1).withColumn("id_cliente", F.lit("x"))
    )
    assert collect_rows(warehouse.table("bronze", "bronze_clientes"), "id_cliente") == [
        ("x",)
    ]

    warehouse.replace_table("raw", "clientes", raw_df.drop("pais"))
    with pytest.raises(ModelError, match="bronze_clientes.*pais"):
        transform(warehouse, models=["bronze_clientes"])


def test_malformed_rows_fail_build_unless_quarantined(spark, warehouse, delivery):
    valid_row = ("1", "2024-03-01", "1", "10", None, "2", "5")
    malformed_row = ("2", "2024-02-30", "1", "10", None, " 2 ", "5")
    write_table(delivery / "vendas.parquet", "vendas_texto", [valid_row, malformed_row])
    with pytest.raises(ModelError, match="silver_vendas: malformed data_venda"):
        refresh(str(delivery), warehouse)
    assert not is_published(warehouse, "gold", "gold_fct_vendas")

    tables = transform(warehouse, quarantine=True)
    assert collect_rows(tables["gold_fct_vendas"], "id_venda", "receita_total") == [
        ("1", 10)
    ]
    assert collect_rows(warehouse.table("quarantine", "vendas_malformed")) == [
        malformed_row
    ]


@pytest.mark.parametrize(
    ("stop_at", "run_id"), [("silver_vendas", None), ("gold_fct_vendas", "2")]
)
def test_restart_rebuilds_stale_and_partially_written_tables(
    warehouse, delivery, monkeypatch, stop_at, run_id
):
    refresh(str(delivery), replace(warehouse, run_id="1"))
    write_table(delivery / "vendas.parquet", "vendas", ONE_SALE)
    warehouse = replace(warehouse, run_id=run_id)
    original_replace_table = Warehouse.replace_table

    def failing_replace_table(self, schema, name, rows, *args):
        if name == stop_at:
            rows = rows.withColumn(
                "id_venda", F.raise_error("disk full").cast("string")
            )
        return original_replace_table(self, schema, name, rows, *args)

    with monkeypatch.context() as patch, pytest.raises(ModelError, match=stop_at):
        patch.setattr(Warehouse, "replace_table", failing_replace_table)
        refresh(str(delivery), warehouse)
    raw_files = list_data_files(warehouse, "raw", "vendas")
    assert raw_files

    rebuilt_tables = refresh(str(delivery), warehouse)
    summary = {row.model: row for row in refresh_summary(rebuilt_tables).collect()}
    assert [row.receita_total for row in summary.values() if row.receita_total] == [
        10
    ] * 5
    assert (
        summary["bronze_vendas"].row_count == summary["gold_fct_vendas"].row_count == 1
    )
    assert (list_data_files(warehouse, "raw", "vendas") == raw_files) == bool(run_id)


def test_failed_write_leaves_table_readable_in_existing_and_new_catalogs(
    spark, warehouse
):
    original_df = warehouse.replace_table("raw", "numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('disk full')) id"
    )
    with pytest.raises(SPARK_ERRORS, match="disk full"):
        warehouse.replace_table("raw", "numbers", failing_df)
    reopened = replace(warehouse, prefix=generate_unique_name("reopened"))
    assert [wh.table("raw", "numbers").count() for wh in (warehouse, reopened)] == [
        3,
        3,
    ]

    assert reopened.replace_table("raw", "numbers", spark.range(5)).count() == 5
    assert original_df.count() == 3
    assert len(warehouse.obsolete_folders()) == 2


def test_model_selection_unions_selectors_and_requires_published_inputs(warehouse):
    assert select_models(["kpi", "gold_dim_datas", "marts"]) == [
        "gold_dim_datas",
        *MARTS,
    ]
    assert select_models(["gold", "cleaned", "raw"]) == list(MODELS)
    with pytest.raises(BuildError, match="silver_vendas is not published") as exc_info:
        transform(warehouse, models=["gold_fct_vendas", SALES_MART])
    assert exc_info.value.statuses == {
        "gold_fct_vendas": "failed",
        SALES_MART: "skipped",
    }


@pytest.mark.parametrize("name", MODELS)
def test_model_builds_from_declared_inputs_only(spark, example, name):
    tables = Tables.from_folder(spark, example)
    inputs = Tables.of(spark, {table: tables[table] for table in MODELS[name].inputs})
    assert inputs[name].columns


def test_scratch_warehouse_drops_namespace_but_keeps_results_readable(spark):
    with Warehouse.scratch(spark) as scratch:
        stored_df = scratch.replace_table("raw", "numbers", spark.range(3))
    assert not spark.catalog.databaseExists(scratch.namespace("raw"))
    assert stored_df.count() == 3


def test_erasure_purges_names_from_managed_files_and_reports_unmanaged_dirs(
    warehouse, delivery
):
    # The customer names are synthetic test data.
    customers = [(1, "Still Buying"), (2, "Long Gone"), (None, "Long Gone")]
    records = [(*customer, "SP", None, "2020-01-01") for customer in customers]
    write_table(delivery / "clientes.parquet", "clientes", records)
    old_sale = (8, "2023-12-31 23:59:59", 2, 10, "ecommerce", 1, "5")
    write_table(delivery / "vendas.parquet", "vendas", [*ONE_SALE, old_sale])
    metrics = collect_rows(
        refresh(str(delivery), warehouse)[CUSTOMER_MART].drop("nome_cliente")
    )
    managed_dir = list_data_files(warehouse, "raw", "clientes")[0].parent
    unmanaged_dir = shutil.copytree(managed_dir, managed_dir.with_name("0000000000-0"))

    assert Erasure(warehouse, date(2024, 1, 1)).run() == [f"file:{unmanaged_dir}"]
    data_files = set(Path(warehouse.location).rglob("*.parquet"))
    pii_files = [
        path
        for path in data_files
        if "Long Gone" in str(pq.read_table(path).to_pylist())
    ]
    assert {path.parent for path in pii_files} == {unmanaged_dir}
    mart_df = Tables.from_warehouse(warehouse)[CUSTOMER_MART]
    assert collect_rows(mart_df, "nome_cliente") == [
        ("NAO_INFORMADO",),
        ("Still Buying",),
    ]
    assert collect_rows(mart_df.drop("nome_cliente")) == metrics

    Erasure(warehouse, date(2024, 1, 1)).run()
    assert set(Path(warehouse.location).rglob("*.parquet")) == data_files


def test_republish_drops_stale_partitions_and_is_readable_in_new_catalog(
    spark, configure, warehouse, delivery
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse = replace(warehouse, partition_by_date=True)
    publish(Tables.from_folder(spark, str(delivery)), warehouse, ["gold_fct_vendas"])
    write_table(delivery / "vendas.parquet", "vendas", ONE_SALE)
    publish(Tables.from_folder(spark, str(delivery)), warehouse, ["gold_fct_vendas"])

    partitions = [
        path.parent.name
        for path in list_data_files(warehouse, "gold", "gold_fct_vendas")
    ]
    assert partitions == ["data_venda=2024-03-01"]
    reopened = replace(warehouse, prefix=generate_unique_name("reopened"))
    assert collect_rows(reopened.table("gold", "gold_fct_vendas"), "id_venda") == [
        ("7",)
    ]
    with pytest.raises(SourceError, match="gold_dim_datas is not published"):
        reopened.table("gold", "gold_dim_datas")


def test_empty_partitioned_table_at_relative_path_can_be_reopened(
    spark, warehouse, empty
):
    relative_path = os.path.relpath(warehouse.location)
    relative_warehouse = replace(
        warehouse, location=relative_path, partition_by_date=True
    )
    publish(Tables.from_folder(spark, empty), relative_warehouse, ["gold_fct_vendas"])

    fact_df = replace(warehouse, prefix=generate_unique_name("reopened")).table(
        "gold", "gold_fct_vendas"
    )
    assert (fact_df.count(), len(fact_df.columns)) == (0, 9)


def test_rejects_path_traversal_sql_injection_and_unknown_models(spark, warehouse):
    with pytest.raises(SettingsError):
        warehouse.replace_table("raw", "../elsewhere", spark.range(1))
    with pytest.raises(SettingsError):
        replace(warehouse, prefix="a; DROP").namespace("raw")
    with pytest.raises(SettingsError, match="unknown models: platinum"):
        transform(warehouse, models=["gold", "platinum"])
