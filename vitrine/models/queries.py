"""Ad hoc builds of individual models, each published to a scratch warehouse and read back.

Only the requested model is materialized, unless it is a bronze view. Its upstream dependencies are
computed within the same Spark job.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import (
    CUSTOMER_MART,
    MODELS,
    PRICING_MART,
    SALES_MART,
    Source,
    Tables,
    open_tables,
)
from vitrine.plans.transform import publish
from vitrine.sources.files import read_source
from vitrine.sources.warehouse import Warehouse


def bronze_vendas(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw sales rows with the expected columns."""
    return open_tables(spark, source)["bronze_vendas"]


def bronze_clientes(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw customer records with the expected columns."""
    return open_tables(spark, source)["bronze_clientes"]


def bronze_produtos(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw catalogue records with the expected columns."""
    return open_tables(spark, source)["bronze_produtos"]


def bronze_preco_competidores(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw price observations with the expected columns."""
    return open_tables(spark, source)["bronze_preco_competidores"]


def silver_vendas(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid version of each sale, with revenue, price band and date parts."""
    return _publish_model(spark, source, "silver_vendas")


def silver_clientes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each customer, with normalized text."""
    return _publish_model(spark, source, "silver_clientes")


def silver_produtos(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each product, plus placeholders for missing products."""
    return _publish_model(spark, source, "silver_produtos")


def silver_preco_competidores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid observation per product, competitor and day."""
    return _publish_model(spark, source, "silver_preco_competidores")


def silver_vendas_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean string-typed sales input, quarantining malformed rows."""
    return _clean_sales_delivery(spark, folder, "vendas_texto")


def silver_vendas_from_floats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean float-typed sales input, quarantining malformed rows."""
    return _clean_sales_delivery(spark, folder, "vendas_float")


def gold_dim_clientes(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension."""
    return _publish_model(spark, source, "gold_dim_clientes")


def gold_dim_produtos(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension, covering every product referenced by the fact tables."""
    return _publish_model(spark, source, "gold_dim_produtos")


def gold_dim_datas(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension shared by both fact tables."""
    return _publish_model(spark, source, "gold_dim_datas")


def gold_dim_concorrentes(spark: SparkSession, source: Source) -> DataFrame:
    """Build the competitor dimension, with keys that are stable across builds."""
    return _publish_model(spark, source, "gold_dim_concorrentes")


def gold_fct_vendas(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sales fact table, with one row per sale."""
    return _publish_model(spark, source, "gold_fct_vendas")


def gold_fct_precos_competidores(spark: SparkSession, source: Source) -> DataFrame:
    """Build the competitor price fact table, with one row per product, competitor and day."""
    return _publish_model(spark, source, "gold_fct_precos_competidores")


def gold_sales_vendas_temporais(spark: SparkSession, source: Source) -> DataFrame:
    """Build the hourly sales mart, sorted by date descending, then by hour."""
    return _publish_model(spark, source, SALES_MART).orderBy(
        F.desc("data_venda"), "hora_venda"
    )


def gold_customer_success_clientes_segmentacao(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Build the customer mart with segments and ranks, sorted by revenue descending."""
    return _publish_model(spark, source, CUSTOMER_MART).orderBy("ranking_receita")


def gold_pricing_precos_competitividade(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Build the pricing mart, sorted by percentage above the market average, descending."""
    price_gap_order = F.desc_nulls_last("diferenca_percentual_vs_media")
    return _publish_model(spark, source, PRICING_MART).orderBy(
        price_gap_order, "produto_id"
    )


def customer_segments_as_of(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 6, 30)
) -> DataFrame:
    """Build the customer mart as of ``cutoff`` (inclusive), using current names and states."""
    tables = open_tables(spark, source)
    parameters = replace(tables.parameters, data_referencia_cs=cutoff)
    return MODELS[CUSTOMER_MART].build(tables.with_parameters(parameters))


def _publish_model(spark: SparkSession, source: Source, model: str) -> DataFrame:
    with Warehouse.scratch(spark) as warehouse:
        return publish(open_tables(spark, source), warehouse, [model])[model]


def _clean_sales_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tables = Tables.of(spark, {"vendas": read_source(spark, folder, name)})
    with Warehouse.scratch(spark) as warehouse:
        tables = publish(tables, warehouse, ["silver_vendas"], quarantine=True)
    return tables["silver_vendas"].select(*COLUMNS["vendas"], "receita_total")
