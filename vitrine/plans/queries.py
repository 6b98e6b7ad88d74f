"""One-off runs of the batch jobs. Each builds in a scratch warehouse and returns a report."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.catalog import BRONZE, CUSTOMER_MART, MODELS, Tables
from vitrine.operators.frames import union_all
from vitrine.parameters import Parameters
from vitrine.plans.erasure import Erasure
from vitrine.plans.margins import publish_margins
from vitrine.plans.refresh import refresh, refresh_summary
from vitrine.plans.transform import publish, transform
from vitrine.sources.warehouse import Warehouse

# What-if scenario with lower price bands and higher customer segment thresholds.
TRIAL_PARAMETERS = Parameters(
    segmentacao_vip_threshold=Decimal(20000),
    segmentacao_top_tier_threshold=Decimal(8000),
    faixa_venda_barato_max=Decimal(50),
    faixa_venda_medio_max=Decimal(300),
    faixa_produto_premium_min=Decimal(800),
    faixa_produto_medio_min=Decimal(200),
)

_LABEL_COLUMNS = {
    "silver_vendas": "faixa_preco",
    "silver_produtos": "faixa_preco",
    CUSTOMER_MART: "segmento_cliente",
}


def transform_with_parameters(
    spark: SparkSession, folder: str, parameters: Parameters = TRIAL_PARAMETERS
) -> DataFrame:
    """Rebuild the threshold-dependent models with ``parameters`` and count the rows per label."""
    sources = Tables.from_folder(spark, folder, parameters)
    with Warehouse.scratch(spark) as warehouse:
        tables = publish(sources, warehouse, _LABEL_COLUMNS)
    labels_df = union_all(
        tables[name].select(F.lit(name).alias("model"), F.col(column).alias("label"))
        for name, column in _LABEL_COLUMNS.items()
    )
    return labels_df.groupBy("model", "label").agg(F.count("*").alias("row_count"))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh and return the row count and revenue of each published table."""
    with Warehouse.scratch(spark) as warehouse:
        return refresh_summary(refresh(folder, warehouse))


def gross_margin_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly margins by product, using the cleaned unit cost as of each sale."""
    with Warehouse.scratch(spark) as warehouse:
        return publish_margins(folder, Tables.from_folder(spark, folder), warehouse)


def erase_inactive_customers(
    spark: SparkSession, folder: str, retention_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Refresh, erase names of customers inactive since ``retention_date`` and list stored names."""
    with Warehouse.scratch(spark) as warehouse:
        refresh(folder, warehouse)
        erasure = Erasure(warehouse, retention_date)
        erasure.run()
        return erasure.stored_names()
