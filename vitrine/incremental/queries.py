"""Incremental load queries: each runs the initial load, then applies an incremental batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.incremental.derived import DERIVED_TABLES, get_affected_dates
from vitrine.incremental.merge import MERGED_TABLES, with_change_type
from vitrine.incremental.store import Store
from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import CUSTOMER_MART, PRICING_MART, SALES_MART
from vitrine.operators.pruning import is_in_dates
from vitrine.sources.change_table import ChangeTable
from vitrine.sources.files import DELTA_SUFFIX, read_sources


def upsert_silver_vendas(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late-arriving and corrected sales and return all rows with ``change_type``."""
    store, base_version = _build_scratch_store(spark, folder, "silver_vendas")
    sales = with_change_type(store["silver_vendas"], base_version)
    return sales.select(*COLUMNS["vendas"], "receita_total", "change_type")


def upsert_silver_clientes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer customer records and return all rows with ``change_type``."""
    store, base_version = _build_scratch_store(spark, folder, "silver_clientes")
    return with_change_type(store["silver_clientes"], base_version)


def upsert_silver_produtos(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert products, marking placeholders replaced by a real record as ``resolved``."""
    store, base_version = _build_scratch_store(spark, folder, "silver_produtos")
    resolved = F.col("before.status_cadastro") != F.col("status_cadastro")
    return with_change_type(store["silver_produtos"], base_version, resolved=resolved)


def upsert_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily competitor prices and return all rows with ``change_type``."""
    store, base_version = _build_scratch_store(
        spark, folder, "silver_preco_competidores"
    )
    return with_change_type(store["silver_preco_competidores"], base_version)


def incremental_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales mart after recomputing only the dates affected by the batch."""
    store, base_version = _build_scratch_store(spark, folder, SALES_MART)
    dates = get_affected_dates(
        {"silver_vendas": store["silver_vendas"].changes(after=base_version)}
    )
    return (
        store[SALES_MART]
        .read()
        .withColumn("date_touched", is_in_dates("data_venda", dates))
    )


def incremental_customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed customer mart with each customer's previous segment."""
    store, base_version = _build_scratch_store(spark, folder, CUSTOMER_MART)
    return _with_previous_value(
        store[CUSTOMER_MART], base_version, "segmento_cliente", "previous_segment"
    )


def incremental_pricing_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the refreshed pricing mart with each product's previous price position."""
    store, base_version = _build_scratch_store(spark, folder, PRICING_MART)
    mart = _with_previous_value(
        store[PRICING_MART], base_version, "classificacao_preco", "previous_position"
    )
    descriptive_cols = ("nome_produto", "categoria", "marca", "sem_dados_concorrente")
    price_gap_cols = ("diferenca_percentual_vs_media", "diferenca_percentual_vs_minimo")
    return mart.drop(*descriptive_cols, *price_gap_cols)


def _build_scratch_store(
    spark: SparkSession, folder: str, target: str
) -> tuple[Store, int]:
    """Return a scratch store with both batches applied, and the version of the initial load."""
    inputs = DERIVED_TABLES[target].inputs if target in DERIVED_TABLES else [target]
    sources = sorted(
        {source for name in inputs for source in MERGED_TABLES[name].sources}
    )
    store = Store.scratch(spark, target)
    base_version = store.apply(read_sources(spark, folder, sources))
    store.apply(read_sources(spark, folder, sources, DELTA_SUFFIX))
    return store, base_version


def _with_previous_value(
    table: ChangeTable, version: int, column: str, name: str
) -> DataFrame:
    previous = table.read(as_of=version).select(*table.key, F.col(column).alias(name))
    return table.read().join(previous, table.key, "left")
