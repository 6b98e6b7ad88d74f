"""Streaming backfills. Each replays a completed delivery and returns the resulting table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import NOT_INFORMED
from vitrine.incremental.derived import CUSTOMER_SEGMENTS, PRICE_ALERTS, UNDERCUT_SALES
from vitrine.incremental.store import Store
from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import SALES_MART
from vitrine.quality.audits import first_invalid_column
from vitrine.scratch import generate_scratch_path
from vitrine.sources.files import SOURCE_SCHEMAS, read_sources, get_source_path
from vitrine.streaming.inbox import Inbox
from vitrine.streaming.jobs import start_upsert_stream, land


def stream_land_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Land incoming sales in a raw table and count total and invalid rows by sale date."""
    raw_path = generate_scratch_path(spark, "raw")
    land(spark, Inbox.replaying(spark, folder, "vendas"), raw_path).awaitTermination()
    landed_df = spark.read.schema(SOURCE_SCHEMAS["vendas"]).parquet(
        get_source_path(raw_path, "vendas")
    )
    sale_date = F.coalesce(
        F.col("data_venda").cast("date").cast("string"), F.lit(NOT_INFORMED)
    )
    return landed_df.groupBy(sale_date.alias("sale_date")).agg(
        F.count("*").alias("rows_landed"),
        F.count(first_invalid_column(landed_df, "vendas")).alias("rows_invalid"),
    )


def stream_silver_vendas(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late and corrected sales from the stream and return the cleaned sales."""
    sales_df = _run_stream_and_read_table(spark, folder, "silver_vendas", ["vendas"])
    return sales_df.select(*COLUMNS["vendas"], "receita_total")


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed sales by hour. A correction retracts a sale from its previous hour."""
    hourly_sales_df = _run_stream_and_read_table(spark, folder, SALES_MART, ["vendas"])
    return hourly_sales_df.drop("ano_venda", "mes_venda", "dia_venda", "dia_da_semana")


def stream_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's revenue and segment, updated incrementally from the sales stream."""
    segments_df = _run_stream_and_read_table(
        spark, folder, CUSTOMER_SEGMENTS, ["vendas"], static=["clientes"]
    )
    return segments_df.drop("nome_cliente", "ticket_medio", "primeira_compra")


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag competitors whose latest price is below ours. A newer, higher price closes the alert."""
    return _run_stream_and_read_table(
        spark, folder, PRICE_ALERTS, ["preco_competidores"], static=["produtos"]
    )


def stream_undercut_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales made on a day when a competitor was cheaper, regardless of arrival order."""
    return _run_stream_and_read_table(
        spark, folder, UNDERCUT_SALES, ["vendas", "preco_competidores"]
    )


def _run_stream_and_read_table(
    spark: SparkSession,
    folder: str,
    target: str,
    streams: Sequence[str],
    static: Sequence[str] = (),
) -> DataFrame:
    store = Store.scratch(spark, target)
    if static:
        store.apply(read_sources(spark, folder, static))
    start_upsert_stream(
        [Inbox.replaying(spark, folder, name) for name in streams], store
    ).awaitTermination()
    return store[target].read()
