"""Business reports over a folder of source files or published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitrine.models.catalog import PRICING_MART, SALES_MART, Source, open_tables
from vitrine.reports import dashboards
from vitrine.reports.adhoc import run_adhoc_query

# Aggregate sales before joining to customers, so a high-volume account cannot skew the join.
CHANNEL_SALES_BY_STATE_AND_CATEGORY = """
WITH per_customer AS (
    SELECT sale.id_cliente, product.categoria, sum(sale.receita_total) AS revenue, count(*) AS sales
    FROM gold_fct_vendas AS sale
    LEFT JOIN gold_dim_produtos AS product USING (id_produto)
    WHERE sale.canal_venda = :channel AND sale.data_venda BETWEEN :first_day AND :last_day
    GROUP BY ALL
)
SELECT
    coalesce(customer.estado, 'NAO_INFORMADO') AS estado,
    per_customer.categoria,
    cast(sum(per_customer.revenue) AS decimal(31, 2)) AS receita_total,
    sum(per_customer.sales) AS total_vendas,
    count(*) AS total_clientes_unicos
FROM per_customer
LEFT JOIN gold_dim_clientes AS customer USING (id_cliente)
GROUP BY ALL
"""


def report_sales_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly revenue, volume and average order value."""
    return dashboards.aggregate_sales_by_month(open_tables(spark, source)[SALES_MART])


def report_sales_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue and sales count by weekday and hour of day."""
    return dashboards.aggregate_sales_by_weekday_and_hour(
        open_tables(spark, source)[SALES_MART]
    )


def report_customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Report customer count, revenue and average order value per segment."""
    return dashboards.aggregate_customers_by_segment(
        open_tables(spark, source).buyers()
    )


def report_top_customers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Report the top ``k`` customers by revenue."""
    return dashboards.get_top_customers(open_tables(spark, source).buyers(), k)


def report_customers_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Report buyer count and revenue per state."""
    return dashboards.aggregate_customers_by_state(open_tables(spark, source).buyers())


def report_price_positioning(spark: SparkSession, source: Source) -> DataFrame:
    """Report product count and revenue per category and price position."""
    return dashboards.aggregate_products_by_price_position(
        open_tables(spark, source)[PRICING_MART]
    )


def report_price_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Report products priced above every observed competitor price, largest gap first."""
    return dashboards.get_overpriced_products(open_tables(spark, source)[PRICING_MART])


def report_executive_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report the sales, customer and pricing KPIs."""
    tables = open_tables(spark, source)
    return dashboards.compute_kpis(
        tables[SALES_MART], tables.buyers(), tables[PRICING_MART]
    )


def sql_over_gold(
    spark: SparkSession,
    source: Source,
    channel: str = "ecommerce",
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Report a channel's sales in a date range by customer state and category, using SQL."""
    params = {"channel": channel, "first_day": first_day, "last_day": last_day}
    return run_adhoc_query(
        open_tables(spark, source), CHANNEL_SALES_BY_STATE_AND_CATEGORY, params
    )
