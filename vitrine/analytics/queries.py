"""Analytics queries that run on a directory of source files or on published tables."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import checkouts, customers, estimates, market, own_prices, sales
from vitrine.models import silver
from vitrine.models.catalog import SALES_MART, Source, open_tables
from vitrine.models.marts import customer_totals
from vitrine.operators.baskets import Baskets
from vitrine.operators.history import validity_periods
from vitrine.sources.warehouse import Warehouse, get_or_create_warehouse

ANALYTICS_SCHEMA = "analytics"

_SALES = "gold_fct_vendas"
_PRICES = "silver_preco_competidores"


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return dashboard totals for every combination of month, category and channel."""
    tables = open_tables(spark, source)
    return sales.cube(tables[_SALES], tables.catalogue())


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily revenue with rolling totals and 30-day active customers."""
    return sales.compute_daily_trend(open_tables(spark, source)[_SALES])


def top_products_by_category(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and month."""
    tables = open_tables(spark, source)
    return sales.find_top_products(tables[_SALES], tables.catalogue(), k)


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products and assign ABC classes by cumulative revenue share."""
    return sales.compute_abc_classes(open_tables(spark, source)[_SALES])


def hourly_revenue_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find hours with anomalous revenue for the weekday, such as outages and promotions."""
    return sales.detect_hourly_anomalies(open_tables(spark, source)[SALES_MART])


def revenue_bridge(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Split year-over-year revenue change per category into volume, price and assortment effects."""
    tables = open_tables(spark, source)
    return sales.compute_revenue_bridge(tables[_SALES], tables.catalogue(), year)


def suspected_stockouts(
    spark: SparkSession, source: Source, max_chance: float = 0.01
) -> DataFrame:
    """Find sales gaps that are improbably long given each product's sales frequency."""
    return sales.detect_stockouts(open_tables(spark, source)[_SALES], max_chance)


def customer_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``analytics.customer_history`` with each customer's SCD Type 2 history."""
    records = silver.customer_records(open_tables(spark, source)["bronze_clientes"])
    history = validity_periods(
        records, silver.LATEST_CUSTOMER, ["nome_cliente", "estado", "pais"]
    )
    return _materialize(history, "customer_history", warehouse)


def product_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``analytics.product_history`` with the SCD Type 2 attribute and price history."""
    records = silver.product_records(open_tables(spark, source)["bronze_produtos"])
    tracked_cols = ["nome_produto", "categoria", "marca", "preco_atual"]
    history = validity_periods(records, silver.LATEST_PRODUCT, tracked_cols)
    return _materialize(history, "product_history", warehouse)


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.with_rfm_scores(
        customers.compute_rfm_metrics(open_tables(spark, source)[_SALES])
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(open_tables(spark, source)[_SALES])


def segment_migration_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer segment transitions between consecutive month ends."""
    tables = open_tables(spark, source)
    return customers.compute_segment_migration(tables[_SALES], tables.parameters)


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group likely duplicate customer IDs, whose revenue the mart reports separately."""
    return customers.find_duplicate_groups(
        open_tables(spark, source)["silver_clientes"]
    )


def merged_customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Segment customers who buy under multiple IDs by their combined revenue."""
    tables = open_tables(spark, source)
    groups = customers.find_duplicate_groups(tables["silver_clientes"])
    totals = customer_totals(tables[_SALES], tables.parameters)
    return customers.segment_merged_customers(groups, totals, tables.parameters)


def second_purchase_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly time-to-second-purchase curve, used to time follow-up campaigns."""
    return customers.compute_repeat_purchase_curve(open_tables(spark, source)[_SALES])


def current_price_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each list price with competitors' latest prices rather than their full history."""
    tables = open_tables(spark, source)
    return market.compute_current_position(tables.latest_prices(), tables.catalogue())


def sales_vs_market_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each sale with the competitor prices valid on the sale date."""
    tables = open_tables(spark, source)
    return market.compare_sales_to_market(tables[_SALES], tables[_PRICES])


def discount_vs_list_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale's discount on the list price as of the sale time."""
    tables = open_tables(spark, source)
    records = silver.product_records(tables["bronze_produtos"])
    return own_prices.compare_sales_to_list_price(tables["silver_vendas"], records)


def list_price_change_effects(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Compare product sales in the ``days`` before and after each list price change."""
    tables = open_tables(spark, source)
    columns = ("id_produto", "data_venda", "quantidade", "receita_total")
    silver_sales = tables.reusable("silver_vendas", *columns)
    records = silver.product_records(tables["bronze_produtos"])
    return own_prices.compute_price_change_effects(silver_sales, records, days)


def paid_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return a monthly paid price index per category, controlling for product mix."""
    tables = open_tables(spark, source)
    return own_prices.compute_paid_price_index(tables[_SALES], tables.catalogue())


def competitor_price_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse daily observations into constant-price periods, with each percentage change."""
    return market.find_constant_price_periods(open_tables(spark, source)[_PRICES])


def competitor_price_leadership(
    spark: SparkSession, source: Source, reaction_days: int = 7
) -> DataFrame:
    """Count how often each competitor leads or follows price cuts and increases."""
    return market.compute_price_leadership(
        open_tables(spark, source)[_PRICES], reaction_days
    )


def competitor_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return a monthly index of each competitor's prices relative to ours, per category."""
    tables = open_tables(spark, source)
    return market.price_index(tables[_PRICES], tables.catalogue())


def price_collection_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report price data completeness and freshness per product and competitor."""
    return market.compute_collection_coverage(open_tables(spark, source)[_PRICES])


def competitor_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find competitor prices that are likely collection errors and distort the pricing mart."""
    return market.find_price_outliers(open_tables(spark, source)[_PRICES])


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return checkouts.compute_product_pairs(_load_baskets(spark, source))


def product_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of frequently co-purchased products that can be priced together."""
    return checkouts.find_product_families(_load_baskets(spark, source))


def product_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's centrality in the co-purchase graph, a proxy for pricing influence."""
    return checkouts.compute_centrality(_load_baskets(spark, source))


def approx_unique_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct buyers per day, month, year and overall."""
    sketches = estimates.daily_customer_sketches(open_tables(spark, source)[_SALES])
    return estimates.estimate_unique_customers(
        _materialize(sketches, "daily_customer_sketches", warehouse)
    )


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of revenue per sale by category, since the mean hides the spread."""
    tables = open_tables(spark, source)
    return estimates.estimate_ticket_percentiles(tables[_SALES], tables.catalogue())


def approx_dominant_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers and products with at least 1% of raw sales rows, using bounded memory."""
    raw_sales = open_tables(spark, source)["bronze_vendas"]
    return estimates.find_heavy_hitters(raw_sales, ["id_cliente", "id_produto"])


def _load_baskets(spark: SparkSession, source: Source) -> Baskets:
    line_items = open_tables(spark, source).reusable(
        "silver_vendas", *checkouts.LINE_COLUMNS
    )
    return checkouts.build_baskets(line_items)


def _materialize(rows: DataFrame, name: str, warehouse: Warehouse | None) -> DataFrame:
    with get_or_create_warehouse(rows.sparkSession, warehouse) as target:
        return target.replace_table(ANALYTICS_SCHEMA, name, rows)
