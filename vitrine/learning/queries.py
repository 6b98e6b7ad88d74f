"""Queries that run the ML models on a folder of source files or on published tables.

Forward-looking models train only on sales up to a cutoff date. Use a past cutoff for a backtest,
or today's date for a prediction.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analytics.checkouts import LINE_COLUMNS
from vitrine.analytics.customers import compute_rfm_metrics
from vitrine.learning.categories import predict_categories
from vitrine.learning.churn import predict_churn
from vitrine.learning.clusters import cluster_buyers
from vitrine.learning.forecast import forecast_revenue
from vitrine.learning.pricing import estimate_category_elasticity, suggest_prices
from vitrine.learning.recommendations import COMPANION_ONE_IN, recommend
from vitrine.models.catalog import Source, open_tables

BACKTEST_CUTOFF = date(2024, 9, 30)

_SALES = "gold_fct_vendas"


def customer_clusters(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Cluster buyers by RFM metrics, as an alternative to fixed revenue thresholds."""
    return cluster_buyers(compute_rfm_metrics(open_tables(spark, source)[_SALES]), k)


def churn_prediction(
    spark: SparkSession, source: Source, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of no purchase in the quarter after the cutoff."""
    return predict_churn(open_tables(spark, source)[_SALES], cutoff)


def revenue_forecast(
    spark: SparkSession, source: Source, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily revenue per category for four weeks after the cutoff."""
    tables = open_tables(spark, source)
    return forecast_revenue(tables[_SALES], tables.catalogue(), cutoff)


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    tables = open_tables(spark, source)
    return estimate_category_elasticity(tables[_SALES], tables.catalogue())


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: date = BACKTEST_CUTOFF,
    k: int = 5,
    companion_one_in: int = COMPANION_ONE_IN,
) -> DataFrame:
    """Recommend unpurchased products to each buyer, based on all sales up to the cutoff."""
    in_training_period = F.col("data_da_venda") <= cutoff
    line_items = open_tables(spark, source).reusable(
        "silver_vendas", *LINE_COLUMNS, where=in_training_period
    )
    return recommend(line_items, k, companion_one_in)


def product_category_prediction(
    spark: SparkSession, source: Source, test_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict product categories from name and brand, to fill missing labels and flag errors."""
    return predict_categories(open_tables(spark, source).catalogue(), test_from)


def price_recommendations(
    spark: SparkSession, source: Source, max_step: float = 0.1
) -> DataFrame:
    """Suggest a list price for each product from its price elasticity and competitor prices."""
    tables = open_tables(spark, source)
    products = tables["silver_produtos"]
    latest_prices = tables.latest_prices()
    return suggest_prices(products, tables[_SALES], latest_prices, max_step)
