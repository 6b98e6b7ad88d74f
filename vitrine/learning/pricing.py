"""Price elasticity estimates and list price suggestions based on demand and competitor prices."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.sales import with_category
from vitrine.functions import labels, money
from vitrine.operators.joins import lookup_join
from vitrine.operators.median import with_median
from vitrine.scratch import checkpoint

# A price this many times above or below its product's median is treated as an outlier.
_OUTLIER_FACTOR = 3

# The price variation at which a product's own elasticity and its category prior have equal weight:
# roughly that of 500 sales with a 10% price spread.
_PRIOR_VARIATION = 5.0


class PricingReason(StrEnum):
    """The reason for a suggested price."""

    NO_MARKET = "keep: no competitor price"
    UNPRICED = "set: unpriced, so at the market's median"
    ELASTIC = "lower: demand is elastic, towards the cheapest competitor"
    DEAREST = "lower: dearer than all, towards the dearest competitor"
    INELASTIC = "raise: demand is inelastic, towards the market's median"
    IN_LINE = "keep: in line with the market"


def estimate_category_elasticity(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate price elasticity per category: the percent change in quantity per percent of price.

    The estimate is the within-product least-squares slope of log quantity on log price, so that
    expensive, low-volume products are not mistaken for a price effect. It is null if no product was
    sold at two distinct prices. Price outliers are excluded.
    """
    return _aggregate_by_category(
        with_category(_compute_regression_stats(sales), catalogue)
    )


def suggest_prices(
    products: DataFrame,
    sales: DataFrame,
    latest_prices: DataFrame,
    max_step: float = 0.1,
) -> DataFrame:
    """Suggest a list price for every product, with the reason and the expected revenue change.

    Revenue grows with a price cut where elasticity is below -1 and with a rise where it is above.
    Sales data captures quantities bought but not lost customers, so a price only moves towards
    competitor prices, and by no more than ``max_step`` at a time.

    Each competitor's latest price is used regardless of age. ``oldest_price_date`` and
    ``newest_price_date`` show the freshness of a product's competitor data.
    """
    product_stats = products.selectExpr(
        "id_produto", "categoria", "preco_atual AS nosso_preco"
    )
    product_stats = checkpoint(
        product_stats.join(_compute_regression_stats(sales), "id_produto", "left")
    )
    priors = _aggregate_by_category(product_stats).select(
        "categoria", F.col("elasticity").alias("prior")
    )
    smoothed_cov = money.zero_if_null("covariation") + F.col("prior") * _PRIOR_VARIATION
    our_price = F.col("nosso_preco")
    suggested_price = F.col("suggested_price")
    reason, target = _choose_reason_and_target()
    clamped = F.least(
        F.greatest(target, our_price * (1 - max_step)), our_price * (1 + max_step)
    )
    price_ratio = F.when(our_price > 0, money.ratio(suggested_price, our_price))
    return (
        lookup_join(product_stats, priors, "categoria")
        .withColumn(
            "elasticity",
            smoothed_cov / (money.zero_if_null("variation") + _PRIOR_VARIATION),
        )
        .join(_summarize_competitor_prices(latest_prices), "id_produto", "left")
        .withColumn(
            "suggested_price",
            F.when(our_price > 0, clamped).otherwise(target).cast(money.PRICE),
        )
        .select(
            F.col("id_produto").alias("produto_id"),
            "categoria",
            our_price,
            "elasticity",
            money.zero_if_null("competitors").alias("total_concorrentes"),
            "lowest_price",
            "median_price",
            "highest_price",
            "oldest_price_date",
            "newest_price_date",
            suggested_price,
            ((price_ratio - 1) * 100).alias("change_pct"),
            ((price_ratio ** (1 + F.col("elasticity")) - 1) * 100).alias(
                "expected_revenue_change_pct"
            ),
            reason.alias("advice"),
        )
    )


def _choose_reason_and_target() -> tuple[Column, Column]:
    """Return the reason and target price of the first pricing rule that matches a product."""
    our_price = F.when(F.col("nosso_preco") > 0, F.col("nosso_preco"))
    lowest, median, highest = map(
        F.col, ("lowest_price", "median_price", "highest_price")
    )
    elasticity = F.col("elasticity")
    rules = [
        (PricingReason.NO_MARKET, median.isNull(), our_price),
        (PricingReason.UNPRICED, our_price.isNull(), median),
        (PricingReason.ELASTIC, (elasticity < -1) & (our_price > lowest), lowest),
        (PricingReason.DEAREST, our_price > highest, highest),
        (PricingReason.INELASTIC, (elasticity > -1) & (our_price < median), median),
        (PricingReason.IN_LINE, F.lit(True), our_price),
    ]
    return (
        F.coalesce(*(F.when(condition, reason) for reason, condition, _ in rules)),
        F.coalesce(*(F.when(condition, target) for _, condition, target in rules)),
    )


def _compute_regression_stats(sales: DataFrame) -> DataFrame:
    """Compute per-product centred sums of squares and cross-products of log price and quantity."""
    histogram = sales.groupBy("id_produto", "preco_unitario").agg(
        F.count("*").alias("count"), F.sum(F.log("quantidade")).alias("log_units")
    )
    # Dividing prices by the median keeps the sums small, avoiding precision loss when centring.
    x = F.log(money.ratio("preco_unitario", "median"))
    y = F.col("log_units")
    n = F.col("count")
    mean_x = F.sum(n * x) / F.sum(n)
    price_varies = F.count("*") > 1
    return (
        _remove_price_outliers(histogram, "preco_unitario")
        .groupBy("id_produto")
        .agg(
            F.sum(n).alias("usable_sales"),
            F.when(price_varies, F.sum(x * y) - mean_x * F.sum(y)).alias("covariation"),
            F.when(price_varies, F.sum(n * x * x) - mean_x * F.sum(n * x)).alias(
                "variation"
            ),
        )
    )


def _aggregate_by_category(product_stats: DataFrame) -> DataFrame:
    return product_stats.groupBy("categoria").agg(
        F.sum("usable_sales").alias("total_vendas"),
        F.count("usable_sales").alias("total_produtos"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )


def _summarize_competitor_prices(latest_prices: DataFrame) -> DataFrame:
    price_date = F.col("data_coleta").cast("date")
    histogram = latest_prices.groupBy("id_produto", "preco_concorrente").agg(
        F.count("*").alias("count"),
        F.min(price_date).alias("oldest"),
        F.max(price_date).alias("newest"),
    )
    return (
        _remove_price_outliers(histogram, "preco_concorrente")
        .groupBy("id_produto")
        .agg(
            F.sum("count").alias("competitors"),
            F.min("preco_concorrente").alias("lowest_price"),
            F.min("median").cast(money.PRICE).alias("median_price"),
            F.max("preco_concorrente").alias("highest_price"),
            F.min("oldest").alias("oldest_price_date"),
            F.max("newest").alias("newest_price_date"),
        )
    )


def _remove_price_outliers(histogram: DataFrame, price_col: str) -> DataFrame:
    outlier_label = labels.classify_deviation(
        F.col(price_col), F.col("median"), _OUTLIER_FACTOR
    )
    return with_median(histogram, "id_produto", price_col, "count").where(
        outlier_label.isNull()
    )
