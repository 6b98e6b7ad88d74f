"""Analytics on our own prices: discounts, list price changes and the paid price index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.analytics.sales import with_category
from vitrine.functions import dates, money
from vitrine.models.silver import LATEST_PRODUCT
from vitrine.operators.as_of import as_of_join
from vitrine.operators.dedup import keep_latest
from vitrine.operators.history import validity_periods
from vitrine.operators.median import with_median
from vitrine.scratch import checkpoint

# Bin price changes at a resolution of one basis point (0.01%).
_BINS_PER_LOG_UNIT = 10_000


def compare_sales_to_list_price(
    silver_sales: DataFrame, product_records: DataFrame
) -> DataFrame:
    """Return each silver sale with the list price as of the sale time and the discount on it.

    A record with a null price expires the previous price. Surcharges appear as negative discounts.
    """
    product_versions = keep_latest(
        product_records.dropna(subset="data_criacao"), LATEST_PRODUCT.per_time()
    )
    list_price = F.col("list_price")
    paid_price = F.col("preco_unitario")
    joined = as_of_join(
        silver_sales.select("id_venda", "id_produto", "data_venda", paid_price),
        product_versions.select(
            "id_produto", "data_criacao", F.col("preco_atual").alias("list_price")
        ),
        key="id_produto",
        fact_time="data_venda",
        version_time="data_criacao",
    )
    discount = F.when(
        list_price > 0, money.ratio((list_price - paid_price) * 100, list_price)
    )
    return joined.select(
        "id_venda", "id_produto", paid_price, list_price, discount.alias("discount_pct")
    )


def compute_price_change_effects(
    silver_sales: DataFrame, product_records: DataFrame, days: int
) -> DataFrame:
    """Compute units and revenue for the ``days`` before and after each list price change.

    To avoid confounding by other changes, both prices must be positive and in effect for at least
    ``days``. The sales data must also cover both windows. ``silver_sales`` is scanned repeatedly.
    """
    window_duration = F.make_dt_interval(F.lit(days))
    sale_time = F.col("data_venda")
    changed_at = F.col("changed_at")
    first_sale, last_sale = (
        silver_sales.agg(agg_fn(sale_time)).scalar() for agg_fn in (F.min, F.max)
    )
    has_full_coverage = changed_at.between(
        first_sale + window_duration, last_sale - window_duration
    )
    changes = checkpoint(
        _find_sustained_price_changes(product_records, window_duration).where(
            has_full_coverage
        )
    )
    # These changes are at least one window apart, so a sale matches at most one change per side.
    window_starts = {"before": changed_at - window_duration, "after": changed_at}
    effects = changes
    for side, start in window_starts.items():
        change_windows = changes.select("id_produto", changed_at, start.alias("start"))
        totals = (
            as_of_join(
                silver_sales, change_windows, "id_produto", "data_venda", "start"
            )
            .where(sale_time < F.col("start") + window_duration)
            .groupBy("id_produto", changed_at)
            .agg(
                F.sum("quantidade").alias("units"),
                F.sum("receita_total").alias("revenue"),
            )
        )
        effects = effects.join(totals, ["id_produto", "changed_at"], "left").select(
            *effects.columns,
            money.zero_if_null("units").alias(f"units_{side}"),
            money.revenue_or_zero("revenue").alias(f"revenue_{side}"),
        )
    return effects


def compute_paid_price_index(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute a chained monthly paid price index (base 100) over each category's sales history.

    The monthly factor is the weighted median change in mean price of products sold in both that
    month and the previous one. Each is weighted by the smaller of its two sale counts. This is
    robust to product mix shifts and isolated price errors. If no products match, ``link`` is
    ``broken``, the factor is null and the index is carried forward.
    """
    month = dates.month_start("data_venda").alias("sale_month")
    monthly_prices = sales.groupBy("id_produto", month).agg(
        money.ratio(money.total_revenue(), F.sum("quantidade")).alias("price"),
        F.count("*").alias("sales"),
    )
    monthly_prices = checkpoint(with_category(monthly_prices, catalogue))
    month_span = dates.calendar_month_diff(F.max("sale_month"), F.min("sale_month"))
    month_spine = (
        monthly_prices.groupBy("categoria")
        .agg(
            F.min("sale_month").alias("base"),
            F.sequence(F.lit(0), month_span).alias("ages"),
        )
        .withColumn("age", F.explode("ages"))
        .withColumn("sale_month", F.add_months("base", "age"))
    )
    factor = F.col("monthly_factor")
    cumulative_window = Window.partitionBy("categoria").orderBy("sale_month")
    link_status = (
        F.when(F.col("age") == 0, "base")
        .when(factor.isNull(), "broken")
        .otherwise("matched")
    )
    return month_spine.join(
        _monthly_factors(monthly_prices), ["categoria", "sale_month"], "left"
    ).select(
        "categoria",
        "sale_month",
        money.zero_if_null("products").alias("total_produtos"),
        factor,
        (100 * F.product(F.coalesce(factor, F.lit(1))).over(cumulative_window)).alias(
            "price_index"
        ),
        link_status.alias("link"),
    )


def _monthly_factors(monthly_prices: DataFrame) -> DataFrame:
    """Compute weighted median price ratios, binning first to limit skew from large categories."""
    product_window = Window.partitionBy("id_produto").orderBy("sale_month")
    consecutive_months = monthly_prices.withColumn(
        "earlier", F.lag(F.struct("sale_month", "price", "sales")).over(product_window)
    ).where(dates.calendar_month_diff("sale_month", "earlier.sale_month") == 1)
    log_ratio_bin = F.floor(
        F.log(F.col("price") / F.col("earlier.price")) * _BINS_PER_LOG_UNIT + 0.5
    )
    histogram = consecutive_months.groupBy(
        F.struct("categoria", "sale_month").alias("link"), log_ratio_bin.alias("steps")
    ).agg(
        F.sum(F.least("sales", "earlier.sales")).alias("weight"),
        F.count("*").alias("products"),
    )
    return (
        with_median(histogram, "link", "steps", "weight")
        .groupBy("link")
        .agg(
            F.sum("products").alias("products"),
            F.exp(F.min("median") / _BINS_PER_LOG_UNIT).alias("monthly_factor"),
        )
        .select("link.*", "products", "monthly_factor")
    )


def _find_sustained_price_changes(
    product_records: DataFrame, min_duration: Column
) -> DataFrame:
    """Find changes between two positive list prices that each lasted at least ``min_duration``."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    version = F.col("version_number")
    sustained_prices = validity_periods(
        product_records, LATEST_PRODUCT, ["preco_atual"]
    ).where(
        (F.col("preco_atual") > 0)
        & (valid_to.isNull() | (valid_to >= valid_from + min_duration))
    )
    old_prices = sustained_prices.select("id_produto", version + 1, "preco_atual")
    new_prices = sustained_prices.withColumnsRenamed(
        {"preco_atual": "new_price", "valid_from": "changed_at"}
    )
    join_keys = ["id_produto", "version_number"]
    return new_prices.join(old_prices.toDF(*join_keys, "old_price"), join_keys).select(
        "id_produto",
        "changed_at",
        "old_price",
        "new_price",
        money.percent_above(F.col("new_price"), F.col("old_price")).alias("change_pct"),
    )
