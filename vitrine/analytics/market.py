"""Competitor price analytics.

``prices`` always refers to silver price observations, with one row per product, competitor and day.
A series is one product-competitor pair, so its window partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitrine.functions import dates, labels, money
from vitrine.operators.joins import lookup_join
from vitrine.operators.median import with_median
from vitrine.scratch import checkpoint

_SERIES_KEY = ("id_produto", "nome_concorrente")
_DAYS_PER_WEEK = 7


def compute_current_position(
    latest_prices: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare each observed product's list price with the latest competitor prices."""
    market_stats = latest_prices.groupBy("id_produto").agg(
        F.count("*").alias("total_concorrentes"),
        F.sum("preco_concorrente").alias("price_sum"),
        F.min(F.struct("preco_concorrente", "nome_concorrente")).alias("cheapest"),
        F.max("preco_concorrente").alias("highest_price"),
    )
    list_price = F.col("nosso_preco")
    price_sum = F.col("price_sum")
    competitor_count = F.col("total_concorrentes")
    min_price = F.col("cheapest.preco_concorrente")
    max_price = F.col("highest_price")
    position = labels.price_position(
        list_price,
        lowest=min_price,
        highest=max_price,
        total=price_sum,
        count=competitor_count,
    )
    return market_stats.join(_list_prices(catalogue), "id_produto", "left").select(
        F.col("id_produto").alias("produto_id"),
        list_price,
        competitor_count,
        min_price.alias("lowest_price"),
        money.ratio(price_sum, competitor_count).alias("mean_price"),
        max_price,
        F.col("cheapest.nome_concorrente").alias("cheapest_competitor"),
        position.alias("classificacao_preco"),
    )


def find_undercutting_prices(
    latest_prices: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the latest competitor prices below our list price, with our percentage premium."""
    list_price = F.col("nosso_preco")
    competitor_price = F.col("preco_concorrente")
    cheaper_prices = lookup_join(
        latest_prices,
        _list_prices(catalogue),
        "id_produto",
        "inner",
        competitor_price < list_price,
    )
    gap_pct = money.percent_above(list_price, competitor_price).alias("gap_pct")
    return cheaper_prices.select(
        *_SERIES_KEY, "data_coleta", competitor_price, list_price, gap_pct
    )


def undercut_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return sales undercut on the same day, with the cheaper competitor count and lowest price."""
    competitor_price = F.col("preco_concorrente")
    daily_prices = prices.select(
        "id_produto", F.col("data_da_coleta").alias("data_venda"), competitor_price
    )
    is_cheaper = competitor_price < F.col("preco_unitario")
    return (
        lookup_join(
            sales, daily_prices, ["id_produto", "data_venda"], "inner", is_cheaper
        )
        .groupBy("id_venda", "id_produto", "data_venda", "preco_unitario")
        .agg(
            F.count("*").alias("cheaper_competitors"),
            F.min(competitor_price).alias("lowest_price"),
        )
    )


def compare_sales_to_market(
    sales: DataFrame, prices: DataFrame, ttl_days: int = 30
) -> DataFrame:
    """Return each sale with the count and minimum of the competitor prices valid on its date.

    An observation is valid for ``ttl_days`` or until the next one in its series. Market prices are
    pre-aggregated to allow an equi-join instead of a range join. To reduce the row count, they are
    stored as one row per product and week, with arrays of seven daily values.
    """
    observed_day = F.unix_date("data_da_coleta")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    daily_prices = [
        F.when(
            (F.col("week") * _DAYS_PER_WEEK + day_offset).between(first_day, last_day),
            F.col("preco_concorrente"),
        )
        for day_offset in range(_DAYS_PER_WEEK)
    ]
    expiry_day = F.least(
        F.lead(observed_day).over(_series_window()), observed_day + ttl_days
    )
    weekly_prices = (
        prices.withColumns({"first_day": observed_day, "last_day": expiry_day - 1})
        .withColumn(
            "week",
            F.explode(
                F.sequence(
                    F.floor(first_day / _DAYS_PER_WEEK),
                    F.floor(last_day / _DAYS_PER_WEEK),
                )
            ),
        )
        .groupBy("id_produto", "week")
        .agg(
            F.array(*map(F.count, daily_prices)).alias("competitors"),
            F.array(*map(F.min, daily_prices)).alias("lowest"),
        )
    )
    sale_day = F.unix_date("data_venda")
    competitor_count, min_price = (
        F.get(array_col, F.pmod(sale_day, _DAYS_PER_WEEK))
        for array_col in ("competitors", "lowest")
    )
    sales = sales.withColumn("week", F.floor(sale_day / _DAYS_PER_WEEK))
    # Force a sort-merge join: Spark's size estimate ignores explode, so it may broadcast a large table.
    return lookup_join(
        sales, weekly_prices.hint("merge"), ["id_produto", "week"]
    ).select(
        "id_venda",
        "id_produto",
        "preco_unitario",
        money.zero_if_null(competitor_count).alias("total_concorrentes"),
        min_price.alias("lowest_price"),
        money.percent_above(F.col("preco_unitario"), min_price).alias("gap_pct"),
    )


def find_constant_price_periods(prices: DataFrame) -> DataFrame:
    """Collapse each series into constant-price periods with dates, counts and percentage change."""
    price = F.col("preco_concorrente")
    observed_date = F.col("data_da_coleta")
    series_window = _series_window()
    is_period_start = ~price.eqNullSafe(F.col("before"))
    period_id = F.count_if(is_period_start).over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        prices.withColumn("before", F.lag(price).over(series_window))
        .withColumn("period", period_id)
        .groupBy(*_SERIES_KEY, "period")
        .agg(
            F.min(observed_date).alias("first_date"),
            F.max(observed_date).alias("last_date"),
            F.min(price).alias("preco_concorrente"),
            F.count("*").alias("observations"),
            F.min(
                F.when(is_period_start, money.percent_above(price, F.col("before")))
            ).alias("change_pct"),
        )
        .drop("period")
    )


def compute_price_leadership(prices: DataFrame, reaction_days: int) -> DataFrame:
    """Count leading, following and isolated price changes per competitor and direction.

    A change follows if another competitor moved the product's price in the same direction in the
    previous ``reaction_days``. It leads if none did, but one did in the next ``reaction_days``.
    """
    price = F.col("preco_concorrente")
    group_keys = ["id_produto", "direction"]
    price_delta = price - F.lag(price).over(_series_window())
    direction = (
        F.when(price_delta < 0, "cut").when(price_delta > 0, "rise").alias("direction")
    )
    day = F.unix_date("data_da_coleta").alias("day")
    price_changes = checkpoint(
        prices.select(*_SERIES_KEY, day, direction).dropna(subset="direction")
    )

    def build_window_counts(
        count: Column, partition_cols: list[str], prefix: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(partition_cols).orderBy("day")
        frames = {"before": (-reaction_days, -1), "after": (1, reaction_days)}
        return {
            f"{prefix}_{name}": money.zero_if_null(
                F.sum(count).over(window.rangeBetween(*bounds))
            )
            for name, bounds in frames.items()
        }

    market_counts = (
        price_changes.groupBy(*group_keys, "day")
        .count()
        .withColumns(build_window_counts(F.col("count"), group_keys, "all"))
    )
    competitor_counts = price_changes.withColumns(
        build_window_counts(F.lit(1), [*group_keys, "nome_concorrente"], "own")
    )
    is_follower = F.expr("all_before > own_before")
    has_followers = F.expr("all_after > own_after")
    return (
        lookup_join(competitor_counts, market_counts, [*group_keys, "day"])
        .groupBy("nome_concorrente", "direction")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(~is_follower & has_followers).alias("led"),
            F.count_if(is_follower).alias("joined"),
            F.count_if(~is_follower & ~has_followers).alias("alone"),
        )
    )


def price_index(prices: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute a price index per competitor, category and month, with our list prices as 100.

    Uses the geometric mean, so a product at half our price offsets one at double.
    """
    month = dates.month_start("data_da_coleta").alias("price_month")
    monthly_prices = prices.groupBy(*_SERIES_KEY, month).agg(
        F.sum("preco_concorrente").alias("price_sum"),
        F.count("*").alias("observations"),
    )
    priced_products = catalogue.where(F.col("preco_atual") > 0)
    competitor_price_sum = F.col("price_sum")
    list_price_sum = F.col("preco_atual") * F.col("observations")
    return (
        lookup_join(monthly_prices, priced_products, "id_produto", "inner")
        .groupBy("nome_concorrente", "categoria", "price_month")
        .agg(
            F.count("*").alias("total_produtos"),
            (
                100
                * F.exp(F.avg(F.log(money.ratio(competitor_price_sum, list_price_sum))))
            ).alias("price_index"),
            F.count_if(competitor_price_sum < list_price_sum).alias("cheaper_products"),
        )
    )


def compute_collection_coverage(prices: DataFrame) -> DataFrame:
    """Compute each series' coverage, longest gap and staleness relative to the latest collection."""
    observed_date = F.col("data_da_coleta")
    series_stats = checkpoint(
        prices.withColumn(
            "gap",
            F.datediff(observed_date, F.lag(observed_date).over(_series_window())) - 1,
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            F.min(observed_date).alias("first_date"),
            F.max(observed_date).alias("last_date"),
            F.count("*").alias("days_observed"),
            money.ratio(
                F.count("*"), F.datediff(F.max(observed_date), F.min(observed_date)) + 1
            ).alias("coverage"),
            money.zero_if_null(F.max("gap")).alias("longest_gap_days"),
        )
    )
    latest_date = series_stats.agg(F.max("last_date")).scalar()
    return series_stats.withColumn("days_stale", F.datediff(latest_date, "last_date"))


def find_price_outliers(prices: DataFrame, factor: int = 3) -> DataFrame:
    """Find likely collection errors: prices off the product median by a ratio above ``factor``."""
    histogram = prices.groupBy("id_produto", "preco_concorrente").count()
    medians = with_median(histogram, "id_produto", "preco_concorrente", "count")
    price = F.col("preco_concorrente")
    median = F.col("median")
    return (
        lookup_join(
            prices, medians.select("id_produto", median).distinct(), "id_produto"
        )
        .select(
            *_SERIES_KEY,
            "data_da_coleta",
            price,
            median.cast("double").alias("median_price"),
            labels.classify_deviation(price, median, factor).alias("direction"),
        )
        .dropna(subset="direction")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEY).orderBy("data_da_coleta")


def _list_prices(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("id_produto", F.col("preco_atual").alias("nosso_preco"))
