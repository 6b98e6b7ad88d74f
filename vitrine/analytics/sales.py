"""Sales analytics by time, category and product. ``sales`` is always the sales fact table."""

import operator
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import dates, labels, money
from vitrine.functions.text import NOT_INFORMED
from vitrine.models.marts import product_totals
from vitrine.operators.frames import spread, union_all
from vitrine.operators.joins import measured_lookup_join, sized_lookup_join
from vitrine.operators.ranking import with_rank, with_running_totals
from vitrine.scratch import checkpoint

# Label for rolled-up cube dimensions. Cleaned values are never mixed case, so it cannot collide.
ALL_VALUES = "Total"

# Exclusive upper bounds on the revenue percentage of higher-ranked products. The rest are class C.
ABC_THRESHOLDS = {"A": 80, "B": 95}

_CUBE_DIMENSIONS = ("sale_month", "categoria", "canal_venda")

_DAYS_PER_WEEK = 7
_MAX_DAYS_PER_MONTH = 31
_ACTIVE_DAYS = 30


def with_category(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add each product's ``categoria``, defaulting to ``NOT_INFORMED`` if it is not catalogued."""
    categories = catalogue.select("id_produto", "categoria")
    return measured_lookup_join(df, categories, "id_produto").fillna(
        {"categoria": NOT_INFORMED}
    )


def cube(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct customers over month, category and channel.

    A distinct count inside a cube shuffles eight copies of every row. Instead, flag each customer's
    first cell in every group. The flags are additive, so only per-cell totals need to be cubed.

    Few sales share both customer and cell, so repartition before grouping: partial aggregation would
    hold nearly all of a task's rows in memory. Including the cell in the key limits customer skew.
    """
    measures = ("receita_total", "quantidade_total", "total_vendas")
    customer_flags = _distinct_customer_flags()
    distinct_customers = F.get(
        F.array(*map(F.sum, sorted(customer_flags))), F.grouping_id().cast("int")
    )
    sales_with_month = sales.withColumn("sale_month", dates.month_start("data_venda"))
    customer_cells = (
        spread(
            with_category(sales_with_month, catalogue),
            ["id_cliente", *_CUBE_DIMENSIONS],
        )
        .groupBy("id_cliente", *_CUBE_DIMENSIONS)
        .agg(money.total_revenue(), F.sum("quantidade"), F.count("*"))
        .toDF("id_cliente", *_CUBE_DIMENSIONS, *measures)
    )
    return (
        spread(customer_cells, "id_cliente")
        .withColumns(customer_flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in (*measures, *customer_flags)))
        .withColumn("sale_month", dates.month_label(F.col("sale_month")))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            money.total_revenue(),
            F.sum("quantidade_total"),
            F.sum("total_vendas"),
            distinct_customers,
        )
        .toDF(*_CUBE_DIMENSIONS, *measures, "total_clientes_unicos")
        .fillna(ALL_VALUES, subset=_CUBE_DIMENSIONS)
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute rolling revenue and active customers for every date from the first sale to the last.

    A purchase keeps a customer active for 30 days or until their next purchase. These intervals do
    not overlap, so counting them gives distinct customers without replicating each sale 30 times.
    """
    sale_date = F.col("data_venda")
    day_offset = F.col("ahead")
    # The first aggregation leaves one row per customer and day, which limits skew in this window.
    next_purchase_date = F.lead(sale_date).over(
        Window.partitionBy("id_cliente").orderBy(sale_date)
    )
    active_intervals = checkpoint(
        sales.groupBy("id_cliente", sale_date)
        .agg(money.total_revenue().alias("receita_total"))
        .withColumn(
            "span",
            F.least(F.datediff(next_purchase_date, sale_date), F.lit(_ACTIVE_DAYS)),
        )
        .groupBy(sale_date, "span")
        .agg(money.total_revenue().alias("revenue"), F.count("*").alias("customers"))
    )
    report_date = F.date_add(sale_date, day_offset)
    revenue = F.col("revenue")
    is_same_month = dates.month_start(report_date) == dates.month_start(sale_date)
    contributions = active_intervals.withColumn(
        "ahead", F.explode(F.lit(list(range(_MAX_DAYS_PER_MONTH))))
    ).select(
        report_date.alias("data_venda"),
        F.when(day_offset == 0, revenue).alias("receita_total"),
        F.when(day_offset < _DAYS_PER_WEEK, revenue).alias("revenue_7d"),
        F.when(is_same_month, revenue).alias("revenue_month_to_date"),
        F.when(day_offset < F.col("span"), F.col("customers")).alias("active"),
    )
    revenue_cols = ("receita_total", "revenue_7d", "revenue_month_to_date")
    return (
        union_all(
            [
                contributions,
                _build_date_spine(active_intervals).withColumn("listed", F.lit(True)),
            ]
        )
        .groupBy("data_venda")
        .agg(
            *(money.total_revenue(name).alias(name) for name in revenue_cols),
            money.zero_if_null(F.sum("active")).alias("active_customers_30d"),
            F.bool_or("listed").alias("listed"),
        )
        .where("listed")
        .drop("listed")
    )


def find_top_products(sales: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by revenue per category and month, with their revenue share."""
    group_keys = ["sale_month", "categoria"]
    monthly_sales = sales.groupBy(
        dates.month_start("data_venda").alias("sale_month"), "id_produto"
    ).agg(
        money.total_revenue().alias("receita_total"),
        F.sum("quantidade").alias("quantidade_total"),
    )
    monthly_sales = checkpoint(with_category(monthly_sales, catalogue))
    # Aggregate totals separately: a window sum would prevent top-k pushdown before the shuffle.
    category_totals = monthly_sales.groupBy(group_keys).agg(
        money.total_revenue().alias("category_revenue")
    )
    rank_window = Window.partitionBy(group_keys).orderBy(
        F.desc("receita_total"), "id_produto"
    )
    return (
        monthly_sales.withColumn("product_rank", F.row_number().over(rank_window))
        .where(F.col("product_rank") <= k)
        .join(category_totals, group_keys)
        .select(
            *group_keys,
            "product_rank",
            "id_produto",
            "receita_total",
            "quantidade_total",
            money.ratio("receita_total", "category_revenue").alias("revenue_share"),
        )
    )


def compute_abc_classes(sales: DataFrame) -> DataFrame:
    """Compute the revenue rank, cumulative revenue share and ABC class of each product sold."""
    revenue = F.col("receita_total")
    ranked = with_running_totals(
        product_totals(sales).select("id_produto", revenue),
        [revenue.desc(), "id_produto"],
        ranking_receita=F.lit(1),
        cumulative=revenue,
    )
    total_revenue = ranked.agg(money.total_revenue()).scalar()
    preceding_revenue = (F.col("cumulative") - revenue).cast(money.TOTAL_REVENUE)
    class_exprs = (
        F.when(preceding_revenue * 100 < total_revenue * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "id_produto",
        revenue,
        "ranking_receita",
        money.ratio("cumulative", total_revenue).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def detect_hourly_anomalies(
    sales_mart: DataFrame, weeks: int = 8, factor: int = 3
) -> DataFrame:
    """Find hours whose revenue deviates from the baseline by a ratio above ``factor``.

    The baseline is the median for the same weekday and hour over the previous ``weeks``, so it is
    robust to a single promotion. Hours without sales are zero-filled to detect outages.
    """
    hour_keys = ["data_venda", "hora_venda"]
    hourly_sales = checkpoint(sales_mart.select(*hour_keys, "receita_total"))
    hour_spine = _build_date_spine(hourly_sales).withColumn(
        "hora_venda", F.explode(F.lit(list(range(24))))
    )
    lookback_window = (
        Window.partitionBy(F.dayofweek("data_venda"), "hora_venda")
        .orderBy("data_venda")
        .rowsBetween(-weeks, -1)
    )
    revenue = F.col("receita_total")
    prior_revenues = F.col("earlier")
    baseline = (
        F.get(prior_revenues, (weeks - 1) // 2) + F.get(prior_revenues, weeks // 2)
    ) / 2
    return (
        union_all([hourly_sales, hour_spine])
        .groupBy(hour_keys)
        .agg(money.total_revenue().alias("receita_total"))
        .withColumn(
            "earlier", F.sort_array(F.collect_list(revenue).over(lookback_window))
        )
        .where((F.size(prior_revenues) == weeks) & (baseline > 0))
        .select(
            *hour_keys,
            revenue,
            baseline.cast("double").alias("baseline"),
            labels.classify_deviation(revenue, baseline, factor).alias("direction"),
        )
        .dropna(subset="direction")
    )


def compute_revenue_bridge(
    sales: DataFrame, catalogue: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year revenue change for ``year``.

    Products sold in both years contribute a volume effect, valued at the prior year's mean price,
    and a price effect. The rest are new or dropped. The four effects sum to the total change.
    """
    is_prior_year, is_current_year = (
        F.year("data_venda") == sale_year for sale_year in (year - 1, year)
    )
    revenue = F.col("receita_total")
    units = F.col("quantidade")
    product_sales = (
        sales.where(
            F.col("data_venda").between(date(year - 1, 1, 1), date(year, 12, 31))
        )
        .groupBy("id_produto")
        .agg(
            F.sum(F.when(is_prior_year, revenue)).alias("before"),
            F.sum(F.when(is_current_year, revenue)).alias("after"),
            F.sum(F.when(is_prior_year, units)).alias("units_before"),
            F.sum(F.when(is_current_year, units)).alias("units_after"),
        )
    )
    prior_revenue = F.col("before")
    current_revenue = F.col("after")
    revenue_at_prior_price = prior_revenue * money.ratio("units_after", "units_before")
    return (
        with_category(product_sales, catalogue)
        .groupBy("categoria")
        .agg(
            money.total_revenue(prior_revenue).alias("revenue_before"),
            money.zero_if_null(F.sum(revenue_at_prior_price - prior_revenue)).alias(
                "volume_effect"
            ),
            money.zero_if_null(F.sum(current_revenue - revenue_at_prior_price)).alias(
                "price_effect"
            ),
            money.total_revenue(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "new_products"
            ),
            money.total_revenue(F.when(current_revenue.isNull(), -prior_revenue)).alias(
                "dropped_products"
            ),
            money.total_revenue(current_revenue).alias("revenue_after"),
        )
    )


def detect_stockouts(sales: DataFrame, max_chance: float) -> DataFrame:
    """Detect likely stockouts from unusually long gaps in a product's sales.

    Only trading days (days with any sale) are counted. A product's first selling day is excluded
    because it has a sale by definition. ``chance`` is an upper bound on the probability of any gap
    this long if the other selling days were randomly distributed. No sales rate is assumed, so the
    test has low power for products with few sales. Gaps reaching the latest date are ``ongoing``.
    """
    sale_date = F.col("data_venda")
    day_number = F.col("number")
    product_days = checkpoint(sales.select("id_produto", sale_date).distinct())
    trading_days = with_rank(
        product_days.select(sale_date).distinct(), [sale_date], "number"
    )
    trading_day_count = trading_days.count()
    product_window = Window.partitionBy("id_produto")
    gap_days = F.col("silent_days")
    selling_days = F.col("sold")
    observed_days = F.col("watched")
    single_gap_bound = F.least(
        (1 - money.ratio(gap_days, observed_days)) ** selling_days,
        (1 - money.ratio(selling_days, observed_days)) ** gap_days,
    )
    return (
        sized_lookup_join(product_days, trading_days, trading_day_count, "data_venda")
        .withColumns(
            {
                "resumed": F.lead(day_number).over(product_window.orderBy(day_number)),
                "watched": trading_day_count - F.min(day_number).over(product_window),
                "sold": F.count("*").over(product_window) - 1,
            }
        )
        .withColumn(
            "silent_days",
            F.coalesce("resumed", F.lit(trading_day_count + 1)) - day_number - 1,
        )
        .select(
            "id_produto",
            sale_date.alias("last_sale_date"),
            gap_days.cast("int"),
            money.ratio(gap_days * selling_days, observed_days - gap_days).alias(
                "expected_selling_days"
            ),
            ((selling_days + 1) * single_gap_bound).alias("chance"),
            F.col("resumed").isNull().alias("ongoing"),
        )
        .where(F.col("chance") <= max_chance)
    )


def _distinct_customer_flags() -> dict[str, Column]:
    """Build a 0/1 flag per grouping ID that marks each customer's first cell in each group.

    Every subset of the three dimensions is a prefix of a rotation, so three sorts cover all eight.
    """
    flags = {}
    for rotation in range(len(_CUBE_DIMENSIONS)):
        dims = _CUBE_DIMENSIONS[rotation:] + _CUBE_DIMENSIONS[:rotation]
        customer_window = Window.partitionBy("id_cliente").orderBy(*dims)
        change_flags = [F.lag(dims[0]).over(customer_window).isNull()]
        change_flags += [F.col(dim) != F.lag(dim).over(customer_window) for dim in dims]
        for prefix_len, is_group_start in enumerate(
            accumulate(change_flags, operator.or_)
        ):
            grouping_id = "".join(
                "0" if dim in dims[:prefix_len] else "1" for dim in _CUBE_DIMENSIONS
            )
            flags.setdefault(f"first_in_{grouping_id}", is_group_start.cast("int"))
    return flags


def _build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest ``data_venda`` in ``df``."""
    epoch_day = F.unix_date("data_venda")
    start, stop = df.agg(F.min(epoch_day), F.max(epoch_day) + 1).first()
    day_range = df.sparkSession.range(start or 0, stop or 0)
    return day_range.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("data_venda")
    )
