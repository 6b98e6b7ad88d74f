"""Approximate aggregations using bounded-size sketches that can be merged across tasks and days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.sales import with_category

PERCENTILES = (25, 50, 75, 90, 99)

# 2^15 HyperLogLog registers give a 0.6% standard error using at most 32 kB per day.
_LOG2_REGISTERS = 15

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# The frequent-items sketch error is below 3.5 / _COUNTERS_PER_SHARE times the target share of rows.
_COUNTERS_PER_SHARE = 40


def daily_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Return the exact sales count and a HyperLogLog sketch of customer IDs for each date."""
    return sales_df.groupBy("data_venda").agg(
        F.count("*").alias("total_vendas"),
        F.hll_sketch_agg("id_cliente", _LOG2_REGISTERS).alias("customers"),
    )


def estimate_unique_customers(daily_sketches_df: DataFrame) -> DataFrame:
    """Return sales counts and approximate distinct customers per day, month, year and overall."""
    day = F.col("data_venda").cast("string")
    periods = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "year": F.substring_index(day, "-", 1),
        "all": F.lit("all"),
    }
    return (
        daily_sketches_df.withColumns(periods)
        .unpivot(["total_vendas", "customers"], list(periods), "grain", "period_name")
        .groupBy("grain", "period_name")
        .agg(
            F.sum("total_vendas").alias("total_vendas"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_ticket_percentiles(
    sales_df: DataFrame,
    products_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of revenue per sale by category, with at most 0.05% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    revenue_percentiles = F.percentile_approx(
        "receita_total", fractions, _RANK_ACCURACY
    )
    return (
        with_category(sales_df, products_df)
        .groupBy("categoria")
        .agg(F.count("*").alias("total_vendas"), revenue_percentiles.alias("ticket"))
        .withColumn("percentile_rank", F.lit(list(percentiles)))
        .select(
            "categoria",
            "total_vendas",
            F.inline(F.arrays_zip("percentile_rank", "ticket")),
        )
        .select("categoria", "percentile_rank", "total_vendas", "ticket")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of rows in any of ``columns``, in one scan.

    There are no false negatives, and values below half the threshold are never returned. Nulls
    count towards the total row count but are not returned.
    """
    top_k = round(_COUNTERS_PER_SHARE / min_share)
    sketches = (
        F.expr(f"approx_top_k(`{c}`, {top_k}, {top_k})").alias(c) for c in columns
    )
    # Set the cutoff halfway between min_share (always included) and half of it (excluded below).
    is_heavy_hitter = F.col("count") >= F.col("all_rows") * (0.75 * min_share)
    return (
        df.agg(F.count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", list(columns), "column_name", "frequent")
        .select("column_name", "all_rows", F.inline("frequent"))
        .where(F.col("item").isNotNull() & is_heavy_hitter)
        .select(
            "column_name",
            F.col("item").alias("id_value"),
            F.col("count").alias("approx_rows"),
        )
    )
