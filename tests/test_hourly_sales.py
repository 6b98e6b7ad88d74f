"""Test that hourly distinct customer counts are exact and shuffle few rows."""

from tests.support import collect_rows, collect_shuffle_sizes
from vitrine.models.marts import hourly_sales


def make_single_hour_sales(spark, sale_count: int, customer_count: int):
    return spark.range(sale_count, numPartitions=2).selectExpr(
        "date '2024-11-29' AS data_venda",
        "9 AS hora_venda",
        f"string(id % {customer_count}) AS id_cliente",
        "2 AS quantidade",
        "cast(3 AS decimal(21, 2)) AS receita_total",
    )


def test_totals_are_shuffled_per_hour_and_not_per_customer(spark):
    hourly_df = hourly_sales(make_single_hour_sales(spark, 5000, 4000))
    assert sum(row_count for _, row_count in collect_shuffle_sizes(hourly_df)) < 10


def test_skewed_hour_is_split_without_double_counting_customers(spark):
    hourly_df = hourly_sales(make_single_hour_sales(spark, 250_000, 110_000))
    metric_cols = (
        "receita_total",
        "quantidade_total",
        "total_vendas",
        "total_clientes_unicos",
    )
    assert collect_rows(hourly_df, *metric_cols) == [
        (750_000, 500_000, 250_000, 110_000)
    ]
    assert max(row_count for _, row_count in collect_shuffle_sizes(hourly_df)) == 2 * 3
