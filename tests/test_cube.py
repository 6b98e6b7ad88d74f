"""Test that cube tasks stay small even when the sales input has few partitions."""

from tests.support import physical_plan, collect_rows
from vitrine.analytics.sales import cube


def test_cube_repartitions_by_customer_across_all_shuffle_partitions(spark):
    sales = spark.range(600, numPartitions=1).selectExpr(
        "string(id % 50) AS id_cliente",
        "'1' AS id_produto",
        "date_add(date '2024-01-01', int(id % 28)) AS data_venda",
        "if(id < 300, 'ecommerce', 'loja_fisica') AS canal_venda",
        "1 AS quantidade",
        "cast(2 AS decimal(21, 2)) AS receita_total",
    )
    cube_df = cube(
        sales, spark.range(1).selectExpr("'1' AS id_produto", "'CASA' AS categoria")
    )
    plan_lines = physical_plan(cube_df).splitlines()
    customer_shuffles = [
        line for line in plan_lines if "hashpartitioning(id_cliente" in line
    ]
    assert ["REPARTITION_BY_NUM" in line for line in customer_shuffles] == [True, True]
    totals = collect_rows(cube_df, "total_vendas", "total_clientes_unicos")
    assert totals == [(300, 50)] * 8 + [(600, 50)] * 4
