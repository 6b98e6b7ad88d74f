"""Unit cost cleaning and gross margin calculation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.functions.casts import to_key, to_money, to_wall_clock
from vitrine.functions.text import NOT_INFORMED
from vitrine.operators.as_of import as_of_join
from vitrine.operators.coercion import coerce

COST_SOURCE = "custos_produtos"

_COST_CASTS = {
    "id_produto": to_key,
    "custo_unitario": to_money,
    "data_custo": to_wall_clock,
}


def clean_unit_costs(raw_df: DataFrame) -> DataFrame:
    """Return the highest valid unit cost, in cents, per product and effective timestamp."""
    return (
        coerce(raw_df, _COST_CASTS)
        .dropna()
        .where(F.col("custo_unitario") > 0)
        .groupBy("id_produto", "data_custo")
        .agg(F.max("custo_unitario").alias("custo_unitario"))
    )


def monthly_margins(
    silver_sales: DataFrame, costs: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate silver sales into revenue, cost and gross margin per product and month.

    An as-of join matches each sale to the unit cost in effect at the time. Sales that predate any
    known cost count toward ``uncosted_revenue`` and are excluded from cost and margin.
    """
    sales = silver_sales.select(
        "id_produto", "data_venda", "quantidade", "preco_unitario"
    )
    quantity, price, cost = map(
        F.col, ("quantidade", "preco_unitario", "custo_unitario")
    )
    revenue = money.line_revenue(quantity, price)
    line_cost = money.line_revenue(quantity, cost)
    measures = {
        "receita_total": money.total_revenue(revenue),
        "uncosted_revenue": money.total_revenue(F.when(cost.isNull(), revenue)),
        "total_cost": money.total_revenue(line_cost),
        "gross_margin": money.total_revenue(revenue - line_cost),
        "sales_below_cost": F.count_if(price < cost),
    }
    return (
        as_of_join(sales, costs, "id_produto", "data_venda", "data_custo")
        .groupBy("id_produto", dates.month_start("data_venda").alias("sale_month"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(catalogue.select("id_produto", "categoria"), "id_produto", "left")
        .fillna({"categoria": NOT_INFORMED})
        .select("id_produto", "sale_month", "categoria", *measures)
    )
