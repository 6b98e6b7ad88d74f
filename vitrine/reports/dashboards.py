"""Metrics for the sales, customer and pricing dashboards.

Average order value is always recomputed from revenue and sales counts, since an average of averages
would weight low-volume and high-volume hours equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.labels import PricePosition, Segment
from vitrine.functions.money import zero_if_null, ratio, total_revenue
from vitrine.models.marts import revenue_order
from vitrine.operators.frames import union_all


def aggregate_sales_by_month(sales_df: DataFrame) -> DataFrame:
    """Return revenue, units, sales count and average order value per month."""
    monthly_df = sales_df.groupBy("ano_venda", "mes_venda").agg(
        _sum_revenue(), _sum("quantidade_total"), _sum("total_vendas")
    )
    return monthly_df.withColumn("ticket_medio", ratio("receita_total", "total_vendas"))


def aggregate_sales_by_weekday_and_hour(sales_df: DataFrame) -> DataFrame:
    """Return revenue and sales count per weekday and hour."""
    return sales_df.groupBy("dia_da_semana", "hora_venda").agg(
        _sum_revenue(), _sum("total_vendas")
    )


def aggregate_customers_by_segment(buyers_df: DataFrame) -> DataFrame:
    """Return customer count, sales count, revenue and average order value per segment."""
    segments_df = buyers_df.groupBy("segmento_cliente").agg(
        F.count("*").alias("total_clientes"), _sum("total_compras"), _sum_revenue()
    )
    return segments_df.withColumn(
        "ticket_medio", ratio("receita_total", "total_compras")
    )


def get_top_customers(buyers_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` customers by revenue, ranking only those rather than all buyers."""
    output_columns = (
        "nome_cliente",
        "estado",
        "receita_total",
        "total_compras",
        "segmento_cliente",
    )
    top_df = buyers_df.orderBy(*revenue_order()).limit(k)
    # Collect the k rows into a sorted array and derive each rank from its array position.
    entry = F.struct(
        (-F.col("receita_total")).alias("order"), "cliente_id", *output_columns
    )
    return (
        top_df.agg(F.sort_array(F.collect_list(entry)).alias("best"))
        .select(F.posexplode("best").alias("place", "entry"))
        .select((F.col("place") + 1).cast("bigint").alias("ranking_receita"), "entry.*")
        .drop("order")
    )


def aggregate_customers_by_state(buyers_df: DataFrame) -> DataFrame:
    """Return buyer count and revenue per state. Buyers with no customer record have a null state."""
    return buyers_df.groupBy("estado").agg(
        F.count("*").alias("total_clientes"), _sum_revenue()
    )


def aggregate_products_by_price_position(pricing_df: DataFrame) -> DataFrame:
    """Return product count and revenue per category and price position."""
    return pricing_df.groupBy("categoria", "classificacao_preco").agg(
        F.count("*").alias("total_produtos"), _sum_revenue()
    )


def get_overpriced_products(pricing_df: DataFrame) -> DataFrame:
    """Return products priced above every observed competitor price, largest gap first."""
    product_columns = ("produto_id", "nome_produto", "categoria")
    price_columns = ("nosso_preco", "preco_maximo_concorrentes")
    gap_column = "diferenca_percentual_vs_media"
    return (
        pricing_df.where(F.col("classificacao_preco") == PricePosition.DEAREST)
        .select(*product_columns, *price_columns, gap_column, "receita_total")
        .orderBy(F.desc(gap_column), "produto_id")
    )


def compute_kpis(
    sales_df: DataFrame, buyers_df: DataFrame, pricing_df: DataFrame
) -> DataFrame:
    """Return eleven all-time KPIs as rows of ``area``, ``metric`` and ``value``."""
    revenue = F.col("receita_total")
    is_vip = F.col("segmento_cliente") == Segment.VIP
    is_overpriced = F.col("classificacao_preco") == PricePosition.DEAREST
    sales_kpis_df = _aggregate_metrics(
        "vendas",
        sales_df,
        receita_total=total_revenue(),
        quantidade_total=zero_if_null(F.sum("quantidade_total")),
        total_vendas=zero_if_null(F.sum("total_vendas")),
        ticket_medio=ratio(total_revenue(), F.sum("total_vendas")),
    )
    customer_kpis_df = _aggregate_metrics(
        "clientes",
        buyers_df,
        total_clientes=F.count("*"),
        clientes_vip=F.count_if(is_vip),
        receita_vip=total_revenue(F.when(is_vip, revenue)),
    )
    pricing_kpis_df = _aggregate_metrics(
        "pricing",
        pricing_df,
        total_produtos=F.count("*"),
        mais_caros_que_todos=F.count_if(is_overpriced),
        receita_mais_caros=total_revenue(F.when(is_overpriced, revenue)),
        sem_dados_concorrente=F.count_if("sem_dados_concorrente"),
    )
    return union_all([sales_kpis_df, customer_kpis_df, pricing_kpis_df])


def _aggregate_metrics(
    area: str, mart_df: DataFrame, **aggregates: Column
) -> DataFrame:
    metrics = (expr.cast("double").alias(name) for name, expr in aggregates.items())
    return mart_df.agg(F.lit(area).alias("area"), *metrics).unpivot(
        "area", None, "metric", "value"
    )


def _sum_revenue() -> Column:
    return total_revenue().alias("receita_total")


def _sum(column: str) -> Column:
    return F.sum(column).alias(column)
