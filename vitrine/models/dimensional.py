"""Star schema: four dimension tables and two fact tables, holding current state only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates
from vitrine.functions.keys import competitor_key, composite_key
from vitrine.parameters import DEFAULTS, Parameters

# Silver sales columns selected for the fact table, in output order.
SALES_FACT_INPUTS = (
    *("id_venda", "id_cliente", "id_produto", "data_da_venda", "canal_venda"),
    *("quantidade", "preco_unitario", "receita_total", "hora_venda"),
)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per registered customer, with or without sales."""
    return customers.select(
        "id_cliente", "nome_cliente", "estado", "pais", "data_cadastro"
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, including placeholders."""
    base_columns = ("id_produto", "nome_produto", "categoria", "marca")
    return products.select(
        *base_columns, "preco_atual", "faixa_preco", "status_cadastro", "data_criacao"
    )


def date_dimension(
    sales: DataFrame, prices: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Build the date dimension: one row per date with a sale or price observation.

    Gaps are not filled. ``numero_semana`` is the ISO week while ``ano`` is the calendar year, so
    the last days of December can fall in week 1.
    """
    price_dates = prices.select(F.col("data_coleta").cast("date"))
    all_dates = sales.select("data_da_venda").union(price_dates).toDF("data")
    return all_dates.distinct().withColumns(
        {
            "ano": F.year("data"),
            "mes": F.month("data"),
            "dia": F.dayofmonth("data"),
            "dia_semana": dates.weekday_number("data"),
            "dia_semana_nome": dates.weekday_name("data"),
            "trimestre": F.quarter("data"),
            "nome_mes": dates.month_name("data", parameters.month_names),
            "numero_semana": F.weekofyear("data"),
            "is_fim_de_semana": dates.is_weekend("data"),
            "is_primeiro_dia_mes": F.dayofmonth("data") == 1,
        }
    )


def competitor_dimension(prices: DataFrame) -> DataFrame:
    """Build the competitor dimension: one row per competitor with a valid price observation."""
    names = prices.select("nome_concorrente").distinct()
    return names.groupBy(
        competitor_key("nome_concorrente").alias("concorrente_key")
    ).agg(F.min("nome_concorrente").alias("nome_concorrente"))


def sales_fact(sales: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per sale.

    ``data_venda`` is a date here, and the hour is stored in a separate column.
    """
    return sales.select(*SALES_FACT_INPUTS).withColumnRenamed(
        "data_da_venda", "data_venda"
    )


def price_fact(prices: DataFrame) -> DataFrame:
    """Build the price fact table: one row per product, competitor and day.

    The surrogate key hashes the three dimension keys, so it differs from the silver key of the
    same name.
    """
    grain = ("id_produto", "concorrente_key", "data_da_coleta")
    return prices.withColumn(
        "concorrente_key", competitor_key("nome_concorrente")
    ).select(
        composite_key(*map(F.col, grain)).alias("preco_competidor_key"),
        *grain,
        "preco_concorrente"
    )
