"""Data marts for sales, customer success and pricing.

Facts are aggregated to the mart's grain before any join. Partial aggregation handles skewed
customer and product keys, and the joins see one row per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, labels, money
from vitrine.operators.ranking import with_rank
from vitrine.parameters import DEFAULTS, Parameters

# Hours with more sales than this are salted by customer id to bound the size of each collect_set.
_SALES_PER_SET = 100_000


def hourly_sales(sales_fact: DataFrame) -> DataFrame:
    """Aggregate revenue, units, sales, distinct customers and average ticket by date and hour.

    Hours without sales are omitted. A distinct count would shuffle a row of partial aggregates for
    nearly every sale. With ``collect_set``, each task emits an hour's aggregates only once.
    """
    hour_keys = ["data_venda", "hora_venda"]
    salt_counts = sales_fact.groupBy(hour_keys).agg(
        F.ceil(F.count("*") / _SALES_PER_SET).alias("parts")
    )
    salt = F.pmod(F.xxhash64("id_cliente"), "parts")
    # Sale ids are unique in the fact table, so they need no distinct count.
    hourly_totals = (
        sales_fact.join(F.broadcast(salt_counts.where("parts > 1")), hour_keys, "left")
        .groupBy(*hour_keys, salt)
        .agg(
            money.total_revenue().alias("receita_total"),
            F.sum("quantidade").alias("units"),
            F.count("*").alias("sales"),
            F.size(F.collect_set("id_cliente")).alias("customers"),
        )
        .groupBy(hour_keys)
        .agg(
            money.total_revenue().alias("receita_total"),
            F.sum("units").alias("quantidade_total"),
            F.sum("sales").alias("total_vendas"),
            F.sum("customers").alias("total_clientes_unicos"),
        )
    )
    return hourly_totals.select(
        "data_venda",
        F.year("data_venda").alias("ano_venda"),
        F.month("data_venda").alias("mes_venda"),
        F.dayofmonth("data_venda").alias("dia_venda"),
        dates.weekday_name("data_venda").alias("dia_da_semana"),
        *hourly_totals.columns[1:],
        money.ratio("receita_total", "total_vendas").alias("ticket_medio"),
    )


def customer_totals(
    sales_fact: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Aggregate revenue, sale count and first/last date per customer, up to the optional cutoff."""
    if parameters.data_referencia_cs is not None:
        sales_fact = sales_fact.where(
            F.col("data_venda") <= parameters.data_referencia_cs
        )
    return sales_fact.groupBy(F.col("id_cliente").alias("cliente_id")).agg(
        money.total_revenue().alias("receita_total"),
        F.count("*").alias("total_compras"),
        F.min("data_venda").alias("primeira_compra"),
        F.max("data_venda").alias("ultima_compra"),
    )


def segment_customers(
    totals: DataFrame, customers: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Add name, state, average ticket and segment. Unmatched customers get null name and state."""
    customer_attributes = customers.select(
        F.col("id_cliente").alias("cliente_id"), "nome_cliente", "estado"
    )
    return totals.join(customer_attributes, "cliente_id", "left").select(
        *customer_attributes.columns,
        "receita_total",
        "total_compras",
        money.ratio("receita_total", "total_compras").alias("ticket_medio"),
        "primeira_compra",
        "ultima_compra",
        labels.customer_segment(F.col("receita_total"), parameters).alias(
            "segmento_cliente"
        ),
    )


def revenue_order() -> list[Column]:
    """Return sort keys for descending revenue, with customer id as a deterministic tiebreaker."""
    return [F.desc("receita_total"), F.asc("cliente_id")]


def rank_customers(segmented: DataFrame) -> DataFrame:
    """Rank customers from 1 to N by revenue."""
    return with_rank(segmented, revenue_order(), "ranking_receita")


def customer_segmentation(
    sales_fact: DataFrame, customers: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the totals, segment and revenue rank of every customer with a purchase."""
    totals = customer_totals(sales_fact, parameters)
    return rank_customers(segment_customers(totals, customers, parameters))


def product_totals(sales_fact: DataFrame) -> DataFrame:
    """Aggregate revenue and units per product sold."""
    return sales_fact.groupBy("id_produto").agg(
        money.total_revenue().alias("receita_total"),
        F.sum("quantidade").alias("quantidade_total"),
    )


def market_totals(price_fact: DataFrame) -> DataFrame:
    """Aggregate daily prices (sum, count, min, max) and count distinct competitors per product."""
    # A distinct count would shuffle all these aggregates once per competitor.
    return price_fact.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("price_sum"),
        F.count("*").alias("observations"),
        F.min("preco_concorrente").alias("lowest_price"),
        F.max("preco_concorrente").alias("highest_price"),
        F.size(F.collect_set("concorrente_key")).cast("bigint").alias("competitors"),
    )


def compare_products_to_market(
    products: DataFrame, market_stats: DataFrame, sales_totals: DataFrame
) -> DataFrame:
    """Compare each product's price with its ``market_totals`` and join its ``product_totals``."""
    our_price = F.col("preco_atual")
    price_sum = F.col("price_sum")
    price_count = F.col("observations")
    min_price = F.col("lowest_price")
    max_price = F.col("highest_price")
    position = labels.price_position(
        our_price,
        lowest=min_price,
        highest=max_price,
        total=price_sum,
        count=price_count,
    )
    return (
        products.join(market_stats, "id_produto", "left")
        .join(sales_totals, "id_produto", "left")
        .select(
            F.col("id_produto").alias("produto_id"),
            "nome_produto",
            "categoria",
            "marca",
            our_price.alias("nosso_preco"),
            money.ratio(price_sum, price_count).alias("preco_medio_concorrentes"),
            min_price.alias("preco_minimo_concorrentes"),
            max_price.alias("preco_maximo_concorrentes"),
            money.zero_if_null("competitors").alias("total_concorrentes"),
            price_count.isNull().alias("sem_dados_concorrente"),
            money.percent_above(our_price * price_count, price_sum).alias(
                "diferenca_percentual_vs_media"
            ),
            money.percent_above(our_price, min_price).alias(
                "diferenca_percentual_vs_minimo"
            ),
            position.alias("classificacao_preco"),
            money.revenue_or_zero("receita_total").alias("receita_total"),
            money.zero_if_null("quantidade_total").alias("quantidade_total"),
        )
    )


def price_competitiveness(
    products: DataFrame, price_fact: DataFrame, sales_fact: DataFrame
) -> DataFrame:
    """Compare each product's list price with all its daily competitor prices, equally weighted."""
    return compare_products_to_market(
        products, market_totals(price_fact), product_totals(sales_fact)
    )
