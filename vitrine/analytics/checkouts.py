"""Market basket analysis. A basket (checkout) is one customer's sales at the same timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import ratio
from vitrine.operators.baskets import MIN_SMALL_BASKET_LIMIT, Baskets
from vitrine.operators.components import connected_components
from vitrine.operators.joins import lookup_join
from vitrine.operators.pagerank import basket_pagerank
from vitrine.scratch import checkpoint

# Silver sales columns required to build baskets.
LINE_COLUMNS = ("id_cliente", "data_venda", "id_produto")


def build_baskets(
    line_items_df: DataFrame, always_small: int = MIN_SMALL_BASKET_LIMIT
) -> Baskets:
    """Group silver sales into baskets of distinct products. The input is read multiple times."""
    return Baskets.of(
        line_items_df, ["id_cliente", "data_venda"], "id_produto", always_small
    )


def compute_product_pairs(baskets: Baskets) -> DataFrame:
    """Return product pairs that occur in at least two baskets, with confidence and lift.

    Confidence is the fraction of the first product's baskets that also contain the second. Lift is
    the ratio of their observed co-occurrence to that expected if they were independent.
    """
    confidence = ratio("shared", "baskets_a")
    return _with_item_counts(baskets.repeated_pairs(), baskets.item_counts()).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("shared").alias("baskets_both"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        ratio(confidence * baskets.count, "baskets_b").alias("lift"),
    )


def find_product_families(baskets: Baskets, min_percent: int = 5) -> DataFrame:
    """Assign each sold product to a family: its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least two baskets and in at least
    ``min_percent`` percent of each product's baskets. This stops best sellers from merging all
    products into one component.
    """
    counts_df = checkpoint(baskets.item_counts())
    min_support = F.greatest(
        F.expr(f"(baskets * {min_percent:d} + 99) DIV 100"), F.lit(2)
    )
    nodes_df = counts_df.select(F.col("item").alias("node"), F.lit(1).alias("size"))
    edges_df = baskets.connecting_pairs(
        counts_df.select("item", min_support.alias("needed"))
    )
    return connected_components(nodes_df, edges_df).select(
        F.col("node").alias("id_produto"),
        F.col("component").alias("family_id"),
        F.col("component_size").alias("family_size"),
    )


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Return the degree and PageRank of each product that shares a basket with another."""
    return basket_pagerank(baskets).withColumnRenamed("item", "id_produto")


def _with_item_counts(pairs_df: DataFrame, item_counts_df: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df, item_counts_df.toDF(side, f"baskets_{side}"), side
        )
    return pairs_df
