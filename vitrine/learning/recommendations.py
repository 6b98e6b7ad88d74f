"""Top-k recommendations of products that a customer has not purchased yet.

A product's score for a customer is its buyer count, boosted by the share of the customer's
purchases that it is a companion of (frequently bought together with). Only two kinds of candidate
can therefore reach the top k: companions and the most popular unpurchased products. Scoring just
those gives exactly the same result as scoring every customer-product pair.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.analytics.checkouts import build_baskets
from vitrine.functions.money import zero_if_null
from vitrine.operators.baskets import MIN_SMALL_BASKET_LIMIT
from vitrine.operators.frames import union_all
from vitrine.operators.joins import measured_lookup_join, sized_lookup_join
from vitrine.operators.ranking import with_rank
from vitrine.scratch import checkpoint

COMPANION_ONE_IN = 50

# A companion of all of a customer's purchases is boosted by up to this multiple of its buyer count.
BOOST = 30

# Pseudo-count of unrelated purchases, so that a single real one cannot dominate the ranking.
SHRINKAGE = 2


def recommend(
    line_items: DataFrame, k: int = 5, companion_one_in: int = COMPANION_ONE_IN
) -> DataFrame:
    """Return up to ``k`` top-scoring unpurchased products for each buyer in the silver sales.

    Args:
        companion_one_in: Co-occurrence threshold. On average, a companion makes up at least one in
            this many of the other line items in a product's checkouts. Any positive value is valid;
            a higher one lets weaker associations boost a score. Other products are still ranked by
            buyer count.
    """
    purchases = checkpoint(line_items.select("id_cliente", "id_produto").distinct())
    popularity = _Chart.of(purchases)
    customers = _build_customer_profiles(purchases, popularity, k)
    baskets = build_baskets(
        line_items, always_small=max(MIN_SMALL_BASKET_LIMIT, companion_one_in + 1)
    )
    companions = baskets.companions(companion_one_in).toDF("bought", "id_produto")
    candidates = _generate_candidates(purchases, customers, companions, popularity, k)

    smoothed_size = F.col("size") + SHRINKAGE
    score = F.col("buyers") * (smoothed_size + F.col("votes") * BOOST)
    rank_window = Window.partitionBy("id_cliente").orderBy(score.desc(), "place")
    return (
        popularity.added_to(candidates, by="place", how="inner")
        .where(score >= F.col("bar") * smoothed_size)
        .withColumn("list_position", F.row_number().over(rank_window))
        .where(F.col("list_position") <= k)
        .select(F.col("id_cliente").alias("cliente_id"), "list_position", "id_produto")
    )


@dataclass(frozen=True)
class _Chart:
    """Popularity ranking of products sold, with buyer count (``buyers``) and rank (``place``)."""

    products: DataFrame
    size: int

    @classmethod
    def of(cls, purchases: DataFrame) -> "_Chart":
        buyer_counts = purchases.groupBy("id_produto").agg(F.count("*").alias("buyers"))
        products = with_rank(buyer_counts, [F.desc("buyers"), "id_produto"], "place")
        return cls(products, products.count())

    def added_to(self, df: DataFrame, by: str, how: str = "left") -> DataFrame:
        return sized_lookup_join(df, self.products, self.size, by, how)


def _build_customer_profiles(
    purchases: DataFrame, popularity: _Chart, k: int
) -> DataFrame:
    """Compute each customer's distinct product count (``size``) and score threshold (``bar``).

    A customer with n products has at least k unpurchased ones among the n + k most popular, so a
    product whose boosted buyer count is below the count at rank n + k cannot reach the top k.
    """
    product_counts = purchases.groupBy("id_cliente").agg(F.count("*").alias("size"))
    thresholds = popularity.added_to(
        product_counts.withColumn("place", F.col("size") + k), by="place"
    )
    return checkpoint(
        thresholds.select("id_cliente", "size", zero_if_null("buyers").alias("bar"))
    )


def _generate_candidates(
    purchases: DataFrame,
    customers: DataFrame,
    companions: DataFrame,
    popularity: _Chart,
    k: int,
) -> DataFrame:
    """Return each customer's unpurchased products that could meet the score threshold.

    Each candidate is identified by its popularity rank (``place``) and has a ``votes`` count.
    """
    can_qualify = F.col("buyers") * (1 + BOOST) >= F.col("bar")
    purchases = sized_lookup_join(purchases, customers, customers.count(), "id_cliente")
    ranked_purchases = popularity.added_to(purchases, by="id_produto").where(
        can_qualify
    )
    seed_items = purchases.withColumnRenamed("id_produto", "bought")
    companions = popularity.added_to(companions, by="id_produto")
    dfs_by_role = {
        "vote": measured_lookup_join(
            seed_items, companions, "bought", "inner", can_qualify
        ),
        "taken": ranked_purchases,
        "open": _find_unpurchased_ranks(ranked_purchases, customers, k),
    }
    role = F.col("role")
    return (
        union_all(
            df.withColumn("role", F.lit(name)) for name, df in dfs_by_role.items()
        )
        .groupBy(*customers.columns, "place")
        .agg(
            F.count_if(role == "vote").alias("votes"),
            F.bool_or(role == "taken").alias("taken"),
        )
        .where(~F.col("taken"))
    )


def _find_unpurchased_ranks(
    ranked_purchases: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return a superset of the ranks of each customer's ``k`` most popular unpurchased products.

    Each such rank is either in the top ``k`` or among the ``k`` after a highly ranked purchase.
    """
    rank = F.col("place")
    top_purchases = ranked_purchases.where(rank < F.col("size") + k).select(
        *customers.columns, rank
    )
    range_starts = top_purchases.union(customers.withColumn("place", F.lit(0)))
    return range_starts.withColumn("place", F.explode(F.sequence(rank + 1, rank + k)))
