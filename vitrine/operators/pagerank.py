"""Weighted PageRank over items, where edge weight is the number of baskets two items share."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.baskets import Baskets
from vitrine.operators.joins import sized_lookup_join
from vitrine.scratch import cached, checkpoint

# Each task emits one partial sum per destination node, so fewer, larger tasks shuffle less data.
_MIN_EDGES_PER_TASK = 50_000
_MOST_EDGES_PER_TASK = 10_000_000


def basket_pagerank(
    baskets: Baskets, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each non-isolated ``item`` with its ``neighbours`` count and PageRank ``score``.

    Scores start uniform and sum to 1 after every iteration. Edges are partitioned by origin and
    cached, so an iteration shuffles only scores and their sums. Scores are never collected or
    broadcast.
    """
    pairs_df = checkpoint(baskets.small_pairs().drop("points"))
    # Iterate on numeric node ids, which join and aggregate much faster than strings.
    node_id = F.monotonically_increasing_id()
    items_df = checkpoint(
        baskets.neighbour_counts(pairs_df).withColumn("node", node_id)
    )
    item_count = max(items_df.count(), 1)

    hops = _build_hop_edges(
        baskets, pairs_df, items_df.select("item", "node"), item_count
    )
    num_partitions = max(map(_choose_num_partitions, hops))
    with ExitStack() as stack:
        hops = [
            stack.enter_context(cached(edges.repartition(num_partitions, "origin")))
            for edges in hops
        ]
        for edges in hops:
            # Materialise the cache, as Spark only uses its partitioning once it is populated.
            edges.count()
        scores_df = _propagate_scores(
            items_df.selectExpr("node", "0D AS amount", "1 AS weight"),
            hops,
            num_partitions,
        )
        scores_df = scores_df.select(
            "node", "weight", F.lit(1 / item_count).alias("score")
        )
        new_score = (F.col("amount") * damping + (1 - damping) / item_count).alias(
            "score"
        )
        for _ in range(steps):
            contribs_df = scores_df.selectExpr(
                "node", "score / weight AS amount", "1 AS weight"
            )
            scores_df = checkpoint(
                _propagate_scores(contribs_df, hops, num_partitions).select(
                    "node", "weight", new_score
                )
            )
    return items_df.join(scores_df, "node").select("item", "neighbours", "score")


def _build_hop_edges(
    baskets: Baskets, pairs_df: DataFrame, node_ids_df: DataFrame, count: int
) -> list[DataFrame]:
    """Build the edges (``origin``, ``node``, ``factor``) of each hop from items to neighbours.

    Without large baskets there is one hop. Each large basket becomes a virtual node with a negative
    id: the first hop sums its members' contributions, and the second sends the total to each member.
    That total includes the member's own contribution, so the first hop subtracts it in advance.
    """

    def with_node_id(df: DataFrame, item_col: str, node_col: str) -> DataFrame:
        return sized_lookup_join(
            df, node_ids_df.toDF(item_col, node_col), count, item_col, "inner"
        )

    direct_df = with_node_id(
        with_node_id(pairs_df, "a", "one"), "b", "other"
    ).selectExpr(
        "stack(2, one, other, other, one) AS (origin, node)", "shared AS factor"
    )
    if baskets.members is None:
        return [direct_df]
    members_df = with_node_id(baskets.members, "item", "member")
    memberships_df = members_df.selectExpr(
        "member", "explode(transform(large, n -> -1 - n)) AS basket"
    )
    to_basket_df = memberships_df.selectExpr(
        "member AS origin", "basket AS node", "1 AS factor"
    )
    correction_df = members_df.selectExpr(
        "member AS origin", "member AS node", "-size(large) AS factor"
    )
    self_loops_df = node_ids_df.selectExpr("node AS origin", "node", "1 AS factor")
    to_member_df = memberships_df.selectExpr(
        "basket AS origin", "member AS node", "1 AS factor"
    )
    return [
        direct_df.union(to_basket_df).union(correction_df),
        self_loops_df.union(to_member_df),
    ]


def _choose_num_partitions(edges: DataFrame) -> int:
    """Choose one partition per core, unless that gives each too few or too many edges."""
    edge_count = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, edge_count // _MIN_EDGES_PER_TASK),
        edge_count // _MOST_EDGES_PER_TASK + 1,
    )


def _propagate_scores(
    contribs_df: DataFrame, hops: Sequence[DataFrame], num_partitions: int
) -> DataFrame:
    """Sum the ``amount`` and ``weight`` that each ``node`` receives from its neighbours."""
    for edges in hops:
        outgoing_df = contribs_df.withColumnRenamed("node", "origin").repartition(
            num_partitions, "origin"
        )
        contribs_df = (
            edges.join(outgoing_df.hint("shuffle_hash"), "origin")
            .groupBy("node")
            .agg(
                F.expr("sum(factor * amount) AS amount"),
                F.expr("sum(factor * weight) AS weight"),
            )
        )
    return contribs_df
