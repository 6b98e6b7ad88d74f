"""Test the shuffle and broadcast behaviour of a PageRank iteration."""

import re

from tests.support import assert_same_rows, collect_rows
from vitrine.operators import pagerank
from vitrine.operators.baskets import Baskets


def test_iteration_does_not_broadcast_scores_or_shuffle_edges(
    spark, stored_plans, monkeypatch
):
    monkeypatch.setattr(pagerank, "_MOST_EDGES_PER_TASK", 8, raising=False)
    ring_df = spark.range(10).selectExpr(
        "id", "explode(array(id, (id + 1) % 10)) AS item"
    )
    plans = stored_plans(pagerank, "checkpoint")
    ranks_df = pagerank.basket_pagerank(Baskets.of(ring_df, ["id"], "item"), steps=2)
    assert_same_rows(collect_rows(ranks_df), [(item, 2, 0.1) for item in range(10)])
    plan_above_edge_scan = plans[-1].partition("InMemoryTableScan")[0]
    assert re.findall(r"\w*(?:Exchange|Join)", plan_above_edge_scan) == [
        "Exchange",
        "ShuffledHashJoin",
    ]
