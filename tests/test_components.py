"""Test that large graphs are contracted without collecting their nodes in a single process."""

from tests.support import physical_plan, collect_rows
from vitrine.operators import components


def test_large_graph_nodes_are_not_broadcast(spark, configure, stored_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = stored_plans(components, "checkpoint")
    nodes_df = spark.range(120_000).selectExpr("id AS node", "1 AS size")
    edges_df = spark.range(0, 120_000, 2).selectExpr("id AS a", "id + 1 AS b")
    result = components.connected_components(nodes_df, edges_df)
    assert "Broadcast" not in "".join([*plans, physical_plan(result)])
    counts_df = (
        result.where("component = node - node % 2").groupBy("component_size").count()
    )
    assert collect_rows(counts_df) == [(2, 120_000)]
