"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step, every node points to the lowest-hashing node among itself and its neighbours, then
merges into the leader reached after a few pointer jumps. The contracted graph is the input to the
next step. It shrinks by a constant factor per step, so even a long chain converges in a
logarithmic number of steps. No step collects a whole component into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join, sized_lookup_join
from vitrine.scratch import checkpoint, checkpoint_to_parquet

_POINTER_JUMPS = 3

# Each step runs several lookup joins, and each broadcast stays in memory until it is garbage
# collected, so only tables of a few megabytes are broadcast here.
_MAX_BROADCAST_NODES = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component``, identified by its smallest node, and ``component_size``.

    Args:
        nodes: One row per ``node``, with the ``size`` it contributes to its component.
        edges: Undirected edges between nodes ``a`` and ``b``, without self-loops.
    """
    contractions = _contract_graph(edges)
    if not contractions:
        return nodes.selectExpr(
            "*", "node AS component", "bigint(size) AS component_size"
        )
    roots, max_nodes = contractions.pop()
    for leaders, previous_max_nodes in reversed(contractions):
        joined = _lookup(leaders, roots.toDF("leader", "root"), max_nodes, "leader")
        roots = joined.selectExpr("node", "coalesce(root, leader) AS leader")
        max_nodes = previous_max_nodes
    nodes_with_roots = checkpoint(_lookup(nodes, roots, max_nodes, "node"))
    components = (
        nodes_with_roots.dropna(subset="leader")
        .groupBy("leader")
        .agg(F.min("node").alias("smallest"), F.sum("size").alias("total"))
    )
    return _lookup(nodes_with_roots, components, max_nodes, "leader").selectExpr(
        *nodes.columns,
        "coalesce(smallest, node) AS component",
        "coalesce(total, size) AS component_size",
    )


def _contract_graph(edges: DataFrame) -> list[tuple[DataFrame, int]]:
    """Return each contraction step's ``node``-to-``leader`` mapping and a bound on its size."""
    contractions = []
    edges = checkpoint_to_parquet(edges.select("a", "b"))
    while max_nodes := 2 * edges.count():
        leaders = _assign_leaders(edges, max_nodes, step=len(contractions))
        contractions.append((leaders, max_nodes))
        for endpoint in ("a", "b"):
            edges = _lookup(
                edges,
                leaders.toDF(endpoint, f"leader_{endpoint}"),
                max_nodes,
                endpoint,
                "inner",
            )
        edges = checkpoint_to_parquet(
            edges.where("leader_a <> leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
    return contractions


def _assign_leaders(edges: DataFrame, max_nodes: int, step: int) -> DataFrame:
    min_priority = F.least(
        F.min(_node_priority("neighbour", step)), _node_priority("node", step)
    )
    leaders = pointers = checkpoint(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(min_priority["holder"].alias("leader"))
    )
    for _ in range(_POINTER_JUMPS - 1):
        joined = _lookup(
            leaders, pointers.toDF("leader", "further"), max_nodes, "leader"
        )
        leaders = joined.selectExpr("node", "further AS leader")
    return checkpoint(leaders)


def _lookup(
    rows: DataFrame, lookup_df: DataFrame, max_nodes: int, key: str, how: str = "left"
) -> DataFrame:
    if max_nodes > _MAX_BROADCAST_NODES:
        return lookup_join(rows, lookup_df, key, how)
    return sized_lookup_join(rows, lookup_df, max_nodes, key, how)


def _node_priority(node_column: str, step: int) -> Column:
    """Return a deterministic pseudorandom sort key for a node, seeded by ``step``.

    The first step orders by node id, so a star centred on its smallest node contracts in one step.
    """
    node_hash = F.xxhash64(F.lit(step), node_column) if step else F.lit(0)
    return F.struct(node_hash.alias("draw"), F.col(node_column).alias("holder"))
