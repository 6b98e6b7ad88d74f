"""Test the DataFrame operators against brute force on every size-dependent code path."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_companions, components_of, is_one_edit_apart
from tests.support import assert_same_rows, collect_rows
from vitrine.analytics.checkouts import find_product_families
from vitrine.operators import joins
from vitrine.operators.as_of import as_of_join
from vitrine.operators.baskets import Baskets
from vitrine.operators.components import connected_components
from vitrine.operators.frames import literal_table
from vitrine.operators.median import with_median
from vitrine.operators.near_text import one_edit_links
from vitrine.operators.ordered_groups import OrderedGroups
from vitrine.operators.pagerank import basket_pagerank
from vitrine.operators.ranking import exact_quantiles, with_rank, with_running_totals


@pytest.fixture
def draw():
    return random.Random(5)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run a test with broadcast joins enabled, then disabled to simulate large inputs."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_rank_and_running_totals_span_partitions(spark, many_partitions, draw):
    rows = [(str(n), draw.choice([7, 7, draw.randrange(99)])) for n in range(500)]
    df = literal_table(spark, rows, "id string, amount int").repartition(5)
    order = [F.desc("amount"), "id"]
    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in rows))

    expected_ranks = [(*row, n + 1) for n, row in enumerate(rows)]
    assert_same_rows(collect_rows(with_rank(df, order, "rank")), expected_ranks)
    expected_totals = [(*row, totals[n]) for n, row in enumerate(rows)]
    assert_same_rows(
        collect_rows(with_running_totals(df, order, total=F.col("amount"))),
        expected_totals,
    )


def test_exact_quantiles_of_several_measures(spark, many_partitions, draw):
    amounts = sorted(draw.choice([7, draw.randrange(99)]) for _ in range(101))
    df = literal_table(spark, zip(amounts), "amount int")
    quantiles = exact_quantiles(
        df, {"up": F.col("amount"), "down": -F.col("amount")}, parts=4
    )
    assert quantiles == {
        "up": amounts[25:76:25],
        "down": [-n for n in amounts[75:24:-25]],
    }


def test_ordered_groups_propagate_values_across_partitions(
    spark, many_partitions, draw
):
    rows = [
        (draw.choice("aaaaaabcd"), time, time if time % 150 == 7 else None)
        for time in range(400)
    ]
    df = literal_table(spark, rows, "key string, time int, value int")
    groups = OrderedGroups.of(df, "key", "time")
    assert "a" in groups.split_keys

    expected = []
    for key, time, value in rows:
        values = [v for k, _, v in rows if k == key and v is not None]
        previous_value = max((v for v in values if v < time), default=None)
        next_value = min((v for v in values if v > time), default=None)
        row_number = sum(k == key and t <= time for k, t, _ in rows)
        expected.append((key, time, value, previous_value, next_value, row_number))
    value = F.col("value")
    result = (
        groups.with_previous("before", value)
        .with_next("after", value)
        .with_number("number")
    )
    assert_same_rows(collect_rows(result.rows()), expected)


@pytest.mark.parametrize("short_history", [0, 10, 1000])
def test_as_of_join_on_short_and_long_histories(
    spark, many_partitions, draw, short_history
):
    prices = {
        (draw.choice("aaaaaabc"), draw.randrange(5, 90)): draw.choice([None, 1, 2, 3])
        for _ in range(50)
    }
    facts = [
        (n, draw.choice("aaabcd"), draw.choice([50, draw.randrange(99)]))
        for n in range(300)
    ]
    expected = []
    for fact_id, key, time in facts:
        valid_from = max((t for k, t in prices if k == key and t <= time), default=None)
        expected.append((fact_id, key, time, valid_from, prices.get((key, valid_from))))

    versions = [(*key, price) for key, price in prices.items()]
    result = as_of_join(
        literal_table(spark, facts, "n int, key string, time int"),
        literal_table(spark, versions, "key string, since int, price int"),
        key="key",
        fact_time="time",
        version_time="since",
        short_history=short_history,
    )
    assert_same_rows(collect_rows(result), expected)


def test_median_of_odd_and_even_counts(spark, draw):
    values = {size: [draw.randrange(6) for _ in range(size)] for size in range(1, 12)}
    rows = [
        (key, *value_count)
        for key in values
        for value_count in Counter(values[key]).items()
    ]
    histogram_df = literal_table(spark, rows, "key int, value decimal(10,2), n bigint")
    result = (
        with_median(histogram_df, "key", "value", "n")
        .select("key", "median")
        .distinct()
    )
    assert collect_rows(result) == [
        (key, statistics.median(values[key])) for key in values
    ]


def test_key_set_splits_rows_without_losing_null_keys(spark, either_join):
    df = literal_table(
        spark, [("x", 1), ("y", 1), ("z", 2), ("n", None)], "name string, id int"
    )
    keys = joins.KeySet.of(literal_table(spark, [(1,), (1,), (3,)], "key int"))
    assert collect_rows(keys.inside(df, "id")) == [("x", 1), ("y", 1)]
    assert collect_rows(keys.outside(df, "id")) == [("n", None), ("z", 2)]


def test_connected_components_of_chain_star_and_isolated_nodes(spark, either_join):
    edges = (
        [(n, n + 1) for n in range(60)] + [(99, n) for n in range(70, 99)] + [(1, 0)]
    )
    result = connected_components(
        spark.range(101).selectExpr("id AS node", "2 AS size"),
        literal_table(spark, edges, "a bigint, b bigint"),
    )
    components = components_of(range(101), edges)
    assert collect_rows(result) == [
        (n, 2, min(group), 2 * len(group)) for n, group in components.items()
    ]


def test_one_edit_links_match_brute_force_components(spark, either_join, draw):
    texts = set()
    for length in [1, 2, 3, 4, 8, 9, 10, 15, 16, 17, 25, 900]:
        text = "".join(draw.choices("ab é🎁", k=length))
        for _ in range(12):
            pos = draw.choice([0, length - 1, length, draw.randrange(length)])
            edited = (
                text[:pos]
                + draw.choice(["", "a", "x", "xy"])
                + text[pos + draw.randrange(3) :]
            )
            texts.add((draw.choice("SSSR"), edited or "z"))
    nodes = dict(enumerate(sorted(texts)))
    expected = {
        (a, b)
        for a, b in permutations(nodes, 2)
        if nodes[a][0] == nodes[b][0] and is_one_edit_apart(nodes[a][1], nodes[b][1])
    }

    rows = [(node, *text) for node, text in nodes.items()]
    df = literal_table(spark, rows, "node int, scope string, text string")
    edges = collect_rows(one_edit_links(df))
    assert len(expected) > 100
    assert set(edges) <= expected
    assert components_of(nodes, edges) == components_of(nodes, expected)


@pytest.fixture
def contents(draw):
    sizes = [1] * 5 + [2, 3, 4] * 15 + [20, 25, 30]
    return [draw.sample(range(60), size) for size in sizes] + [[7] * 12, [99] * 12]


def make_baskets(spark, contents, small_threshold):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets.of(
        literal_table(spark, rows, "n int, item int"), ["n"], "item", small_threshold
    )


@pytest.mark.parametrize(("always_small", "large_count"), [(64, 0), (4, 5)])
def test_pairs_do_not_depend_on_basket_size_threshold(
    spark, contents, always_small, large_count
):
    baskets = make_baskets(spark, contents, always_small)
    item_counts = Counter(item for items in contents for item in set(items))
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(set(items)), 2)
    )

    assert (baskets.count, baskets.large_count) == (len(contents), large_count)
    assert collect_rows(baskets.item_counts()) == sorted(item_counts.items())
    expected_pairs = [
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    ]
    assert_same_rows(collect_rows(baskets.repeated_pairs()), expected_pairs)


@pytest.mark.parametrize("always_small", [64, 4])
def test_companion_scores_include_large_baskets(spark, contents, always_small):
    expected = find_companions(contents, one_in=3)
    assert set(expected) - set(
        find_companions([c for c in contents if len(c) <= 4], one_in=3)
    )
    assert_same_rows(
        collect_rows(make_baskets(spark, contents, always_small).companions(3)),
        expected,
    )


def test_repeated_bulk_orders_yield_one_family_and_no_companions_without_pair_expansion(
    spark,
):
    bulk_df = spark.range(100_000).selectExpr("id DIV 50000 AS n", "id % 50000 AS item")
    baskets = Baskets.of(
        bulk_df.union(spark.range(2).selectExpr("2", "id")), ["n"], "item"
    )
    assert collect_rows(baskets.companions(50)) == [(0, 1), (1, 0)]
    assert collect_rows(
        find_product_families(baskets).drop("id_produto").distinct()
    ) == [(0, 50_000)]


@pytest.mark.parametrize("min_percent", [30, 45])
def test_families_match_connected_components_of_frequent_pairs(
    spark, contents, min_percent
):
    item_counts = Counter(item for items in contents for item in set(items))
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(set(items)), 2)
    )
    min_support = {
        item: max(2, count * min_percent / 100) for item, count in item_counts.items()
    }
    edges = [
        (a, b)
        for (a, b), count in pair_counts.items()
        if count >= max(min_support[a], min_support[b])
    ]
    components = components_of(item_counts, edges)
    expected = [(item, min(group), len(group)) for item, group in components.items()]

    assert len({family for _, family, _ in expected}) in range(2, len(item_counts))
    assert_same_rows(
        collect_rows(
            find_product_families(make_baskets(spark, contents, 4), min_percent)
        ),
        expected,
    )


def generate_bulk_orders(draw, num_products, num_orders, fraction):
    """Generate two very large baskets, overlapping bulk orders and some small baskets."""
    sizes = (
        [num_products * 3 // 5] * 2
        + [int(num_products * fraction)] * num_orders
        + [3] * 40
    )
    return [draw.sample(range(num_products), size) for size in sizes]


@pytest.mark.parametrize(("orders", "min_percent"), [(12, 5), (12, 70), (20, 60)])
def test_large_basket_families_and_neighbour_counts_match_brute_force(
    spark, draw, orders, min_percent
):
    contents = generate_bulk_orders(draw, 200, orders, 0.12)
    item_baskets = {
        n: {i for i, items in enumerate(contents) if n in items}
        for n in sum(contents, [])
    }
    min_support = {
        item: max(2, len(ids) * min_percent / 100) for item, ids in item_baskets.items()
    }
    pairs = combinations(item_baskets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(item_baskets[a] & item_baskets[b]) >= max(min_support[a], min_support[b])
    ]
    expected = [
        (item, min(group), len(group))
        for item, group in components_of(item_baskets, edges).items()
    ]
    neighbours = [
        (a, sum(bool(item_baskets[a] & item_baskets[b]) for b in item_baskets) - 1)
        for a in item_baskets
    ]

    baskets = make_baskets(spark, contents, 4)
    assert baskets.large_count == orders + 2
    assert_same_rows(
        collect_rows(find_product_families(baskets, min_percent)), expected
    )
    assert_same_rows(
        collect_rows(baskets.neighbour_counts(baskets.small_pairs())), neighbours
    )


def test_large_basket_edge_count_scales_linearly_with_products(spark, draw):
    def count_edges(num_products):
        baskets = make_baskets(
            spark, generate_bulk_orders(draw, num_products, 12, 0.5), 64
        )
        min_support_df = baskets.item_counts().selectExpr("item", "2L AS needed")
        return baskets.connecting_pairs(min_support_df).count()

    assert count_edges(2000) < 2.5 * count_edges(1000) < 100_000


def test_basket_with_a_billion_pairs_is_not_expanded(spark):
    large_basket_df = spark.range(50_000).selectExpr("0 AS n", "id AS item")
    line_items_df = large_basket_df.union(spark.range(2).selectExpr("1", "id"))
    baskets = Baskets.of(line_items_df, ["n"], "item")
    assert collect_rows(baskets.repeated_pairs()) == [(0, 1, 2)]
    neighbours = baskets.neighbour_counts(baskets.small_pairs())
    assert collect_rows(neighbours.groupBy("neighbours").count()) == [(49_999, 50_000)]


def test_largest_basket_is_not_expanded_even_with_singleton_item_classes(spark):
    # Each row and column of an 80x80 grid is a basket; one more has every cell plus an extra item.
    cells_df = spark.range(3 * 6400).selectExpr("id % 6400 AS item")
    line_items_df = cells_df.selectExpr(
        "explode(array(item DIV 80, 80 + item % 80, -1)) AS n", "item"
    )
    baskets = Baskets.of(
        line_items_df.union(spark.range(1).selectExpr("-1", "6400")), ["n"], "item"
    )
    assert baskets.large_count == 161
    neighbours = baskets.neighbour_counts(baskets.small_pairs())
    assert collect_rows(neighbours.groupBy("neighbours").count()) == [(6400, 6401)]
    assert baskets.repeated_pairs().count() == 160 * (80 * 79 // 2)


@pytest.mark.parametrize("always_small", [64, 4])
def test_pagerank_matches_naive_power_iteration(
    spark, either_join, contents, always_small
):
    weights = defaultdict(Counter)
    for items in contents:
        for a, b in permutations(set(items), 2):
            weights[a][b] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(5):
        contributions = {item: scores[item] / weights[item].total() for item in weights}
        inflows = {
            a: sum(contributions[b] * n for b, n in weights[a].items()) for a in weights
        }
        scores = {item: 0.15 / len(weights) + 0.85 * inflows[item] for item in weights}

    result = basket_pagerank(make_baskets(spark, contents, always_small), steps=5)
    assert_same_rows(
        collect_rows(result),
        [(item, len(weights[item]), scores[item]) for item in scores],
    )
