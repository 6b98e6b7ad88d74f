"""Test analytics and monitoring queries on small synthetic inputs with hand-computed results."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, physical_plan, collect_rows, write_sources
from vitrine.analytics import queries as analytics
from vitrine.plans import queries as plans
from vitrine.quality import queries as quality


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_sales(*rows: tuple) -> list[tuple]:
    """Build sales with sequential IDs from (time, customer, product, quantity, price) tuples."""
    return [
        (n, str(ts), c, p, None, q, str(price))
        for n, (ts, c, p, q, price) in enumerate(rows)
    ]


def test_revenue_bridge_splits_change_into_volume_price_and_assortment(spark, tmp_path):
    sales = make_sales(
        ("2022-12-31", 1, 1, 9, 999),
        ("2023-01-01", 1, 1, 10, 5),
        ("2024-12-31", 1, 1, 12, 6),
        ("2023-06-01", 1, 2, 1, 30),
        ("2024-06-01", 1, 3, 2, 4),
    )
    result = analytics.revenue_bridge(spark, write_sources(tmp_path, vendas=sales))
    assert_same_rows(
        collect_rows(result), [("NAO_INFORMADO", 80, 10.0, 12.0, 8, -30, 80)]
    )


def test_second_purchase_curve_right_censors_recent_customers(spark, tmp_path):
    visits = {1: [0, 0, 3], 2: [0, 15, 20], 3: [0], 4: [18]}
    sales = make_sales(
        *((day(n), buyer, 1, 1, 5) for buyer, days in visits.items() for n in days)
    )
    result = analytics.second_purchase_curve(
        spark, write_sources(tmp_path, vendas=sales)
    )
    assert_same_rows(collect_rows(result), [(0, 4, 1, 0.25), (2, 2, 1, 0.625)])


def test_price_leadership_requires_competitor_to_follow_within_window(spark, tmp_path):
    prices = {"Alfa": {0: 10, 1: 9, 30: 11, 32: 12}, "Beta": {0: 10, 8: 9, 40: 11}}
    rows = [
        (1, name, str(x), str(day(n)))
        for name in prices
        for n, x in prices[name].items()
    ]
    folder = write_sources(tmp_path, preco_competidores=rows)
    assert collect_rows(analytics.competitor_price_leadership(spark, folder)) == [
        ("Alfa", "cut", 1, 1, 0, 0),
        ("Alfa", "rise", 2, 0, 0, 2),
        ("Beta", "cut", 1, 0, 1, 0),
        ("Beta", "rise", 1, 0, 0, 1),
    ]


def test_only_sustained_price_changes_are_compared_over_equal_windows(spark, tmp_path):
    list_prices = [(1, 0, 10), (1, 50, 8), (2, 0, 10), (2, 50, 8), (2, 60, 9)]
    products = [
        (p, "x", "x", "x", str(price), str(day(n))) for p, n, price in list_prices
    ]
    units_by_day = {21: 100, 22: 1, 49: 2, 50: 4, 77: 5, 78: 100}
    sales = make_sales(
        *((day(n), 1, 1, q, 10 if n < 50 else 8) for n, q in units_by_day.items())
    )
    folder = write_sources(tmp_path, produtos=products, vendas=sales)
    assert collect_rows(analytics.list_price_change_effects(spark, folder)) == [
        ("1", datetime(2024, 2, 20), 10, 8, -20.0, 3, 30, 9, 72)
    ]


def test_merging_duplicate_customers_upgrades_segment(spark, tmp_path):
    customers = [(1, "Ana Lima", "SP"), (2, "ana lina", "sp"), (3, "Ana Lima", "RJ")]
    sales = make_sales(
        (day(0), 1, 1, 1, 6000), (day(1), 2, 1, 1, 4000), (day(1), 3, 1, 1, 9000)
    )
    folder = write_sources(
        tmp_path, clientes=[(*c, None, None) for c in customers], vendas=sales
    )
    result = analytics.merged_customer_segments(spark, folder)
    assert collect_rows(result) == [("1", 2, 2, 10_000, "TOP_TIER", "VIP")]


def test_stockout_detection_requires_steady_sales_history(spark, tmp_path):
    open_days = [n for n in range(63) if n not in (30, 31)]
    sale_days = {
        1: open_days,
        2: [n for n in open_days if not 10 <= n < 16],
        3: [n for n in open_days if n <= 56],
        4: [0],
        5: [0, 1],
    }
    sales = make_sales(
        *((day(n), 1, p, 1, 5) for p, days in sale_days.items() for n in days)
    )
    result = analytics.suspected_stockouts(spark, write_sources(tmp_path, vendas=sales))
    # With sales on 54 of 60 days, a six-day gap has probability 0.1 ** 6 at each of 55 positions.
    expected = [
        ("2", day(9), 6, 6.0, 0.000055, False),
        ("3", day(56), 6, 6.0, 0.000055, True),
    ]
    assert_same_rows(collect_rows(result), expected)


def test_stockout_detection_has_few_false_positives_on_random_sales(spark, tmp_path):
    rng = random.Random(1)
    rates = {product: rng.choice([0.01, 0.1, 0.5]) for product in range(300)}
    rows = (
        (day(n), 1, p, 1, 5)
        for p in rates
        for n in range(200)
        if rng.random() < rates[p]
    )
    folder = write_sources(tmp_path, vendas=make_sales(*rows))
    assert analytics.suspected_stockouts(spark, folder).count() <= 3


def test_price_index_covers_every_month_and_is_robust_to_outliers(spark, tmp_path):
    prices = {1: [10, 20, 40], 2: [11, 22, 500], 3: [11, 22, 44], 5: [99, 99, 99]}
    sales = (
        (date(2024, m, 9), 1, p, 1, x) for m in prices for p, x in enumerate(prices[m])
    )
    result = analytics.paid_price_index(
        spark, write_sources(tmp_path, vendas=make_sales(*sales))
    )
    rows = collect_rows(result, "sale_month", "link", "total_produtos", "price_index")
    assert [(month.month, *rest) for month, *rest, _ in rows] == [
        (1, "base", 0),
        (2, "matched", 3),
        (3, "matched", 3),
        (4, "broken", 0),
        (5, "broken", 0),
    ]
    assert [row[-1] for row in rows] == pytest.approx(
        [100, 110, 110, 110, 110], abs=0.01
    )


def test_mistyped_year_does_not_build_date_spine_as_single_array(spark, tmp_path):
    sales = make_sales(("2024-01-01", 1, 1, 1, 5), ("2424-01-01", 1, 1, 1, 5))
    result = analytics.daily_sales_trend(spark, write_sources(tmp_path, vendas=sales))
    assert result.count() == 146_097 + 1
    assert "Range" in physical_plan(result)


def test_drift_is_total_variation_distance_between_deliveries(spark, tmp_path):
    def make_customers(*states):
        return [(n, "x", state, "Brasil", None) for n, state in enumerate(states)]

    base = make_customers("SP", "sp", "SP", "RJ")
    delta = make_customers("SP", "RJ", "RJ", "MG")
    folder = write_sources(tmp_path, clientes=base, clientes_delta=delta)
    assert collect_rows(quality.delivery_drift(spark, folder)) == [
        ("clientes", "estado", 0.5, "SP", 0.75, 0.25),
        ("clientes", "pais", 0.0, "Brasil", 1.0, 1.0),
    ]


def test_sale_corrections_list_changed_columns_including_timestamp_only_changes(
    spark, tmp_path
):
    versions = [
        (1, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (2, 2, 3),
        (3, 0, 1),
        (3, 0, 1),
        (3, 5, -1),
    ]
    sales = [
        (sale_id, str(day(n)), 1, 1, None, units, "5") for sale_id, n, units in versions
    ]
    result = quality.sale_corrections(spark, write_sources(tmp_path, vendas=sales))
    assert collect_rows(result, "id_venda", "changed_columns", "revenue_change") == [
        ("1", "data_venda", 0),
        ("2", "data_venda,quantidade", 10),
    ]


def test_gross_margin_uses_cost_as_of_sale_time_or_leaves_sale_uncosted(
    spark, tmp_path
):
    cost_history = [("3", 5), ("3.995", 5), ("0.004", 8), ("11", 10)]
    costs = [(1, cost, str(day(n))) for cost, n in cost_history]
    sales = make_sales(
        *((day(n), 1, 1, units, 10) for n, units in [(4, 1), (5, 2), (9, 1), (10, 1)])
    )
    folder = write_sources(tmp_path, vendas=sales, custos_produtos=costs)
    result = plans.gross_margin_mart(spark, folder)
    assert collect_rows(result) == [("1", day(0), "NAO_INFORMADO", 50, 10, 23, 17, 1)]
