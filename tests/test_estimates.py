"""Test sketch estimates against exact counts at cardinalities beyond each sketch's capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.deliveries import generate_adversarial_deliveries
from tests.support import collect_rows, run_sql, write_sources
from vitrine.analytics import queries
from vitrine.analytics.estimates import PERCENTILES
from vitrine.definitions import definition


@pytest.fixture(scope="module")
def delivery() -> dict[str, list[tuple]]:
    """Return the adversarial tables plus skewed sales (three customers at 30%, 1.1% and 0.4%)."""
    rng = random.Random(3)
    tables = generate_adversarial_deliveries()
    for sale_id in range(100_000, 200_000):
        (buyer,) = rng.choices([1, 777, 888, sale_id], weights=[300, 11, 4, 685])
        sold_at = datetime(2023, 11, 20) + timedelta(days=rng.randrange(70))
        price = f"{rng.lognormvariate(4, 1):.2f}"
        tables["vendas"].append(
            (sale_id, sold_at, buyer, rng.randrange(40), "ecommerce", 1, price)
        )
    return tables


@pytest.fixture(scope="module")
def folder(spark, delivery, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("crowd"), **delivery)


def fetch_expected_rows(folder, name, columns):
    return run_sql(folder, definition(name)).project(columns).fetchall()


def test_unique_customers_are_within_3_percent_at_every_grain(spark, folder):
    buyers = defaultdict(list)
    for day, buyer in fetch_expected_rows(
        folder, "gold_fct_vendas", "data_venda::text, id_cliente"
    ):
        for period in [
            ("day", day),
            ("month", day[:7]),
            ("year", day[:4]),
            ("all", "all"),
        ]:
            buyers[period].append(buyer)

    estimates = collect_rows(queries.approx_unique_customers(spark, folder))
    assert [row[:2] for row in estimates] == sorted(buyers)
    for grain, period, sale_count, customer_count in estimates:
        assert sale_count == len(buyers[grain, period])
        assert customer_count == pytest.approx(
            len(set(buyers[grain, period])), rel=0.03, abs=1
        )


def test_ticket_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    categories = dict(
        fetch_expected_rows(folder, "silver_produtos", "id_produto, categoria")
    )
    sales = fetch_expected_rows(folder, "silver_vendas", "receita_total, id_produto")
    tickets = defaultdict(list)
    for ticket, product in sorted(sales):
        tickets[categories[product]].append(ticket)

    estimates = collect_rows(queries.approx_ticket_quantiles(spark, folder))
    assert len(estimates) == len(tickets) * len(PERCENTILES)
    for category, percentile, count, ticket in estimates:
        low_rank, high_rank = (
            fn(tickets[category], ticket) for fn in (bisect_left, bisect_right)
        )
        tolerance = 0.001 * count + 1
        assert count == len(tickets[category])
        assert low_rank < high_rank
        assert low_rank - tolerance <= count * percentile / 100 <= high_rank + tolerance


def test_dominant_keys_include_all_above_1_pct_and_none_below_half_pct(
    spark, delivery, folder
):
    sales = delivery["vendas"]
    counts = Counter(("id_cliente", sale[2]) for sale in sales if sale[2] is not None)
    counts += Counter(("id_produto", sale[3]) for sale in sales if sale[3] is not None)

    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_dominant_keys(spark, folder))
    }
    assert ("id_cliente", 777) in estimates
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(sales)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(sales)
        assert estimate == pytest.approx(counts[key], abs=0.001 * len(sales))
