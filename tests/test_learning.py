"""Test the ML models for holdout accuracy, agreement with brute force and data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_companions
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_folder,
    write_sources,
)
from vitrine.definitions import definition
from vitrine.learning import queries, recommendations
from vitrine.learning.categories import predict_categories
from vitrine.learning.churn import predict_churn
from vitrine.learning.forecast import forecast_revenue
from vitrine.learning.pricing import PricingReason
from vitrine.learning.queries import BACKTEST_CUTOFF
from vitrine.models.catalog import Tables


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables.from_folder(spark, folder).sharing("silver_vendas")


@pytest.fixture(scope="module")
def known_tables(tables):
    """Return the same tables, excluding sales after the backtest cutoff."""
    train_df = tables["silver_vendas"].where(F.col("data_da_venda") <= BACKTEST_CUTOFF)
    return tables.including({"silver_vendas": train_df})


@pytest.fixture(scope="module")
def sales(folder):
    sales_pdf = run_sql(folder, definition("silver_vendas")).df()
    products_pdf = run_sql(folder, definition("silver_produtos")).df()
    sales_pdf["known"] = sales_pdf.data_da_venda <= pd.Timestamp(BACKTEST_CUTOFF)
    return sales_pdf.merge(products_pdf[["id_produto", "categoria"]])


def area_under_roc(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_clusters_are_compact_and_cover_every_buyer(spark, tables, folder):
    result = queries.customer_clusters(spark, tables)
    expected = run_sql(folder, definition("buyer_behaviour")).fetchall()
    assert_same_rows(collect_rows(result.drop("cluster_id")), expected)

    buyers = result.toPandas()
    features = [
        buyers.recency_days + 1,
        buyers.total_compras,
        buyers.receita_total.astype(float),
    ]
    points = np.log(np.column_stack(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(buyers.cluster_id) == set(range(5))
    centroids = np.array(
        [points[buyers.cluster_id == k].mean(axis=0) for k in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.cluster_id).mean() >= 0.95
    assert distances[buyers.index, buyers.cluster_id].sum() <= 0.45 * (points**2).sum()


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(
    spark, tables, sales
):
    buyers = queries.churn_prediction(spark, tables).toPandas().set_index("cliente_id")
    last_purchase = sales[sales.known].groupby("id_cliente").data_da_venda.max()
    retained = set(
        sales[~sales.known & (sales.data_da_venda <= "2024-12-31")].id_cliente
    )
    assert dict(buyers.recency_days) == dict(
        (pd.Timestamp(BACKTEST_CUTOFF) - last_purchase).dt.days
    )
    assert set(buyers.index[buyers.churned]) == set(last_purchase.index) - retained

    labels = buyers.churned
    probability = buyers.churn_probability
    assert probability.between(0, 1).all()
    recency_auc = area_under_roc(labels, buyers.recency_days)
    assert area_under_roc(labels, probability) >= recency_auc - 0.01
    assert ((probability - labels) ** 2).mean() < 0.8 * labels.var(ddof=0)


@pytest.fixture(scope="module")
def large_fact():
    """Return sales from the largest sample, using the category as the product ID."""
    sales_relation = run_sql(
        sample_folder("sf0.1"),
        f"""SELECT id_cliente, data_da_venda AS data_venda, receita_total, categoria AS id_produto
        FROM ({definition("silver_vendas")}) JOIN ({definition("silver_produtos")})
        USING (id_produto)""",
    )
    return pa.table(sales_relation)


def since(fact_table, first_day):
    return fact_table.filter(
        pc.field("data_venda") >= date.fromisoformat(first_day)
    ).combine_chunks()


@pytest.mark.parametrize("first_day", ["2023-01-01", "2024-06-15", "2024-07-01"])
def test_churn_model_stays_accurate_on_short_histories(spark, large_fact, first_day):
    sales_df = spark.createDataFrame(since(large_fact, first_day))
    buyers = predict_churn(sales_df, BACKTEST_CUTOFF).toPandas()
    labels = buyers.churned
    probability = buyers.churn_probability
    recency_auc = area_under_roc(labels, buyers.recency_days)
    assert area_under_roc(labels, probability) >= recency_auc - 0.01
    assert ((probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize(
    ("first_day", "stray_days"),
    [
        ("2023-01-01", []),
        ("2024-06-01", []),
        ("2024-06-01", [date(2023, 1, 1), date(1924, 1, 1)]),
    ],
)
def test_forecast_beats_seasonal_naive_across_histories(
    spark, large_fact, first_day, stray_days
):
    history = since(large_fact, first_day)
    outliers = [history[:1].to_pylist()[0] | {"data_venda": day} for day in stray_days]
    fact_df = spark.createDataFrame(
        pa.concat_tables([history, pa.Table.from_pylist(outliers, history.schema)])
    )
    catalogue_df = fact_df.selectExpr(
        "id_produto", "id_produto AS categoria"
    ).distinct()
    daily_revenue = history.to_pandas(date_as_object=False).astype(
        {"receita_total": float}
    )
    daily_revenue = daily_revenue.pivot_table(
        "receita_total", "data_venda", "id_produto", "sum"
    )
    assert_beats_seasonal_naive(
        forecast_revenue(fact_df, catalogue_df, BACKTEST_CUTOFF), daily_revenue
    )


def test_forecast_beats_seasonal_naive_baseline(spark, tables, sales):
    daily_revenue = sales.pivot_table(
        "receita_total", "data_da_venda", "categoria", "sum"
    )
    assert_beats_seasonal_naive(queries.revenue_forecast(spark, tables), daily_revenue)


def assert_beats_seasonal_naive(result, daily_revenue):
    result = result.toPandas()
    actual, forecast = (
        result.pivot(index="data_venda", columns="categoria", values=name)
        .astype(float)
        .values
        for name in ("actual_revenue", "forecast_revenue")
    )
    daily_revenue = daily_revenue.asfreq("D").fillna(0)
    assert np.allclose(actual, daily_revenue["2024-10-01":"2024-10-28"])
    assert (forecast >= 0).all()
    baseline = np.tile(daily_revenue["2024-09-24":"2024-09-30"], (4, 1))
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, tables, sales
):
    train_pdf = sales[sales.known]
    purchased = train_pdf.groupby("id_cliente").id_produto.agg(set)
    baskets = train_pdf.groupby(["id_cliente", "data_venda"]).id_produto.agg(list)
    buyer_counts = Counter(product for products in purchased for product in products)
    companions = defaultdict(list)
    for product, companion in find_companions(
        baskets, recommendations.COMPANION_ONE_IN
    ):
        companions[product].append(companion)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend(products, boost):
        votes = Counter(other for product in products for other in companions[product])
        base_weight = len(products) + recommendations.SHRINKAGE
        candidates = (product for product in by_popularity if product not in products)
        return sorted(
            candidates,
            key=lambda p: -buyer_counts[p] * (base_weight + boost * votes[p]),
        )[:5]

    def recommend_all(boost):
        return [
            (c, n, p)
            for c, items in purchased.items()
            for n, p in enumerate(recommend(items, boost), 1)
        ]

    result = collect_rows(queries.product_recommendations(spark, tables))
    assert_same_rows(result, recommend_all(recommendations.BOOST))
    holdout = set(
        zip(sales[~sales.known].id_cliente, sales[~sales.known].id_produto, strict=True)
    )
    hits, baseline_hits = (
        sum((c, p) in holdout for c, _, p in rows)
        for rows in (result, recommend_all(0))
    )
    assert hits > baseline_hits


def test_recommendations_return_all_candidates_when_fewer_than_k(spark, tmp_path):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 3)]
    sale_rows = [
        (n, "2024-01-01", c, p, None, 1, "5") for n, (c, p) in enumerate(purchases)
    ]
    result = queries.product_recommendations(
        spark, write_sources(tmp_path, vendas=sale_rows)
    )
    assert collect_rows(result) == [("2", 1, "3"), ("2", 2, "2"), ("3", 1, "2")]


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.churn_prediction, "churned"),
        (queries.revenue_forecast, "actual_revenue"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, tables, known_tables, query, outcome
):
    with_future, without_future = (
        collect_rows(query(spark, t).drop(outcome)) for t in (tables, known_tables)
    )
    assert_same_rows(with_future, without_future)


def test_category_prediction_is_accurate_on_holdout_products(spark, tables):
    products = queries.product_category_prediction(spark, tables).toPandas()
    holdout = products[products.data_split == "test"]
    train_categories = set(products[products.data_split == "train"].categoria)
    assert set(products.predicted_category) <= train_categories
    assert (holdout.predicted_category == holdout.categoria).mean() >= 0.8


def test_category_prediction_ignores_case_and_falls_back_to_majority_class(
    spark, tmp_path
):
    records = [
        (1, "Panela Azul", "cozinha", "Alfa", "1", "2023-01-01"),
        (2, "Panela Funda", "cozinha", "Alfa", "1", None),
        (3, "Camisa Azul", "moda", "Beta", "1", "2023-12-31 23:59:59"),
        (4, "CAMISA nova", "só no teste", "gama", "1", "2024-01-01"),
        (5, "camisa NOVA", " ", "GAMA", "1", "2020-01-01"),
        (6, None, None, None, None, None),
    ]
    catalogue_df = Tables.from_folder(
        spark, write_sources(tmp_path, produtos=records)
    ).catalogue()
    predictions_df = predict_categories(catalogue_df, date(2024, 1, 1))
    assert collect_rows(predictions_df.drop("categoria")) == [
        ("1", "train", "COZINHA"),
        ("2", "train", "COZINHA"),
        ("3", "train", "MODA"),
        ("4", "test", "MODA"),
        ("5", "unlabelled", "MODA"),
        ("6", "unlabelled", "COZINHA"),
    ]
    untrained_df = predict_categories(
        catalogue_df.where("id_produto > 3"), date(2024, 1, 1)
    )
    assert collect_rows(untrained_df, "predicted_category") == [(None,)] * 3


def test_token_shared_by_many_categories_still_contributes_to_prediction(
    spark, tmp_path
):
    records = [(n, "Kit", f"grupo {n:03d}", None, None, None) for n in range(101)]
    records += [(n, "Mesa", "maior", None, None, None) for n in range(200, 205)]
    result = queries.product_category_prediction(
        spark, write_sources(tmp_path, produtos=records)
    )
    counts_df = result.groupBy("predicted_category").count()
    assert collect_rows(counts_df) == [("GRUPO 000", 101), ("MAIOR", 5)]


def test_lower_companion_threshold_includes_weak_associations(spark, tmp_path):
    bulk_purchases = [(day, 1, product) for day in (1, 2) for product in range(100)]
    purchases = [*bulk_purchases, (3, 2, 0), (3, 3, 500), (3, 4, 500)]
    sale_rows = [
        (n, f"2024-01-0{d}", c, p, None, 1, "5")
        for n, (d, c, p) in enumerate(purchases)
    ]
    folder = write_sources(tmp_path, vendas=sale_rows)
    for one_in, expected_product in [(50, "500"), (200, "1")]:
        result = queries.product_recommendations(
            spark, folder, k=1, companion_one_in=one_in
        )
        assert collect_rows(result.where("cliente_id = '2'")) == [
            ("2", 1, expected_product)
        ]


def test_suggested_prices_move_towards_market_based_on_elasticity(spark, tmp_path):
    listings = {
        1: ("a", "100"),
        2: ("b", "100"),
        3: ("b", "200"),
        4: ("b", "100"),
        5: ("b", "0"),
    }
    products = [
        (n, "x", category, "x", price, None)
        for n, (category, price) in listings.items()
    ]
    # Halving the price quadruples the quantity in category a, and changes nothing in b.
    demand = [(1, 1, "100"), (1, 4, "50"), (2, 1, "100"), (2, 1, "50")]
    sale_rows = [
        (n, "2024-06-01", 1, p, None, q, price)
        for n, (p, q, price) in enumerate(demand)
    ]
    market = {
        "low": "95",
        "mid": "104",
        "also mid": "104",
        "high": "120",
        "misread": "1200",
    }
    price_rows = [
        (n, name, price, "2024-06-01")
        for n in (1, 2, 3, 5)
        for name, price in market.items()
    ]
    # Neither a mistyped year nor staleness causes any competitor price to be excluded.
    price_rows += [(6, "mistyped", "10", "2062-01-01"), (7, "old", "20", "2023-01-01")]
    folder = write_sources(
        tmp_path, produtos=products, vendas=sale_rows, preco_competidores=price_rows
    )

    result = queries.price_recommendations(spark, folder)
    assert_same_rows(
        collect_rows(
            result,
            "produto_id",
            "suggested_price",
            "advice",
            "expected_revenue_change_pct",
        ),
        [
            ("1", Decimal(95), PricingReason.ELASTIC, 100 / 0.95 - 100),
            ("2", Decimal(104), PricingReason.INELASTIC, 4.0),
            ("3", Decimal(180), PricingReason.DEAREST, -10.0),
            ("4", Decimal(100), PricingReason.NO_MARKET, 0.0),
            ("5", Decimal(104), PricingReason.UNPRICED, None),
            ("6", Decimal(10), PricingReason.UNPRICED, None),
            ("7", Decimal(20), PricingReason.UNPRICED, None),
        ],
    )
    assert collect_rows(result.where("produto_id = '7'"), "newest_price_date") == [
        (date(2023, 1, 1),)
    ]
