"""Test the silver and gold models against hand-calculated results for a sample batch."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, write_sources
from vitrine.errors import MalformedValueError
from vitrine.models import queries, silver
from vitrine.models.catalog import (
    CUSTOMER_MART,
    PRICING_MART,
    SALES_MART,
    SILVER,
    Tables,
)
from vitrine.parameters import Parameters
from vitrine.sources.files import SOURCES

MISSING = "NAO_INFORMADO"
SUNDAY = date(2024, 1, 7)
THURSDAY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def tables(spark, example):
    return Tables.from_folder(spark, example)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_customer_deduplication_keeps_entire_latest_record(tables):
    assert collect_rows(tables["silver_clientes"]) == [
        ("1", "Ana", "SP", "Brasil", datetime(2023, 6, 1)),
        ("2", MISSING, MISSING, MISSING, None),
        ("3", "Caio", "MG", "Guiné-Bissau", datetime(2023, 2, 1)),
    ]


def test_sales_are_rounded_then_validated_then_deduplicated(tables):
    columns = (
        "id_venda",
        "hora_venda",
        "canal_venda",
        "receita_total",
        "faixa_preco",
        "dia_semana",
    )
    assert collect_rows(tables["silver_vendas"], *columns) == [
        ("1", 10, "ecommerce", 10000, "caro", 0),
        ("2", 10, "loja_fisica", 5000, "medio", 0),
        ("3", 23, MISSING, 100, "medio", 4),
    ]


def test_products_are_inferred_even_from_rejected_sales(tables):
    columns = (
        "id_produto",
        "nome_produto",
        "marca",
        "preco_atual",
        "faixa_preco",
        "status_cadastro",
    )
    assert collect_rows(tables["silver_produtos"], *columns) == [
        ("10", "Mesa", "ACME", 1000, "MEDIO", "CADASTRADO"),
        ("11", "Cadeira", MISSING, 500, "BASICO", "CADASTRADO"),
        ("12", "Produto sem cadastro 12", MISSING, None, MISSING, "INFERIDO"),
        ("13", "Produto sem cadastro 13", MISSING, None, MISSING, "INFERIDO"),
    ]


def test_competitor_price_surrogate_keys_differ_between_silver_and_gold(tables):
    for name, competitor in [
        ("silver_preco_competidores", "beta-shop"),
        ("gold_fct_precos_competidores", md5("beta-shop")),
    ]:
        key = collect_rows(
            tables[name].where("id_produto = '12'"), "preco_competidor_key"
        )
        assert key == [(md5(f"12|{competitor}|2024-01-07"),)]


def test_sales_mart(tables):
    assert collect_rows(tables[SALES_MART]) == [
        (SUNDAY, 2024, 1, 7, "Domingo", 10, 15000, 20, 2, 2, 7500),
        (THURSDAY, 2024, 2, 1, "Quinta", 23, 100, 1, 1, 1, 100),
    ]


def test_customer_mart_keeps_unknown_buyers_and_omits_non_buyers(spark, tables):
    expected = [
        ("1", "Ana", "SP", 10000, 1, 10000, SUNDAY, SUNDAY, "VIP", 1),
        ("2", MISSING, MISSING, 5000, 1, 5000, SUNDAY, SUNDAY, "TOP_TIER", 2),
        ("9", None, None, 100, 1, 100, THURSDAY, THURSDAY, "REGULAR", 3),
    ]
    assert collect_rows(tables[CUSTOMER_MART]) == expected
    assert (
        collect_rows(queries.customer_segments_as_of(spark, tables, SUNDAY))
        == expected[:2]
    )


def test_pricing_mart_counts_each_daily_observation_once(tables):
    assert collect_rows(
        tables[PRICING_MART].drop("nome_produto", "categoria", "marca")
    ) == [
        ("10", 1000, 1000, 800, 1400, 2, False, 0, 25, "NA_MEDIA", 10000, 10),
        ("11", 500, None, None, None, 0, True, None, None, "SEM_DADOS", 5000, 10),
        ("12", None, 90, 90, 90, 1, False, None, None, "SEM_DADOS", 100, 1),
        ("13", None, None, None, None, 0, True, None, None, "SEM_DADOS", 0, 0),
    ]


def test_date_dimension_uses_calendar_year_with_iso_week(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        vendas=[
            (1, "2021-01-01", 1, 1, None, 1, "1"),
            (2, "2022-05-05", 1, 1, None, 0, "1"),
        ],
        preco_competidores=[(1, "a", "1", "2024-12-30")],
    )
    parameters = Parameters(month_names=tuple("JFMAMJJASOND"))
    assert collect_rows(
        Tables.from_folder(spark, folder, parameters)["gold_dim_datas"]
    ) == [
        (date(2021, 1, 1), 2021, 1, 1, 5, "Sexta", 1, "J", 53, False, True),
        (date(2024, 12, 30), 2024, 12, 30, 1, "Segunda", 4, "D", 1, False, False),
    ]


def test_deduplication_breaks_ties_by_lexicographically_smallest_id(spark, tmp_path):
    tied_rows = [
        (1, "2024-01-01", customer, 1, None, 1, "1") for customer in (9, 10, 11)
    ]
    sales_df = Tables.from_folder(spark, write_sources(tmp_path, vendas=tied_rows))[
        "silver_vendas"
    ]
    assert collect_rows(sales_df, "id_cliente") == [("10",)]


def test_largest_sales_are_summed_without_overflow_or_precision_loss(spark, tmp_path):
    sale_rows = [
        (n, "2024-01-01", 1, 1, None, 2**31 - 1, "9999999.994") for n in range(3)
    ]
    mart_df = Tables.from_folder(spark, write_sources(tmp_path, vendas=sale_rows))[
        SALES_MART
    ]
    units = 3 * (2**31 - 1)
    expected = [(units, units * Decimal("9999999.99"))]
    assert collect_rows(mart_df, "quantidade_total", "receita_total") == expected


@pytest.mark.parametrize("as_text", [SOURCES, ["produtos"]])
def test_string_typed_sources_produce_identical_silver_tables(tables, as_text):
    def to_padded_strings(df):
        return df.select(
            [F.concat(F.lit(" "), name).alias(name) for name in df.columns]
        )

    string_tables = tables.including(
        {name: to_padded_strings(tables[name]) for name in as_text}
    )
    for name in SILVER:
        assert string_tables[name].dtypes == tables[name].dtypes
        assert_same_rows(collect_rows(string_tables[name]), collect_rows(tables[name]))


def test_malformed_value_raises_even_in_a_row_that_would_be_dropped(tables):
    malformed_df = tables["vendas"].withColumns(
        {"quantidade": F.lit("dois"), "id_venda": F.lit(None)}
    )
    with pytest.raises(MalformedValueError, match="quantidade 'dois'"):
        silver.sales(malformed_df)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            queries.gold_sales_vendas_temporais,
            lambda row: (-row.data_venda.toordinal(), row.hora_venda),
        ),
        (
            queries.gold_customer_success_clientes_segmentacao,
            lambda row: (-row.receita_total, row.cliente_id),
        ),
        (
            queries.gold_pricing_precos_competitividade,
            lambda row: (
                row.diferenca_percentual_vs_media is None,
                -(row.diferenca_percentual_vs_media or 0),
            ),
        ),
    ],
)
def test_mart_queries_return_sorted_rows(spark, hostile, query, order):
    rows = query(spark, hostile).collect()
    assert len(rows) > 10
    assert rows == sorted(rows, key=order)
