"""Tests for ad hoc SQL queries and price alert ordering."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import collect_rows
from vitrine.errors import StatementError
from vitrine.models.catalog import GOLD, SILVER, Tables
from vitrine.reports.adhoc import run_adhoc_query
from vitrine.reports.queries import report_price_alerts


@pytest.fixture(scope="module")
def tables(spark, example):
    return Tables.from_folder(spark, example).sharing(*SILVER)


def test_all_gold_tables_are_queryable_by_name(tables):
    statement = " UNION ALL ".join(
        f"SELECT count(*) FROM {name.upper()}" for name in GOLD
    )
    assert [count for (count,) in collect_rows(run_adhoc_query(tables, statement))] == [
        2,
        2,
        3,
        3,
        3,
        3,
        4,
        4,
        4,
    ]


def test_query_supports_comments_ctes_order_by_and_trailing_semicolon(tables):
    statement = """-- dearest first
        /* of one day */ WITH sold AS (SELECT * FROM gold_fct_vendas WHERE data_venda = :day)
        SELECT id_venda FROM sold ORDER BY preco_unitario;
    """
    assert run_adhoc_query(tables, statement, {"day": "2024-01-07"}).collect() == [
        ("2",),
        ("1",),
    ]


def test_parameter_binding_prevents_sql_injection(tables):
    statement = "SELECT * FROM gold_fct_vendas WHERE canal_venda = :channel"
    assert run_adhoc_query(tables, statement, {"channel": "x' OR '1' = '1"}).isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE {table}",
        "/* SELECT */ INSERT INTO {table} VALUES (1)",
        "/* /* */ SELECT */ DROP TABLE {table}",
        "WITH one AS (SELECT 1) INSERT OVERWRITE {table} SELECT * FROM one",
        "SELECT 1; DROP TABLE {table}",
        "SELECT 1) INSERT INTO {table} (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "",
    ],
)
def test_rejects_non_query_statements_before_execution(
    spark, tables, warehouse, statement
):
    warehouse.replace_table("raw", "victim", spark.range(3))
    with pytest.raises(StatementError):
        run_adhoc_query(
            tables, statement.format(table=warehouse.qualified("raw", "victim"))
        )
    assert warehouse.table("raw", "victim").count() == 3


def test_price_alerts_are_sorted_by_gap_descending(spark, sample):
    alerts = report_price_alerts(spark, sample).collect()
    gaps = [alert.diferenca_percentual_vs_media for alert in alerts]
    assert len(gaps) > 1
    assert gaps == sorted(gaps, reverse=True)


def test_concurrent_queries_are_isolated_and_leave_no_temp_views(spark):
    def count_sales(num_rows: int) -> int:
        query_tables = Tables.of(spark, {"gold_fct_vendas": spark.range(num_rows)})
        return run_adhoc_query(
            query_tables, "SELECT count(*), '{braces}' FROM gold_fct_vendas"
        ).first()[0]

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(count_sales, range(16))) == list(range(16))
    assert not spark.catalog.tableExists("gold_fct_vendas")
