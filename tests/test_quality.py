"""Tests that data quality checks and audits detect injected errors."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from vitrine.models.catalog import PRICING_MART, SALES_MART, SILVER, Tables
from vitrine.operators.frames import literal_table
from vitrine.quality import audits, checks
from vitrine.quality.comparison import diff_rows
from vitrine.quality.report import evaluate_rules
from vitrine.quality.rules import RULES, CheckType, Rule


@pytest.fixture(scope="module")
def tables(spark, example):
    return Tables.from_folder(spark, example).sharing(*SILVER)


def test_rules_are_unique_and_cover_all_check_types():
    assert len(set(RULES)) == 64
    check_counts = Counter(rule.check for rule in RULES)
    assert check_counts == {
        "not_null": 39,
        "unique": 12,
        "relationships": 9,
        "accepted_values": 4,
    }


def test_unknown_customer_is_only_violation_in_example_data(tables):
    assert collect_rows(evaluate_rules(tables).where("NOT passed")) == [
        ("gold_fct_vendas", "id_cliente", "relationships", 1, False),
        ("silver_vendas", "id_cliente", "relationships", 1, False),
    ]


def test_report_violation_counts_match_individual_checks(spark):
    child_df = literal_table(
        spark, zip([*"aabbbcddddd", None, None, None, None]), "value string"
    )
    parent_df = literal_table(spark, zip(["a", "a", "z", None]), "key string")
    cases = [
        (
            Rule("child", "value", CheckType.NOT_NULL),
            checks.null_rows(child_df, ["value"]),
            4,
        ),
        (
            Rule("child", "value", CheckType.UNIQUE),
            checks.duplicate_values(child_df, "value"),
            3,
        ),
        (
            Rule("parent", "key", CheckType.UNIQUE),
            checks.duplicate_values(parent_df, "key"),
            1,
        ),
        (
            Rule("child", "value", CheckType.ACCEPTED_VALUES, accepted=("a", "c")),
            checks.unaccepted_values(child_df, "value", ["a", "c"]),
            2,
        ),
        (
            Rule("parent", "key", CheckType.ACCEPTED_VALUES, accepted=("a", "z")),
            checks.unaccepted_values(parent_df, "key", ["a", "z"]),
            0,
        ),
        (
            Rule("child", "value", CheckType.RELATIONSHIPS, parent=("parent", "key")),
            checks.orphan_rows(child_df, "value", parent_df, "key"),
            9,
        ),
    ]
    tables = Tables.of(spark, {"child": child_df, "parent": parent_df})
    report_df = evaluate_rules(tables, [rule for rule, _, _ in cases])
    assert collect_rows(report_df) == sorted(
        (r.model, r.column, r.check, n, n == 0) for r, _, n in cases
    )
    assert [violations_df.count() for _, violations_df, _ in cases] == [
        n for _, _, n in cases
    ]


def test_reconciliation_flags_missing_and_overcounted_sales(tables):
    corrupted_marts = {
        SALES_MART: tables[SALES_MART].where("hora_venda = 10"),
        PRICING_MART: tables[PRICING_MART].withColumn("quantidade_total", F.lit(99)),
    }
    report_df = audits.reconcile_revenue(tables.including(corrupted_marts))
    assert {row.model for row in report_df.collect() if not row.reconciled} == set(
        corrupted_marts
    )


def test_row_count_reconciliation_detects_stale_silver_table(tables):
    report_df = audits.reconcile_row_counts(
        tables["vendas"], tables["silver_vendas"].limit(1), "vendas"
    )
    assert collect_rows(report_df) == [("vendas", 6, 2, 1, 3, 0, 1)]


def test_rejected_rows_report_malformed_column(tables):
    malformed_df = tables["vendas"].withColumn("data_venda", F.lit("ontem"))
    assert (
        collect_rows(audits.rejected_rows(malformed_df, "vendas"), "failed_column")
        == [("data_venda",)] * 6
    )


def test_diff_detects_added_removed_and_changed_rows_and_is_null_safe(spark):
    schema = "key int, a int, b string"
    before_df = literal_table(
        spark, [(1, 1, None), (2, 1, "x"), (3, None, None)], schema
    )
    after_df = literal_table(
        spark, [(1, 1, None), (2, 1, None), (4, None, None)], schema
    )
    assert collect_rows(diff_rows(before_df, after_df, ["key"])) == [
        (2, "changed", ["b"]),
        (3, "removed", None),
        (4, "added", None),
    ]
