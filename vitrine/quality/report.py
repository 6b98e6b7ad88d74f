"""Evaluate any number of rules in two shuffles: one for key hashes and one for value counts.

Every check can be evaluated from a column's value counts, so the values needed by all rules are
counted together and the rules are applied to those counts. Partial aggregation reduces even a
heavily skewed value to one count per task before the shuffle.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.models.catalog import Tables
from vitrine.operators.frames import literal_table, union_all
from vitrine.operators.joins import KeySet
from vitrine.quality.rules import RULES, CheckType, Rule

_RULE_COLUMNS = ("model", "column_name", "check_name")
_RULE_SCHEMA = "model string, column_name string, check_name string"

# A (model name, column name) pair.
_ModelColumn = tuple[str, str]


def evaluate_rules(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule with its ``failures`` count and ``passed`` flag.

    Not-null and relationship rules count failing rows; the others count distinct failing values.
    """
    is_row_level = F.col("check_name").isin(CheckType.NOT_NULL, CheckType.RELATIONSHIPS)
    failures = F.when(is_row_level, F.col("n_records")).otherwise(1)
    default_rows = [(rule.model, rule.column, rule.check, 0) for rule in rules]
    return (
        literal_table(tables.spark, default_rows, f"{_RULE_SCHEMA}, failures bigint")
        .union(find_violations(tables, rules).select(*_RULE_COLUMNS, failures))
        .groupBy(*_RULE_COLUMNS)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def find_violations(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each ``value`` that violates a rule, cast to string, with its row count."""
    direct_refs = [(rule, (rule.model, rule.column), False) for rule in rules]
    column_refs = direct_refs + [
        (rule, rule.parent, True) for rule in rules if rule.parent
    ]
    rules_by_column = defaultdict(list)
    for rule, column, _ in column_refs:
        rules_by_column[column].append(rule)
    columns = list(rules_by_column)
    rules_df = literal_table(
        tables.spark,
        [
            (
                rule.model,
                rule.column,
                rule.check,
                rule.accepted,
                columns.index(column),
                is_parent,
            )
            for rule, column, is_parent in column_refs
        ],
        f"{_RULE_SCHEMA}, accepted array<string>, column_number int, is_parent boolean",
    )
    return (
        _value_counts(tables, rules_by_column)
        .join(F.broadcast(rules_df), "column_number")
        .where(_is_potential_violation())
        .groupBy(*_RULE_COLUMNS, "value")
        .agg(
            F.sum("count").alias("n_records"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .where(~F.col("has_parent"))
        .drop("has_parent")
    )


def _value_counts(
    tables: Tables, rules_by_column: Mapping[_ModelColumn, Sequence[Rule]]
) -> DataFrame:
    """Return the ``count`` of each ``value`` needed to evaluate the rules, per ``column_number``.

    Unique keys are compared by hash first, and only those with a duplicate hash are counted.
    """
    entries_by_model, key_dfs = defaultdict(list), []
    for column_number, ((model, name), rules) in enumerate(rules_by_column.items()):
        value, checks = F.col(name).cast("string"), {rule.check for rule in rules}
        entry = F.struct(
            F.lit(column_number).alias("column_number"), value.alias("value")
        )
        if checks - {CheckType.NOT_NULL} == {CheckType.UNIQUE}:
            key_dfs.append(
                tables[model].where(value.isNotNull()).select(entry.alias("cell"))
            )
        elif checks & {CheckType.UNIQUE, CheckType.RELATIONSHIPS}:
            entries_by_model[model].append(entry)
            continue
        accepted_lists = (
            rule.accepted for rule in rules if rule.check == CheckType.ACCEPTED_VALUES
        )
        not_accepted = (~value.isin(*accepted) for accepted in accepted_lists)
        entries_by_model[model].append(
            F.when(reduce(operator.or_, not_accepted, F.isnull(name)), entry)
        )
    value_dfs = [
        tables[model].select(F.inline(F.array(entries_by_model[model])))
        for model in entries_by_model
    ]
    if key_dfs:
        hashed_df = union_all(key_dfs).select(
            "cell.*", F.xxhash64("cell").alias("hash")
        )
        duplicate_hashes = KeySet.of(
            hashed_df.groupBy("hash").count().where("count > 1").drop("count")
        )
        value_dfs.append(duplicate_hashes.inside(hashed_df).drop("hash"))
    combined_df = union_all(value_dfs).dropna(subset="column_number")
    return combined_df.groupBy("column_number", "value").count()


def _is_potential_violation() -> Column:
    """Return a predicate for values that violate their rule or still need a foreign key check."""
    check, value = F.col("check_name"), F.col("value")
    return (
        F.when(value.isNull(), check == CheckType.NOT_NULL)
        .when(check == CheckType.UNIQUE, F.col("count") > 1)
        .when(check == CheckType.ACCEPTED_VALUES, ~F.array_contains("accepted", value))
        .otherwise(check == CheckType.RELATIONSHIPS)
    )
