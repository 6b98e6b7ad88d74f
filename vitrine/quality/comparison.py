"""Diff two builds of a model to assess the impact of a delivery, parameter or code change."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.models.catalog import SALES_MART, Tables
from vitrine.operators.frames import union_all
from vitrine.quality.rules import PRIMARY_KEYS

_GRAINS = {model: [key] for model, key in PRIMARY_KEYS.items()} | {
    SALES_MART: ["data_venda", "hora_venda"]
}


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys of ``added``, ``removed`` and ``changed`` rows, with ``changed_columns``.

    Both DataFrames must have the same columns and a unique, non-null key.
    """
    value_columns = [name for name in after_df.columns if name not in key_columns]
    old, new = F.col("old"), F.col("new")
    joined_df = before_df.select(
        *key_columns, F.struct(*value_columns).alias("old")
    ).join(
        after_df.select(*key_columns, F.struct(*value_columns).alias("new")),
        list(key_columns),
        "full",
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diffs = F.array(
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns)
    )
    return joined_df.where(~old.eqNullSafe(new)).select(
        *key_columns,
        change_type.alias("change"),
        F.when(change_type == "changed", F.array_compact(diffs)).alias(
            "changed_columns"
        ),
    )


def compare_models(before: Tables, after: Tables, models: Iterable[str]) -> DataFrame:
    """Count the added rows, removed rows and changes per column for each model."""

    def diff_model(model: str) -> DataFrame:
        diff_df = diff_rows(before[model], after[model], _GRAINS[model])
        column = F.explode_outer("changed_columns").alias("column_name")
        return diff_df.select(F.lit(model).alias("model"), "change", column)

    return (
        union_all(run_concurrently(after.spark, models, diff_model).values())
        .groupBy("model", "change", "column_name")
        .agg(F.count("*").alias("row_count"))
    )
