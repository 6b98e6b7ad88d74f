"""Audits that reconcile row counts and revenue from the sources to the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money
from vitrine.functions.labels import CatalogueStatus
from vitrine.models import silver
from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import CUSTOMER_MART, PRICING_MART, SALES_MART, Tables
from vitrine.operators.frames import union_all
from vitrine.operators.joins import KeySet
from vitrine.scratch import checkpoint

_EACH_ROW = "1"
_NOT_TRACKED = None

# Expressions summed to get (units, sales count) for each model. The first model is the baseline.
_RECONCILED_MEASURES = {
    "silver_vendas": ("quantidade", _EACH_ROW),
    "gold_fct_vendas": ("quantidade", _EACH_ROW),
    SALES_MART: ("quantidade_total", "total_vendas"),
    CUSTOMER_MART: (_NOT_TRACKED, "total_compras"),
    PRICING_MART: ("quantidade_total", _NOT_TRACKED),
}
_TOTAL_COLUMNS = ("receita_total", "quantidade_total", "total_vendas")


def first_invalid_column(bronze_df: DataFrame, source: str) -> Column:
    """Return the name of the first column that fails silver validation, or null for a valid row.

    Malformed values are treated as nulls.
    """
    values = {}
    for name, cast in COLUMNS[source].items():
        result = cast(F.col(name), bronze_df.schema[name].dataType)
        is_safe_cast = result.malformed is None
        values[name] = (
            result.value if is_safe_cast else F.when(~result.malformed, result.value)
        )
    conditions = silver.validation_conditions(source, values)
    return F.coalesce(
        *(F.when(~is_valid, name) for name, is_valid in conditions.items())
    )


def rejected_rows(bronze_df: DataFrame, source: str) -> DataFrame:
    """Return the raw rows that fail silver validation, with ``failed_column`` added."""
    validated_df = bronze_df.withColumn(
        "failed_column", first_invalid_column(bronze_df, source)
    )
    return validated_df.where(F.col("failed_column").isNotNull())


def reconcile_row_counts(
    bronze_df: DataFrame, silver_df: DataFrame, source: str
) -> DataFrame:
    """Return a one-row summary of a source's rejected, superseded and kept row counts.

    Raw rows are counted independently, so kept plus inferred rows match ``silver_rows`` only if
    ``silver_df`` is correct and up to date.
    """
    key = F.when(silver.is_valid(source), F.struct(*silver.natural_key(source))).alias(
        "key"
    )
    row_count = F.col("count")
    bronze_counts_df = (
        silver.cast_columns(bronze_df, source)
        .groupBy(key)
        .count()
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum(F.when(F.col("key").isNull(), row_count)).alias("rejected_rows"),
            F.sum(F.when(F.col("key").isNotNull(), row_count - 1)).alias(
                "superseded_rows"
            ),
            F.count("key").alias("kept_rows"),
        )
    )
    is_inferred = F.lit(False)
    if "status_cadastro" in silver_df.columns:
        is_inferred = F.col("status_cadastro") == CatalogueStatus.INFERRED
    silver_counts_df = silver_df.agg(
        F.count_if(is_inferred).alias("inferred_rows"),
        F.count("*").alias("silver_rows"),
    )
    counts_df = bronze_counts_df.unionByName(silver_counts_df, allowMissingColumns=True)
    totals = (money.zero_if_null(F.sum(name)).alias(name) for name in counts_df.columns)
    return counts_df.agg(F.lit(source).alias("table_name"), *totals)


def reconcile_revenue(tables: Tables) -> DataFrame:
    """Reconcile revenue, units and sales counts in the fact table and marts against silver."""

    def sum_measure(expr: str | None) -> Column:
        return (
            money.zero_if_null(F.sum(F.expr(expr)))
            if expr
            else F.lit(None).cast("bigint")
        )

    totals_df = union_all(
        tables[model].agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            money.total_revenue().alias("receita_total"),
            sum_measure(units_expr).alias("quantidade_total"),
            sum_measure(sales_expr).alias("total_vendas"),
        )
        for model, (units_expr, sales_expr) in _RECONCILED_MEASURES.items()
    )
    # Collect the five rows to attach the baseline to each without aggregating silver twice.
    is_baseline = F.col("model") == next(iter(_RECONCILED_MEASURES))
    comparison_df = totals_df.agg(
        F.collect_list(F.struct("*")).alias("five_models"),
        F.max(F.when(is_baseline, F.struct(*_TOTAL_COLUMNS))).alias("expected"),
    ).select(F.inline("five_models"), "expected")
    actual = F.struct(
        *(F.coalesce(name, f"expected.{name}").alias(name) for name in _TOTAL_COLUMNS)
    )
    return comparison_df.select(
        *totals_df.columns, (actual == F.col("expected")).alias("reconciled")
    )


def catalogue_backlog(
    missing_df: DataFrame, sales_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Summarize sales and price observations for each product in ``silver.missing_products``."""
    missing_df = checkpoint(missing_df)
    ids = KeySet(missing_df.select("id_produto"), missing_df.count())
    reference_dfs = [
        missing_df,
        ids.inside(sales_df).selectExpr(
            "id_produto", "data_da_venda AS day", "receita_total"
        ),
        ids.inside(prices_df).selectExpr(
            "id_produto", "data_da_coleta AS day", "preco_concorrente"
        ),
    ]
    return (
        union_all(reference_dfs)
        .groupBy("id_produto")
        .agg(
            F.sum("mentions").alias("raw_mentions"),
            F.count("receita_total").alias("total_vendas"),
            money.total_revenue().alias("receita_total"),
            F.count("preco_concorrente").alias("observations"),
            F.min("day").alias("first_seen"),
        )
    )
