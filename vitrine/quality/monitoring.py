"""Source monitoring: freshness, drift, and the effects of normalization and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import money
from vitrine.models.silver import LATEST_SALE
from vitrine.operators.dedup import Precedence, keep_latest
from vitrine.operators.frames import union_all

TextNormalizer = Callable[[str], Column]


def measure_freshness(time_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the time range and date gaps of each table, given as a single timestamp column."""
    day, time = F.col("day"), F.col("time")
    days_since_prev = F.datediff(
        day, F.lag(day).over(Window.partitionBy("table_name").orderBy(day))
    )
    tagged_dfs = (
        time_dfs[name].toDF("time").withColumn("table_name", F.lit(name))
        for name in time_dfs
    )
    return (
        union_all(tagged_dfs)
        .groupBy("table_name", time.cast("date").alias("day"))
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            F.count("*").alias("rows"),
        )
        .withColumn("gap", days_since_prev - 1)
        .groupBy("table_name")
        .agg(
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            F.count(day).alias("days_with_rows"),
            money.zero_if_null(F.sum("gap")).alias("days_without_rows"),
            money.zero_if_null(F.max("gap")).alias("longest_gap_days"),
            money.zero_if_null(F.sum(F.when(day.isNull(), F.col("rows")))).alias(
                "undated_rows"
            ),
        )
    )


def measure_drift(
    before_df: DataFrame, after_df: DataFrame, bin_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute the total variation distance between two DataFrames for each column.

    The ``distance`` ranges from 0 to 1 and is reported with the bin whose share changed most.

    Args:
        bin_exprs: For each column, a string expression that assigns a row to a bin.
    """
    tagged_dfs = [
        before_df.withColumn("later", F.lit(False)),
        after_df.withColumn("later", F.lit(True)),
    ]
    row_counts = dict(union_all(tagged_dfs).groupBy("later").count().collect())
    share_before, share_after = (
        money.ratio(
            F.count_if(F.col("later") == is_later), F.lit(row_counts.get(is_later, 0))
        )
        for is_later in (False, True)
    )
    share_diff = F.abs(F.col("share_after") - F.col("share_before"))
    most_drifted_bin = F.min_by(
        F.struct("most_moved", "share_before", "share_after"),
        F.struct(-share_diff, "most_moved"),
    )
    return (
        union_all(tagged_dfs)
        .withColumns(dict(bin_exprs))
        .unpivot("later", list(bin_exprs), "column_name", "most_moved")
        .groupBy("column_name", "most_moved")
        .agg(share_before.alias("share_before"), share_after.alias("share_after"))
        .groupBy("column_name")
        .agg((F.sum(share_diff) / 2).alias("distance"), most_drifted_bin.alias("top"))
        .select("column_name", "distance", "top.*")
    )


def find_normalization_changes(
    df: DataFrame, normalizers: Mapping[str, TextNormalizer]
) -> DataFrame:
    """Return each raw value that normalization changes, with its cleaned value and row count."""
    column = F.col("column_name")
    cleaned = (
        F.when(column == name, normalize("raw_value"))
        for name, normalize in normalizers.items()
    )
    return (
        df.unpivot([], list(normalizers), "column_name", "raw_value")
        .groupBy(column, "raw_value")
        .agg(
            F.coalesce(*cleaned).alias("cleaned_value"), F.count("*").alias("n_records")
        )
        .where(~F.col("cleaned_value").eqNullSafe(F.col("raw_value")))
    )


def ties(
    versions_df: DataFrame, key_columns: Sequence[Column], time_column: str
) -> DataFrame:
    """Return the keys that need a tiebreaker because their latest versions conflict."""
    version_counts_df = (
        versions_df.distinct()
        .groupBy(
            F.concat_ws("|", *key_columns).alias("record_key"),
            F.col(time_column).alias("latest_time"),
        )
        .agg(F.count("*").alias("variants"))
    )
    return keep_latest(
        version_counts_df, Precedence(("record_key",), "latest_time")
    ).where("variants > 1")


def find_corrections(sales_df: DataFrame) -> DataFrame:
    """Return the sales whose latest version is newer than their first, with the differences."""
    time = F.col("data_venda")
    tiebreakers = LATEST_SALE.ties
    time_desc = F.expr("TIMESTAMP_NTZ '1970-01-01'") - time
    version = F.struct(time, *tiebreakers)
    first, latest = F.col("first"), F.col("kept")
    diffs = (
        F.when(first[name] != latest[name], name)
        for name in ("data_venda", *tiebreakers)
    )
    revenue_before = money.line_revenue(first["quantidade"], first["preco_unitario"])
    revenue_after = money.line_revenue(latest["quantidade"], latest["preco_unitario"])
    return (
        sales_df.groupBy("id_venda")
        .agg(
            F.min(version).alias("first"),
            F.min_by(version, F.struct(time_desc, *tiebreakers)).alias("kept"),
        )
        .where(first != latest)
        .select(
            F.col("id_venda").cast("string"),
            first["data_venda"].alias("first_time"),
            latest["data_venda"].alias("kept_time"),
            F.concat_ws(",", *diffs).alias("changed_columns"),
            (revenue_after - revenue_before)
            .cast(money.LINE_REVENUE)
            .alias("revenue_change"),
        )
    )
