"""Customer analytics: RFM scores, cohort retention, segment migration and duplicate detection.

Per-customer sales windows run on monthly totals, so partition size is bounded by the number of
months regardless of a customer's sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import dates, labels, money
from vitrine.functions.text import NOT_INFORMED
from vitrine.models.marts import customer_totals
from vitrine.operators.components import connected_components
from vitrine.operators.joins import measured_lookup_join
from vitrine.operators.near_text import one_edit_links
from vitrine.operators.ranking import exact_quantiles
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.scratch import checkpoint

# Segment assigned to customers before their first purchase.
NO_SEGMENT = "NONE"

_SCORE_LEVELS = 5


def compute_rfm_metrics(sales_df: DataFrame) -> DataFrame:
    """Return each customer's recency in days as of the latest sale, purchase count and revenue."""
    totals_df = checkpoint(customer_totals(sales_df).drop("primeira_compra"))
    (as_of_date,) = totals_df.agg(F.max("ultima_compra").cast("string")).first()
    recency = F.datediff(F.lit(as_of_date).cast("date"), "ultima_compra").alias(
        "recency_days"
    )
    return totals_df.select("cliente_id", recency, "total_compras", "receita_total")


def with_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add quintile scores from 1 (worst) to 5 (best) to the output of ``compute_rfm_metrics``.

    Only the four quintile cutoffs are needed. They are computed exactly from a histogram, so
    scoring is a comparison that does not shuffle the customer rows.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_compras"),
        "monetary_score": F.col("receita_total"),
    }
    cutoffs = exact_quantiles(rfm_df, metrics, _SCORE_LEVELS)
    return rfm_df.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs[name]),
                start=F.lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def compute_cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and revenue for each first-purchase cohort."""
    cohort_month = F.min("month").over(Window.partitionBy("id_cliente"))
    activity_df = (
        _monthly_revenue(sales_df)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            dates.calendar_month_diff("month", "cohort_month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money.total_revenue().alias("receita_total"),
        )
    )
    # Every cohort member is active in month 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        money.ratio("active_customers", cohort_size).alias("retention"),
        "receita_total",
    )


def compute_segment_migration(
    sales_df: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Count customers per month and segment transition, including unchanged segments.

    To avoid creating a row per customer for every inactive month, identical segment intervals are
    aggregated first and only their counts are exploded across the months they span.
    """
    window = Window.partitionBy("id_cliente").orderBy("month")
    running_revenue = F.sum("receita_total").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals_df = checkpoint(
        _monthly_revenue(sales_df)
        .withColumn("to_segment", labels.customer_segment(running_revenue, parameters))
        .select(
            "month",
            F.lead("month").over(window).alias("next_purchase"),
            F.lag("to_segment", default=NO_SEGMENT).over(window).alias("came_from"),
            "to_segment",
        )
        .groupBy("month", "next_purchase", "came_from", "to_segment")
        .count()
    )
    end_month = F.coalesce(
        "next_purchase", intervals_df.agg(F.add_months(F.max("month"), 1)).scalar()
    )
    from_segment = F.when(F.col("later") == 0, F.col("came_from")).otherwise(
        F.col("to_segment")
    )
    return (
        intervals_df.withColumn("length", dates.calendar_month_diff(end_month, "month"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumns(
            {
                "report_month": F.add_months("month", "later"),
                "from_segment": from_segment,
            }
        )
        .groupBy("report_month", "from_segment", "to_segment")
        .agg(F.sum("count").alias("total_clientes"))
    )


def find_duplicate_groups(customers_df: DataFrame) -> DataFrame:
    """Assign each customer to a group of IDs that likely belong to the same person.

    Two customers match if they share a state and their names have a case-insensitive edit distance
    of at most one. Groups are the connected components of these matches. Customers with a missing
    name or state are never matched.
    """
    is_matchable = (F.col("nome_cliente") != NOT_INFORMED) & (
        F.col("estado") != NOT_INFORMED
    )
    name = F.when(is_matchable, F.lower("nome_cliente")).alias("text")
    keys_df = checkpoint(
        customers_df.select("id_cliente", F.col("estado").alias("scope"), name)
    )
    # Collapse all customers with the same state and name into a single node.
    nodes_df = checkpoint(
        keys_df.dropna(subset="text")
        .groupBy("scope", "text")
        .agg(F.min("id_cliente").alias("node"), F.count("*").alias("size"))
    )
    components_df = connected_components(
        nodes_df, one_edit_links(nodes_df.drop("size"))
    )
    duplicates_df = components_df.where(F.col("component_size") > 1).drop(
        "node", "size"
    )
    return measured_lookup_join(keys_df, duplicates_df, ["scope", "text"]).select(
        "id_cliente",
        F.coalesce("component", "id_cliente").alias("group_id"),
        F.coalesce("component_size", F.lit(1)).alias("group_size"),
    )


def segment_merged_customers(
    groups_df: DataFrame, totals_df: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Merge and segment each ``find_duplicate_groups`` group with purchases under multiple IDs."""
    merged_df = (
        totals_df.join(
            groups_df.where("group_size > 1"),
            F.col("cliente_id") == F.col("id_cliente"),
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("buying_ids"),
            F.sum("total_compras").alias("total_compras"),
            money.total_revenue().alias("receita_total"),
            labels.customer_segment(F.max("receita_total"), parameters).alias(
                "best_own_segment"
            ),
            labels.customer_segment(F.sum("receita_total"), parameters).alias(
                "merged_segment"
            ),
        )
    )
    return merged_df.where("buying_ids > 1")


def compute_repeat_purchase_curve(sales_df: DataFrame) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by week since first purchase.

    Uses the Kaplan-Meier estimator, so recent customers are right-censored and count only for the
    weeks observed. A simple ratio would treat those who have not had time to return as churned.
    """
    sale_date = F.col("data_venda")
    week = F.col("week")
    customer_window = Window.partitionBy("id_cliente").orderBy(sale_date)
    customers_df = checkpoint(
        sales_df.select("id_cliente", sale_date)
        .distinct()
        .withColumn("visit", F.row_number().over(customer_window))
        .groupBy("id_cliente")
        .agg(
            F.min(sale_date),
            F.min(F.when(F.col("visit") == 2, sale_date)),
            F.max(sale_date),
        )
        .toDF("id_cliente", "first", "second", "last")
    )
    observed_until = F.coalesce("second", customers_df.agg(F.max("last")).scalar())
    # Unpartitioned windows are safe here because they run on one aggregated row per week.
    ascending_window, descending_window = (
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        for order in (week, -week)
    )
    weekly_survival = 1 - money.ratio("returned", "waiting")
    return (
        customers_df.withColumn(
            "week", F.floor(F.datediff(observed_until, "first") / 7).cast("int")
        )
        .groupBy(week)
        .agg(F.count("*").alias("leaving"), F.count("second").alias("returned"))
        .select(
            week, F.sum("leaving").over(descending_window).alias("waiting"), "returned"
        )
        .withColumn(
            "returned_share", 1 - F.product(weekly_survival).over(ascending_window)
        )
    )


def _monthly_revenue(sales_df: DataFrame) -> DataFrame:
    month = dates.month_start("data_venda").alias("month")
    return sales_df.groupBy("id_cliente", month).agg(
        money.total_revenue().alias("receita_total")
    )
