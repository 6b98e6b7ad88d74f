"""As-of join: match each fact to the record version in effect at the fact's timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.frames import union_all
from vitrine.operators.joins import KeySet, measured_lookup_join
from vitrine.operators.ordered_groups import OrderedGroups


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    short_history: int = 64,
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before the fact's timestamp.

    Keys and timestamps must not be null, and each key must have at most one version per timestamp.

    Most keys have few versions, so their facts are range-joined to the validity periods. That join
    compares every fact with every version of its key, so keys with more than ``short_history``
    versions are instead sorted together with their facts and forward-filled.
    """
    version_counts = versions.groupBy(key).count()
    hot_keys = KeySet.of(
        version_counts.where(F.col("count") > short_history).select(key)
    )
    join_columns = (key, fact_time, version_time)
    joined = _join_by_validity_period(
        hot_keys.outside(facts), hot_keys.outside(versions), *join_columns
    )
    if not hot_keys.size:
        return joined
    return joined.unionByName(
        _join_by_forward_fill(
            hot_keys.inside(facts), hot_keys.inside(versions), *join_columns
        )
    )


def _join_by_validity_period(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str
) -> DataFrame:
    next_version_time = F.lead(version_time).over(
        Window.partitionBy(key).orderBy(version_time)
    )
    event_time = F.col(fact_time)
    valid_to = F.col("_until")
    in_period = (event_time >= F.col(version_time)) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    periods = versions.withColumn("_until", next_version_time)
    return measured_lookup_join(facts, periods, key, condition=in_period).drop("_until")


def _join_by_forward_fill(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str
) -> DataFrame:
    version_struct = F.struct(*versions.drop(key).columns).alias("_version")
    timeline = union_all(
        [
            facts.withColumn("_time", F.col(fact_time)),
            versions.select(key, F.col(version_time).alias("_time"), version_struct),
        ]
    )
    # On equal timestamps the version sorts first (null tiebreaker); facts are distributed by hash.
    tiebreaker = F.when(F.col("_version").isNull(), F.xxhash64(*facts.columns))
    return (
        OrderedGroups.of(
            timeline.withColumn("_turn", tiebreaker), key, "_time", "_turn"
        )
        .with_previous("_in_force", F.col("_version"))
        .rows()
        .where(F.col("_version").isNull())
        .select(*facts.columns, "_in_force.*")
    )
