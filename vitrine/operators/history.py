"""Build slowly changing dimension (SCD) Type 2 validity periods from record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.dedup import Precedence, keep_latest
from vitrine.operators.ordered_groups import OrderedGroups


def validity_periods(
    df: DataFrame, precedence: Precedence, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the numbered versions of each key, each valid from its timestamp until the next.

    A record whose ``tracked_cols`` are unchanged does not start a new version. Records with a null
    timestamp are dropped. ``precedence`` breaks timestamp ties and must have a single-column key.
    """
    (key,), time_col = precedence.key, precedence.time
    deduplicated_df = keep_latest(df.dropna(subset=time_col), precedence.per_time())
    tracked_values = F.struct(*tracked_cols)
    return (
        OrderedGroups.of(
            deduplicated_df.select(key, time_col, *tracked_cols), key, time_col
        )
        .with_previous("previous", tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .with_number("version_number")
        .with_next("valid_to", F.col(time_col))
        .rows()
        .select(
            key,
            F.col("version_number").cast("int"),
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
