"""Tests for shuffle volume when merging an incoming batch into a fact table."""

from tests.support import collect_rows, collect_shuffle_sizes
from vitrine.incremental.merge import MERGED_TABLES, compute_upsert_changes
from vitrine.models import silver
from vitrine.models.bronze import COLUMNS
from vitrine.scratch import checkpoint_to_parquet


def test_shuffles_full_rows_only_for_conflicting_keys(spark, configure):
    def sales(start_id: int, end_id: int, hour: int):
        column_exprs = (
            f"timestamp_ntz '2024-01-01 {hour}:00:00'",
            "1",
            "1",
            "'ecommerce'",
            "1",
            "5.0",
        )
        raw_df = (
            spark.range(start_id, end_id)
            .selectExpr("id", *column_exprs)
            .toDF(*COLUMNS["vendas"])
        )
        return checkpoint_to_parquet(silver.sales(raw_df))

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    existing_df = sales(0, 1000, hour=10)
    incoming_df = sales(990, 2000, hour=11)
    changes_df = MERGED_TABLES["silver_vendas"].changes(existing_df, incoming_df)
    assert (
        max(
            row_count
            for column_count, row_count in collect_shuffle_sizes(changes_df)
            if column_count > 1
        )
        == 20
    )
    assert collect_rows(changes_df) == collect_rows(
        compute_upsert_changes(existing_df, incoming_df, silver.LATEST_SALE)
    )
