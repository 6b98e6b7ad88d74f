"""Tests for shuffle behaviour when reading and aggregating an updated price history."""

from tests.support import collect_rows, collect_shuffle_sizes
from vitrine.models.marts import market_totals
from vitrine.sources.change_table import ChangeTable


def test_read_after_small_upserts_does_not_shuffle(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = ChangeTable(spark, str(tmp_path), ["id"])
    table.write_snapshot(0, spark.range(1000).selectExpr("id", "0 AS price"))
    for version, keys_df in [(1, spark.range(10)), (2, spark.range(3))]:
        table.replace_keys(
            version, keys_df, keys_df.selectExpr("id", f"{version} AS price")
        )
    assert collect_shuffle_sizes(table.read()) == []
    assert collect_rows(table.read().groupBy("price").count()) == [
        (0, 990),
        (1, 7),
        (2, 3),
    ]


def test_market_totals_shuffle_one_row_per_product_per_task(spark):
    prices_df = spark.range(100, numPartitions=2).selectExpr(
        "id % 2 AS id_produto",
        "string(id % 5) AS concorrente_key",
        "1 AS preco_concorrente",
    )
    totals_df = market_totals(prices_df)
    assert [row_count for _, row_count in collect_shuffle_sizes(totals_df)] == [4]
    assert collect_rows(totals_df) == [(0, 50, 50, 1, 1, 5), (1, 50, 50, 1, 1, 5)]
