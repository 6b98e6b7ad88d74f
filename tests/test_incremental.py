"""A store must match a full rebuild, however its batches are split, replayed or interrupted."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_definition,
    physical_plan,
    collect_rows,
    write_sources,
)
from vitrine.errors import SettingsError, SourceError
from vitrine.incremental.derived import UNDERCUT_SALES
from vitrine.incremental.merge import MERGED_TABLES, compute_upsert_changes
from vitrine.incremental.store import Store
from vitrine.models import silver
from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import (
    CUSTOMER_MART,
    MARTS,
    PRICING_MART,
    SALES_MART,
    Tables,
)
from vitrine.operators.frames import literal_table
from vitrine.parameters import Parameters
from vitrine.sources.change_table import SIGN, ChangeTable
from vitrine.sources.files import (
    SUCCESS_MARKER,
    DELTA_SUFFIX,
    read_source,
    read_sources,
)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "the store")


def assert_equals_rebuild(store, folder, table_names):
    for name in table_names:
        assert_matches_definition(store[name].read(), f"grown_{name}", folder)


def test_batch_order_and_compaction_do_not_affect_results(spark, hostile, location):
    store = Store(spark, location, [SALES_MART], compact_after=2, bucket_bytes=2**12)
    initial_df = read_sources(spark, hostile, ["vendas"])["vendas"]
    at_midnight = F.hour("data_venda").eqNullSafe(0)
    store.apply(read_sources(spark, hostile, ["vendas"], DELTA_SUFFIX))
    for batch_df in (
        initial_df.where(at_midnight),
        initial_df.where(~at_midnight),
        initial_df,
    ):
        store.apply({"vendas": batch_df})

    assert_equals_rebuild(store, hostile, ["silver_vendas", SALES_MART])
    assert store["silver_vendas"].backlog() == 1
    assert len(store["silver_vendas"].obsolete_folders()) == 3


def test_correction_reassigns_sale_to_new_date_customer_and_product(
    spark, tmp_path, location
):
    folder = write_sources(
        tmp_path,
        vendas=[
            (1, "2024-01-01 10:00:00", 1, 10, "ecommerce", 1, "6000"),
            (2, "2024-01-05 10:00:00", 1, 10, "ecommerce", 1, "10"),
            (3, "2024-01-06 10:00:00", 3, 10, "ecommerce", 1, "1"),
        ],
        vendas_delta=[
            (1, "2024-01-02 11:00:00", 2, 11, "ecommerce", 1, "6000"),
            (3, "2024-01-06 12:00:00", 2, 10, "ecommerce", 1, "1"),
        ],
        preco_competidores=[(10, "alfa", "5", "2024-01-01 08:00:00")],
        preco_competidores_delta=[(10, " ALFA", "8", "2024-01-01 09:00:00")],
    )
    store = Store(spark, location)
    for suffix in ("", DELTA_SUFFIX):
        store.apply(read_sources(spark, folder, suffix=suffix))

    tables = store.tables()
    assert collect_rows(tables[SALES_MART], "dia_venda", "hora_venda") == [
        (2, 11),
        (5, 10),
        (6, 12),
    ]
    customer_cols = (
        "cliente_id",
        "primeira_compra",
        "segmento_cliente",
        "ranking_receita",
    )
    assert collect_rows(tables[CUSTOMER_MART], *customer_cols) == [
        ("1", date(2024, 1, 5), "REGULAR", 2),
        ("2", date(2024, 1, 2), "TOP_TIER", 1),
    ]
    pricing_cols = ("produto_id", "preco_minimo_concorrentes", "receita_total")
    assert collect_rows(tables[PRICING_MART], *pricing_cols) == [
        ("10", 8, 11),
        ("11", None, 6000),
    ]

    version = store.apply(read_sources(spark, folder, ["produtos"]))
    assert [name for name in MARTS if store[name].version() == version] == [
        PRICING_MART
    ]


def test_merge_does_not_shuffle_or_sort_bucketed_history(
    spark, configure, hostile, location
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    store = Store(spark, location, ["silver_vendas"], bucket_bytes=2**12)
    store.apply(read_sources(spark, hostile, ["vendas"]))
    incoming_df = silver.sales(read_source(spark, hostile, f"vendas{DELTA_SUFFIX}"))
    changes_df = compute_upsert_changes(
        store["silver_vendas"].read(), incoming_df, silver.LATEST_SALE
    )
    assert changes_df.collect()
    plan = physical_plan(changes_df)
    assert "Bucketed: true" in plan
    assert "ShuffledHashJoin LeftSemi" in plan


def count_scanned_rows(df, folder: str) -> int:
    """Return the number of rows scanned from ``folder`` when ``df`` was collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            matches_folder = folder in node.relation().location().rootPaths().toString()
            return matches_folder * node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("bucket_bytes", [2**20, 2**30], ids=["bucketed", "plain"])
def test_daily_batch_skips_most_history_but_still_updates_an_old_row(
    spark, location, bucket_bytes
):
    def make_batch(ids_df, hour):
        day_expr = "timestamp_ntz '2022-01-01' + make_dt_interval(int(id DIV 1000))"
        timestamp_expr = f"{day_expr} + INTERVAL {hour} HOURS"
        sale_exprs = (timestamp_expr, "1", "1", "'ecommerce'", "1", "5.0")
        sales_df = ids_df.selectExpr("1000000 + id", *sale_exprs).toDF(
            *COLUMNS["vendas"]
        )
        prices_df = ids_df.selectExpr("id % 1000", "'Alfa'", "5.0", timestamp_expr)
        return {
            "vendas": sales_df,
            "preco_competidores": prices_df.toDF(*COLUMNS["preco_competidores"]),
        }

    table_names = ["silver_vendas", "silver_preco_competidores"]
    store = Store(spark, location, table_names, bucket_bytes=bucket_bytes)
    store.apply(make_batch(spark.range(400_000, numPartitions=1), hour=1))
    incoming = Tables.of(
        spark, make_batch(spark.range(399_990, 401_000).union(spark.range(1)), hour=2)
    )
    for name in table_names:
        changes_df = MERGED_TABLES[name].changes(store[name].read(), incoming[name])
        assert Counter(row[SIGN] for row in changes_df.collect()) == {1: 1011, -1: 11}
        assert 0 < count_scanned_rows(changes_df, name) < 400_000 / 5


def test_peak_day_undercut_sales_are_distributed_across_all_buckets(spark, location):
    table = Store(spark, location, [UNDERCUT_SALES])[UNDERCUT_SALES]
    peak_df = spark.range(8000).selectExpr(
        "string(id) AS id_venda", "date '2024-11-29' AS data_venda"
    )
    table.write_snapshot(0, peak_df, buckets=8)
    sizes = [
        size for _, size in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1200


def test_change_table_retains_history_and_ignores_uncommitted_versions(spark, location):
    def make_df(*pairs):
        return literal_table(spark, pairs, "key string, value int")

    table = ChangeTable(spark, location, ["key"])
    with pytest.raises(SourceError, match="no committed version"):
        table.read()
    table.write_snapshot(0, make_df(("a", 0), ("b", 0)))
    table.replace_keys(1, make_df(("a", 0), ("b", 0)).select("key"), make_df(("a", 1)))
    table.replace_keys(2, make_df(("a", 0)).select("key"), make_df(("a", 99)))
    (Path(location) / "0000000002.changes" / SUCCESS_MARKER).unlink()
    assert (table.version(), collect_rows(table.read())) == (1, [("a", 1)])

    table.replace_keys(2, make_df(("a", 0)).select("key"), make_df(("a", 2)))
    assert collect_rows(table.read()) == [("a", 2)]
    assert collect_rows(table.read(as_of=0)) == [("a", 0), ("b", 0)]


def test_store_rejects_unknown_target_and_location_with_glob_characters(
    spark, location
):
    with pytest.raises(SettingsError, match="gold_dim_datas"):
        Store(spark, location, ["gold_dim_datas"])
    with pytest.raises(SettingsError, match="file pattern"):
        Store(spark, f"{location} [1]")


def test_store_rejects_changed_targets_or_parameters(spark, location):
    def apply_empty_batch(target: str, threshold: str) -> None:
        parameters = Parameters(segmentacao_vip_threshold=Decimal(threshold))
        Store(spark, location, [target], parameters).apply({})

    apply_empty_batch(CUSTOMER_MART, "9000")
    apply_empty_batch(CUSTOMER_MART, "9000.00")
    for changed_settings in [(CUSTOMER_MART, "9001"), (SALES_MART, "9000")]:
        with pytest.raises(SettingsError, match="other targets or parameters"):
            apply_empty_batch(*changed_settings)
