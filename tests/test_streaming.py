"""Tests that streams do not drop, duplicate or misorder rows after late files or restarts."""

import os
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.deliveries import generate_adversarial_deliveries
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    write_table,
)
from vitrine.errors import JobError, SettingsError
from vitrine.incremental.derived import PRICE_ALERTS, UNDERCUT_SALES
from vitrine.incremental.store import Store
from vitrine.models.catalog import SALES_MART
from vitrine.sources.change_table import ChangeTable
from vitrine.sources.files import read_source, read_sources
from vitrine.streaming.inbox import Inbox
from vitrine.streaming.jobs import start_upsert_stream, land


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a new file in a source's inbox and returns the inbox."""
    file_ids = count()

    def write_inbox_file(
        source: str, rows: list[tuple], mtime: int | None = None
    ) -> Inbox:
        path = tmp_path / "inbox" / source / f"{next(file_ids)}.parquet"
        write_table(path, source, rows)
        if mtime is not None:
            os.utime(path, (mtime, mtime))
        return Inbox(source, str(path.parent), files_per_batch=1)

    return write_inbox_file


def test_ingestion_resumes_without_duplicates_and_accepts_old_files(
    spark, tmp_path, arrive, hostile
):
    sales = generate_adversarial_deliveries()["vendas"]
    raw_dir = str(tmp_path / "raw")
    arrive("vendas", sales[:500])
    land(spark, arrive("vendas", sales[500:900]), raw_dir).awaitTermination()
    # Simulate a crash after the last batch was written but before it was committed.
    for commit_file in (tmp_path / "raw").glob("**/commits/*1*"):
        commit_file.unlink()
    land(spark, arrive("vendas", sales[900:], mtime=10**9), raw_dir).awaitTermination()

    actual_df, expected_df = (
        read_source(spark, path, "vendas") for path in (raw_dir, hostile)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_upsert_stream_resumes_after_partially_applied_batch(
    spark, tmp_path, arrive, hostile, monkeypatch
):
    sales = generate_adversarial_deliveries()["vendas"]
    arrive("vendas", sales[0::3])
    inbox = arrive("vendas", sales[1::3])

    def run_stream() -> Store:
        store = Store(spark, str(tmp_path / "store"), [SALES_MART])
        start_upsert_stream([inbox], store).awaitTermination()
        return store

    def raise_storage_error(*args):
        raise JobError("storage is unavailable")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=SALES_MART
    ):
        patch.setattr(ChangeTable, "replace_keys", raise_storage_error)
        run_stream()
    arrive("vendas", sales[2::3])

    store = run_stream()
    for name in ("silver_vendas", SALES_MART):
        assert_matches_definition(store[name].read(), name, hostile)


def test_newer_price_closes_alert_and_late_price_does_not_reopen_it(
    spark, arrive, example
):
    store = Store.scratch(spark, PRICE_ALERTS)
    store.apply(read_sources(spark, example, ["produtos"]))

    def upsert_and_get_alerts(price: str, day: str) -> list[tuple]:
        start_upsert_stream(
            [arrive("preco_competidores", [(10, "alfa", price, day)])], store
        ).awaitTermination()
        return collect_rows(store[PRICE_ALERTS].read(), "nome_concorrente", "gap_pct")

    assert upsert_and_get_alerts("800", "2024-01-02") == [("Alfa", 25)]
    assert upsert_and_get_alerts("1000", "2024-01-03") == []
    assert upsert_and_get_alerts("500", "2024-01-01") == []


def test_undercut_sales_match_in_any_arrival_order_and_retract_on_correction(
    spark, arrive
):
    store = Store.scratch(spark, UNDERCUT_SALES)

    def upsert_and_get_matches(sales: list[tuple], prices: list[tuple]) -> list[tuple]:
        sales = [
            (sale_id, timestamp, 1, 10, "ecommerce", 1, "10")
            for sale_id, timestamp in sales
        ]
        prices = [(10, "alfa", price, timestamp) for price, timestamp in prices]
        inboxes = [arrive("vendas", sales), arrive("preco_competidores", prices)]
        start_upsert_stream(inboxes, store).awaitTermination()
        return collect_rows(store[UNDERCUT_SALES].read(), "id_venda", "lowest_price")

    assert upsert_and_get_matches([(1, "2024-01-01")], [("8", "2024-01-02")]) == []
    assert upsert_and_get_matches([(2, "2024-01-02")], [("9", "2024-01-01")]) == [
        ("1", 9),
        ("2", 8),
    ]
    assert (
        upsert_and_get_matches([(1, "2024-01-09")], [("10", "2024-01-02 18:00:00")])
        == []
    )


def test_single_file_is_replayed_in_multiple_micro_batches(spark, tmp_path, hostile):
    query = land(spark, Inbox.replaying(spark, hostile, "vendas"), str(tmp_path))
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


def test_inbox_rejects_unknown_source():
    with pytest.raises(SettingsError, match="unknown source pedidos"):
        Inbox("pedidos", "anywhere")
