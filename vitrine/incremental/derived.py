"""Incrementally update marts and alert tables from changes to their inputs.

Each update recomputes only the potentially affected rows, using the same functions as a full
build. Keys with no remaining rows are deleted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics import market
from vitrine.functions import money
from vitrine.incremental.merge import LATEST_PRICES, PRODUCT_CATALOGUE
from vitrine.models import marts
from vitrine.models.catalog import (
    CUSTOMER_MART,
    MARTS,
    PRICING_MART,
    SALES_MART,
    SILVER,
    Tables,
)
from vitrine.operators.frames import literal_table, union_all
from vitrine.operators.joins import KeySet
from vitrine.operators.pruning import distinct_days, is_in_dates
from vitrine.scratch import checkpoint
from vitrine.sources.change_table import SIGN

CUSTOMER_SEGMENTS = "customer_segments"
PRICE_ALERTS = "price_alerts"
UNDERCUT_SALES = "undercut_sales"

Changes = Mapping[str, DataFrame]


class Revision(NamedTuple):
    """Replacement ``rows`` for the given ``keys``, or for the whole table if ``keys`` is None."""

    rows: DataFrame
    keys: DataFrame | None = None


@dataclass(frozen=True)
class DerivedTable:
    """An incrementally maintained table derived from merged tables.

    Attributes:
        key: The columns that identify rows to replace; not necessarily unique.
        build: Builds the initial version from the current inputs.
        revise: Computes an update from the current inputs, their changes and the stored rows.
        bucket_by: Bucketing columns for a large table whose key would cause skew.
    """

    key: tuple[str, ...]
    inputs: tuple[str, ...]
    build: Callable[[Tables], DataFrame]
    revise: Callable[[Tables, Changes, DataFrame], Revision]
    bucket_by: tuple[str, ...] = ()


def get_affected_dates(changes: Changes) -> list[str]:
    """Return the distinct old and new dates of changed sales and price observations.

    The list stays small because it has at most one entry per calendar day.
    """
    date_dfs = (
        df.select(SILVER[name].date_column).toDF("day") for name, df in changes.items()
    )
    return distinct_days(union_all(date_dfs))


def _date_keyed_table(
    build: Callable[[Tables], DataFrame], *inputs: str, bucket_by: tuple[str, ...] = ()
) -> DerivedTable:
    """Define a table in which each ``data_venda`` depends only on input rows for that date."""

    def recompute_dates(
        tables: Tables, changes: Changes, stored: DataFrame
    ) -> Revision:
        dates = get_affected_dates(changes)
        filtered = {
            name: tables[name].where(is_in_dates(SILVER[name].date_column, dates))
            for name in inputs
        }
        keys = literal_table(tables.spark, zip(dates), "data_venda date")
        return Revision(build(tables.including(filtered)), keys)

    return DerivedTable(("data_venda",), inputs, build, recompute_dates, bucket_by)


def _update_customer_segments(
    tables: Tables, changes: Changes, stored: DataFrame
) -> Revision:
    """Apply changes to stored customer totals and reassign the affected customers' segments.

    Sums can be updated incrementally, but removing a sale on the first or last purchase date may
    invalidate that date. Only those customers are recomputed from sales history.
    """
    sales_changes = changes["silver_vendas"]
    if tables.parameters.data_referencia_cs is not None:
        sales_changes = sales_changes.where(
            F.col("data_da_venda") <= tables.parameters.data_referencia_cs
        )
    changed_customers = changes["silver_clientes"].select("id_cliente")
    totals = checkpoint(
        _apply_changes_to_totals(stored, union_all([sales_changes, changed_customers]))
    )
    recompute_keys = KeySet.of(totals.where("in_doubt").select("cliente_id"))
    sales_history = recompute_keys.inside(tables["gold_fct_vendas"], "id_cliente")
    recomputed_totals = marts.customer_totals(sales_history, tables.parameters)
    valid_totals = totals.where(~F.col("in_doubt") & (F.col("total_compras") > 0)).drop(
        "in_doubt"
    )
    updated_df = marts.segment_customers(
        valid_totals.unionByName(recomputed_totals),
        tables["gold_dim_clientes"],
        tables.parameters,
    )
    return Revision(updated_df, totals.select("cliente_id"))


def _apply_changes_to_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated totals per changed customer, flagging those whose dates need recomputing."""
    sale_date = F.col("data_da_venda")
    net_sales = F.col("net_sales")
    added_date = F.when(net_sales > 0, sale_date)
    removed_date = F.when(net_sales < 0, sale_date)
    deltas = (
        changes.groupBy(F.col("id_cliente").alias("cliente_id"), sale_date)
        .agg(
            F.sum(SIGN).alias("net_sales"),
            F.sum(_apply_sign("receita_total")).alias("net_revenue"),
        )
        .groupBy("cliente_id")
        .agg(
            money.zero_if_null(F.sum(net_sales)).alias("net_sales"),
            money.total_revenue("net_revenue").alias("net_revenue"),
            F.min(added_date).alias("first_gained"),
            F.max(added_date).alias("last_gained"),
            F.min(removed_date).alias("first_lost"),
            F.max(removed_date).alias("last_lost"),
        )
    )
    first_date = F.least("primeira_compra", "first_gained")
    last_date = F.greatest("ultima_compra", "last_gained")
    needs_recompute = (F.col("first_lost") <= first_date) | (
        F.col("last_lost") >= last_date
    )
    revenue = money.zero_if_null("receita_total") + F.col("net_revenue")
    return deltas.join(stored, "cliente_id", "left").select(
        "cliente_id",
        revenue.cast(money.TOTAL_REVENUE).alias("receita_total"),
        (money.zero_if_null("total_compras") + net_sales).alias("total_compras"),
        first_date.alias("primeira_compra"),
        last_date.alias("ultima_compra"),
        needs_recompute.eqNullSafe(True).alias("in_doubt"),
    )


def _update_customer_mart(
    tables: Tables, changes: Changes, stored: DataFrame
) -> Revision:
    """Update affected customers, then re-rank all, as one revenue change can shift every rank."""
    revision = _update_customer_segments(tables, changes, stored)
    unchanged_df = stored.drop("ranking_receita").join(
        revision.keys, "cliente_id", "left_anti"
    )
    return Revision(marts.rank_customers(unchanged_df.unionByName(revision.rows)))


def _update_pricing_mart(
    tables: Tables, changes: Changes, stored: DataFrame
) -> Revision:
    """Update the affected products without scanning sales history.

    Their competitor prices are re-aggregated because a minimum cannot be updated from deltas alone.
    """
    affected_products = KeySet.of(
        union_all(df.select("id_produto") for df in changes.values())
    )
    stored_totals = affected_products.inside(stored, "produto_id").select(
        "produto_id", "receita_total", "quantidade_total"
    )
    sales_deltas = changes["silver_vendas"].select(
        "id_produto", _apply_sign("receita_total"), _apply_sign("quantidade")
    )
    updated_df = marts.compare_products_to_market(
        affected_products.inside(tables["gold_dim_produtos"]),
        marts.market_totals(affected_products.inside(tables.daily_prices())),
        marts.product_totals(sales_deltas.union(stored_totals)),
    )
    return Revision(updated_df, affected_products.keys)


def _price_alerts(tables: Tables) -> DataFrame:
    return market.find_undercutting_prices(
        tables[LATEST_PRICES], tables[PRODUCT_CATALOGUE]
    )


def _update_price_alerts(
    tables: Tables, changes: Changes, stored: DataFrame
) -> Revision:
    affected_products = KeySet.of(
        union_all(df.select("id_produto") for df in changes.values())
    )
    filtered = tables.including(
        {name: affected_products.inside(tables[name]) for name in changes}
    )
    return Revision(_price_alerts(filtered), affected_products.keys)


def _undercut_sales(tables: Tables) -> DataFrame:
    return market.undercut_sales(
        tables["gold_fct_vendas"], tables["silver_preco_competidores"]
    )


def _apply_sign(column: str) -> Column:
    return (
        F.when(F.col(SIGN) > 0, F.col(column)).otherwise(-F.col(column)).alias(column)
    )


_CUSTOMER_INPUTS = ("silver_vendas", "silver_clientes")

DERIVED_TABLES = {
    SALES_MART: _date_keyed_table(MARTS[SALES_MART].build, "silver_vendas"),
    CUSTOMER_MART: DerivedTable(
        key=("cliente_id",),
        inputs=_CUSTOMER_INPUTS,
        build=MARTS[CUSTOMER_MART].build,
        revise=_update_customer_mart,
    ),
    PRICING_MART: DerivedTable(
        key=("produto_id",),
        inputs=("silver_produtos", "silver_vendas", "silver_preco_competidores"),
        build=MARTS[PRICING_MART].build,
        revise=_update_pricing_mart,
    ),
    # The customer mart without ranks, cheap enough to update after every micro-batch.
    CUSTOMER_SEGMENTS: DerivedTable(
        key=("cliente_id",),
        inputs=_CUSTOMER_INPUTS,
        build=Tables.buyers,
        revise=_update_customer_segments,
    ),
    PRICE_ALERTS: DerivedTable(
        key=("id_produto",),
        inputs=(LATEST_PRICES, PRODUCT_CATALOGUE),
        build=_price_alerts,
        revise=_update_price_alerts,
    ),
    UNDERCUT_SALES: _date_keyed_table(
        _undercut_sales,
        "silver_vendas",
        "silver_preco_competidores",
        bucket_by=("id_venda",),
    ),
}
