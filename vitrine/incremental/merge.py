"""Upsert cleaned batches into stored tables, keeping the highest-precedence record per key."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.models import silver
from vitrine.models.catalog import SILVER, Tables
from vitrine.operators.dedup import Precedence
from vitrine.operators.joins import KeySet
from vitrine.operators.pruning import in_same_ranges, on_same_days
from vitrine.scratch import checkpoint_to_parquet
from vitrine.sources.change_table import SIGN, VERSION, ChangeTable

PRODUCT_CATALOGUE = "product_catalogue"
LATEST_PRICES = "latest_competitor_prices"


@dataclass(frozen=True)
class MergedTable:
    """A table maintained by upserting incoming batches.

    Attributes:
        sources: The raw input tables; the first determines this table's size.
        clean: Cleans a batch and deduplicates it to at most one row per key.
        reach: Builds a pruning predicate that matches every stored row a cleaned batch may replace.
        sort_by: The sort order within each file, which enables data skipping for that predicate.
    """

    sources: tuple[str, ...]
    clean: Callable[[Tables], DataFrame]
    precedence: Precedence
    reach: Callable[[DataFrame], Column] | None = None
    sort_by: tuple[str, ...] = ()

    def changes(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Run ``compute_upsert_changes`` on a cleaned batch, pruning stored rows where possible.

        Most incoming facts are inserts, so keys are joined first and full rows are shuffled only
        for keys present on both sides.
        """
        if not self.reach:
            return compute_upsert_changes(stored, incoming, self.precedence)
        key_cols = list(self.precedence.key)
        incoming = checkpoint_to_parquet(incoming, compression="zstd")
        stored = stored.where(self.reach(incoming))
        matched_keys = KeySet.of(
            stored.select(key_cols).join(
                incoming.select(key_cols), key_cols, "left_semi"
            )
        )
        updates = compute_upsert_changes(
            matched_keys.inside(stored), matched_keys.inside(incoming), self.precedence
        )
        return updates.unionByName(
            matched_keys.outside(incoming).withColumn(SIGN, F.lit(1))
        )


def _silver_merged_table(
    name: str, precedence: Precedence, *sources: str, **options: object
) -> MergedTable:
    return MergedTable(sources, SILVER[name].build, precedence, **options)


def _clean_sales(delivery: Tables) -> DataFrame:
    """Build silver sales, partitioned by the stored string id so bucketing needs no new shuffle."""
    records = silver.sale_records(delivery["bronze_vendas"])
    string_id = F.col("id_venda").cast("string")
    return silver.latest_sales(
        records.withColumn("id_venda", string_id), delivery.parameters
    )


MERGED_TABLES = {
    # A correction may change a sale's date, so prune by id only. Ids increase over time.
    "silver_vendas": MergedTable(
        ("vendas",),
        _clean_sales,
        silver.LATEST_SALE,
        reach=partial(in_same_ranges, column="id_venda"),
        sort_by=("data_da_venda", "id_venda"),
    ),
    "silver_clientes": _silver_merged_table(
        "silver_clientes", silver.LATEST_CUSTOMER, "clientes"
    ),
    "silver_produtos": _silver_merged_table(
        "silver_produtos",
        silver.LATEST_PRODUCT,
        "produtos",
        "vendas",
        "preco_competidores",
    ),
    "silver_preco_competidores": _silver_merged_table(
        "silver_preco_competidores",
        silver.LATEST_OBSERVATION,
        "preco_competidores",
        reach=partial(on_same_days, column="data_da_coleta"),
        sort_by=("data_da_coleta",),
    ),
    PRODUCT_CATALOGUE: MergedTable(
        ("produtos",), Tables.catalogue, silver.LATEST_PRODUCT
    ),
    LATEST_PRICES: MergedTable(
        ("preco_competidores",), Tables.latest_prices, silver.LATEST_COMPETITOR_PRICE
    ),
}


def compute_upsert_changes(
    stored: DataFrame, incoming: DataFrame, precedence: Precedence
) -> DataFrame:
    """Return new or higher-precedence incoming rows (sign 1) and the rows they replace (sign -1).

    Both inputs must have one row per key. Ties keep the stored row, so replaying a batch is
    idempotent.
    """
    key_cols = list(precedence.key)
    # Keys are never null. Marking them non-nullable stops Spark from adding a null filter to this
    # side of the join, which would prevent plan reuse and clean the batch a second time.
    incoming_keys = incoming.select(key_cols).fillna("")
    matched_df = stored.join(incoming_keys, key_cols, "left_semi").select(
        stored.columns
    )
    candidates = matched_df.withColumn(SIGN, F.lit(-1)).unionByName(
        incoming.withColumn(SIGN, F.lit(1))
    )
    window = Window.partitionBy(key_cols).orderBy(*precedence.order(), SIGN)
    incoming_ranks_first = (
        F.first(SIGN).over(window.rowsBetween(Window.unboundedPreceding, 0)) > 0
    )
    return (
        candidates.withColumn("wins", incoming_ranks_first).where("wins").drop("wins")
    )


def with_change_type(
    table: ChangeTable, since_version: int, **update_conditions: Column
) -> DataFrame:
    """Label each row of a merged table ``inserted``, ``updated`` or ``unchanged`` since a version.

    Args:
        update_conditions: Additional update labels, each mapped to a condition on the current row
            and its previous values in the ``before`` struct column.
    """
    current_df = table.read()
    value_cols = [name for name in current_df.columns if name not in table.key]
    # A key's earliest change is a removal if and only if the key already existed.
    earliest_change = F.min_by(
        F.struct(SIGN, *value_cols), F.struct(VERSION, SIGN)
    ).alias("before")
    changed_df = table.changes(since_version).groupBy(table.key).agg(earliest_change)
    sign = F.col(f"before.{SIGN}")
    change_type = F.when(sign.isNull(), "unchanged").when(sign > 0, "inserted")
    for label, condition in update_conditions.items():
        change_type = change_type.when(condition, label)
    return current_df.join(changed_df, table.key, "left").select(
        *current_df.columns, change_type.otherwise("updated").alias("change_type")
    )
