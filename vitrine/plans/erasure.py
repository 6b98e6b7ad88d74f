"""Erase the names (PII) of long-inactive customers from every stored warehouse layer."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.errors import ModelError, reported_as
from vitrine.functions.casts import to_key, to_wall_clock
from vitrine.functions.text import NOT_INFORMED
from vitrine.models.catalog import CUSTOMER_MART, MODELS
from vitrine.operators.coercion import coerce
from vitrine.operators.frames import union_all
from vitrine.operators.joins import KeySet, sized_lookup_join
from vitrine.sources.warehouse import RAW, Warehouse

_NAME, _INACTIVE = "nome_cliente", "_inactive"


class _PiiTable(NamedTuple):
    """A table with customer names: its schema, id column and replacement for erased names."""

    schema: str
    key: str = "id_cliente"
    erased: str | None = NOT_INFORMED


_PII_TABLES = {
    "clientes": _PiiTable(RAW, erased=None),
    "silver_clientes": _PiiTable("silver"),
    "gold_dim_clientes": _PiiTable("gold"),
    CUSTOMER_MART: _PiiTable(MODELS[CUSTOMER_MART].schema, "cliente_id"),
}


class Erasure:
    """Erases the names of customers with no record or valid sale on or after ``retention_date``.

    A raw record without an id is evaluated individually, and a buyer with no customer record is not
    considered inactive. Inactivity does not depend on names, so it is the same before, during and
    after an erasure.
    """

    def __init__(self, warehouse: Warehouse, retention_date: date) -> None:
        self._warehouse = warehouse
        self._retention_date = retention_date
        casts = {"id_cliente": to_key, "data_cadastro": to_wall_clock}
        customers_df = coerce(warehouse.table(RAW, "clientes"), casts).dropna(
            subset="id_cliente"
        )
        sales_df = warehouse.table("silver", "silver_vendas").select(
            "id_cliente", "data_da_venda"
        )
        activity_df = customers_df.select(
            "id_cliente", F.to_date("data_cadastro").alias("day")
        ).union(sales_df.where(F.col("data_da_venda") >= retention_date))
        recent_count = F.count_if(F.col("day") >= retention_date).alias("recent")
        inactive_df = (
            activity_df.groupBy("id_cliente").agg(recent_count).where("recent = 0")
        )
        self._inactive = KeySet.of(inactive_df.select("id_cliente"))

    def run(self) -> list[str]:
        """Rewrite each table containing inactive customers' names. Rerun to resume if interrupted.

        Returns:
            Folders of obsolete table versions written by earlier processes. They may still contain
            erased names, so the erasure is complete only once their owner has expired them.
            Obsolete versions written by this process are removed immediately.
        """
        obsolete_by_table = run_concurrently(
            self._warehouse.spark, _PII_TABLES, self._erase_from
        )
        return [folder for folders in obsolete_by_table.values() for folder in folders]

    def stored_names(self) -> DataFrame:
        """Return the ``model``, customer id, name and ``inactive`` flag of every PII table row."""
        return union_all(
            self._judged(table_name).select(
                F.lit(table_name).alias("model"),
                F.col("_customer").alias("id_cliente"),
                _NAME,
                F.col(_INACTIVE).alias("inactive"),
            )
            for table_name in _PII_TABLES
        )

    def _erase_from(self, table_name: str) -> list[str]:
        schema, _, replacement = _PII_TABLES[table_name]
        with reported_as(ModelError, f"cannot erase names from {table_name}"):
            redacted_name = F.when(F.col(_INACTIVE), replacement).otherwise(
                F.col(_NAME)
            )
            flagged_df = self._judged(table_name)
            if not flagged_df.where(~redacted_name.eqNullSafe(F.col(_NAME))).isEmpty():
                redacted_df = flagged_df.withColumn(_NAME, redacted_name).drop(
                    "_customer", _INACTIVE
                )
                self._warehouse.replace_table(schema, table_name, redacted_df)
            versions = self._warehouse.versions(schema, table_name)
            versions.remove_own_obsolete()
            return versions.obsolete()

    def _judged(self, table_name: str) -> DataFrame:
        """Read a stored table and add the normalised customer id and an inactive flag."""
        schema, key, _ = _PII_TABLES[table_name]
        df = self._warehouse.table(schema, table_name)
        is_expired = F.lit(False)
        customer_id = to_key(F.col(key), df.schema[key].dataType).value
        if schema == RAW:
            signup_time = to_wall_clock(
                F.col("data_cadastro"), df.schema["data_cadastro"].dataType
            )
            is_recent = F.to_date(signup_time.value) >= self._retention_date
            is_expired = customer_id.isNull() & ~is_recent.eqNullSafe(True)
        inactive_df = self._inactive.keys.toDF("_customer").withColumn(
            _INACTIVE, F.lit(True)
        )
        df = df.withColumn("_customer", customer_id)
        flagged_df = sized_lookup_join(
            df, inactive_df, self._inactive.size, "_customer"
        )
        return flagged_df.withColumn(_INACTIVE, F.coalesce(_INACTIVE, is_expired))
