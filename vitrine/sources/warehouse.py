"""Published tables and views, backed by Parquet folders and registered in the session catalog."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.errors import SettingsError, SourceError
from vitrine.scratch import ensure_checkpoint_dir, generate_unique_name
from vitrine.sources import files
from vitrine.sources.table_versions import TableVersions

RAW = "raw"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<location>/<schema>/<name>`` and named ``<prefix>_<schema>.<name>``.

    A table is replaced by writing a new version alongside it and then updating the catalog, so it
    stays readable during the write and after a failed one.

    Attributes:
        prefix: Namespace prefix that isolates warehouses sharing a catalog. May be empty.
        partition_by_date: Partition the large tables by date to enable partition pruning. It costs
            a shuffle per table and pays off once a day's data fills whole files.
        run_id: Identifies one build, such as a delivery date. Tables this run has already written
            from the same files and settings are skipped, so a restart resumes.
    """

    spark: SparkSession
    location: str
    prefix: str = ""
    partition_by_date: bool = False
    run_id: str | None = None

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield an empty warehouse in the shared scratch directory, for a one-off build.

        Its namespaces are dropped on exit. DataFrames obtained before then remain usable.
        """
        prefix = generate_unique_name("warehouse")
        try:
            yield cls(spark, f"{ensure_checkpoint_dir(spark)}/{prefix}", prefix)
        finally:
            for (namespace,) in spark.sql(
                f"SHOW NAMESPACES LIKE '{prefix}_*'"
            ).collect():
                spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

    @cached_property
    def root(self) -> str:
        """The fully qualified path of the warehouse."""
        return files.resolve_absolute_location(self.spark, self.location)

    def namespace(self, schema: str) -> str:
        """Return the catalog namespace of a schema."""
        return _validate_identifier(
            f"{self.prefix}_{schema}" if self.prefix else schema
        )

    def qualified(self, schema: str, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self.namespace(schema)}.{_validate_identifier(name)}"

    def versions(self, schema: str, name: str) -> TableVersions:
        """Return the stored versions of a table."""
        return TableVersions(
            self.spark,
            f"{self.root}/{_validate_identifier(schema)}/{_validate_identifier(name)}",
        )

    def obsolete_folders(self) -> list[str]:
        """List all tables' superseded versions and failed writes, for a retention job to expire."""
        return [
            folder
            for schema in files.list_entries(self.spark, self.root)
            for name in files.list_entries(self.spark, f"{self.root}/{schema}")
            for folder in self.versions(schema, name).obsolete()
        ]

    def origin(self, input_dfs: Iterable[DataFrame], *settings: object) -> str | None:
        """Return a digest of the run ID, settings and input files, or ``None`` without a run ID."""
        if not self.run_id:
            return None
        parts = [
            self.run_id,
            self.partition_by_date,
            *settings,
            *map(files.fingerprint, input_dfs),
        ]
        return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]

    def table(self, schema: str, name: str) -> DataFrame:
        """Read a published table or view.

        Without a metastore, catalog entries last only for the session, so a missing table is
        re-registered from its latest committed version.

        Raises:
            SourceError: The table has no committed version.
        """
        qualified_name = self.qualified(schema, name)
        if not self.spark.catalog.tableExists(qualified_name):
            if not (folder := self.versions(schema, name).current()):
                raise SourceError(
                    f"table {qualified_name} is not published in {self.location}"
                )
            self._register(schema, name, folder)
        return self.spark.table(qualified_name)

    def replace_table(
        self,
        schema: str,
        name: str,
        df: DataFrame,
        date_column: str | None = None,
        input_digest: str | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema with ``df`` and return the published table.

        Args:
            input_digest: The digest from ``origin``, which lets a restart skip a completed write.
        """
        qualified_name = self.qualified(schema, name)
        partition_by = date_column if self.partition_by_date else None
        folder = self.versions(schema, name).publish(df, partition_by, input_digest)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self._register(
            schema, name, folder, None if partition_by else df.schema.toNullable()
        )
        return self.spark.table(qualified_name)

    def attach_table(self, schema: str, name: str, path: str) -> None:
        """Register Parquet files as an external table. The files are never modified or deleted.

        This only creates a catalog entry, so without a metastore it lasts only for the session.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(schema, name)}")
        self._register(schema, name, files.resolve_absolute_location(self.spark, path))

    def replace_view(
        self, schema: str, name: str, raw_table: str, columns: Sequence[str]
    ) -> DataFrame:
        """Create or replace a view over selected columns of a raw table, with type evolution."""
        self.table(RAW, raw_table)
        self._create_namespace(schema)
        qualified_name = self.qualified(schema, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} WITH SCHEMA TYPE EVOLUTION AS "
            f"SELECT {', '.join(map(_validate_identifier, columns))} FROM {self.qualified(RAW, raw_table)}"
        )
        return self.spark.table(qualified_name)

    def _create_namespace(self, schema: str) -> None:
        # Dropping a namespace deletes its folder, so use an empty one separate from the table data.
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(schema)} "
            f"LOCATION {quote_sql_string(f'{self.root}/_namespaces/{schema}')}"
        )

    def _register(
        self,
        schema: str,
        name: str,
        path: str,
        unpartitioned_schema: StructType | None = None,
    ) -> None:
        """Register a folder as a catalog table, inferring its schema unless one is given."""
        self._create_namespace(schema)
        qualified_name = self.qualified(schema, name)
        columns_ddl = (
            f"({unpartitioned_schema.toDDL()})" if unpartitioned_schema else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} {columns_ddl} "
            f"USING parquet LOCATION {quote_sql_string(path)}"
        )
        if not unpartitioned_schema and files.has_marker(self.spark, path, "*=*"):
            self.spark.catalog.recoverPartitions(qualified_name)


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_or_create_warehouse(
    spark: SparkSession, warehouse: Warehouse | None
) -> AbstractContextManager[Warehouse]:
    """Return a context manager that yields ``warehouse``, or a scratch one if it is ``None``."""
    return nullcontext(warehouse) if warehouse else Warehouse.scratch(spark)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise SettingsError(f"{name!r} is not a usable name: use letters, digits and _")
    return name
