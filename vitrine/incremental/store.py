"""A store of versioned tables that are updated incrementally with each batch."""

import hashlib
import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitrine.concurrency import run_concurrently
from vitrine.errors import ModelError, SettingsError, reported_as
from vitrine.incremental.derived import DERIVED_TABLES
from vitrine.incremental.merge import MERGED_TABLES
from vitrine.models.catalog import MARTS, Tables
from vitrine.operators.frames import literal_table
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.scratch import generate_scratch_path
from vitrine.sources.change_table import ChangeTable
from vitrine.sources.files import (
    SOURCE_SCHEMAS,
    has_marker,
    write_marker,
    estimate_scan_bytes,
)

log = logging.getLogger(__name__)


class Store:
    """Change tables under ``location`` that always match a full rebuild from all applied batches.

    Merges are idempotent, and each derived table is refreshed from its own last version. After a
    failure at any point, reapplying the same batch recovers every table without duplicating rows.

    Args:
        targets: The tables to maintain, from ``MERGED_TABLES`` and ``DERIVED_TABLES``. Their inputs
            are included automatically.
        parameters: Must stay the same for the life of the store, as must ``targets``.
        compact_after: The number of versions after which a table is compacted into one snapshot.
        bucket_bytes: The target bucket size. Larger snapshots are bucketed by key, so that a merge
            shuffles only the incoming batch and never the existing data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        targets: Collection[str] = tuple(MARTS),
        parameters: Parameters = DEFAULTS,
        compact_after: int = 50,
        bucket_bytes: int = 256 * 2**20,
    ) -> None:
        if unknown := sorted(
            set(targets) - MERGED_TABLES.keys() - DERIVED_TABLES.keys()
        ):
            raise SettingsError(f"cannot maintain: {', '.join(unknown)}")
        self.spark = spark
        self.location = location
        self._parameters = parameters
        self._compact_after = compact_after
        self._bucket_bytes = bucket_bytes
        self._derived = [name for name in DERIVED_TABLES if name in targets]
        inputs = {
            table for name in self._derived for table in DERIVED_TABLES[name].inputs
        }
        self._merged = [
            name for name in MERGED_TABLES if name in targets or name in inputs
        ]
        self._tables = {
            name: self._open(name) for name in (*self._merged, *self._derived)
        }

    @classmethod
    def scratch(cls, spark: SparkSession, *targets: str) -> "Store":
        """Create an empty store in the shared scratch directory for a one-off run."""
        return cls(spark, generate_scratch_path(spark, "store"), targets)

    def __getitem__(self, name: str) -> ChangeTable:
        return self._tables[name]

    def tables(self) -> Tables:
        """Return the current tables for reporting. Dimensions and facts are derived from silver."""
        readers = {name: self[name].read for name in self._versions()}
        return Tables(self.spark, readers, self._parameters)

    def apply(self, batch: Mapping[str, DataFrame]) -> int:
        """Merge raw rows from any of the four sources, then refresh the downstream tables.

        Returns:
            The version under which the changes were committed.

        Raises:
            SettingsError: The store was initialized with different targets or parameters.
            ModelError: A table could not be updated. It remains at its previous version.
        """
        self._require_same_setup()
        version = max(self._versions().values(), default=-1) + 1
        empty_sources = {
            name: partial(_empty_source, self.spark, name) for name in SOURCE_SCHEMAS
        }
        batch_tables = Tables(self.spark, empty_sources, self._parameters).including(
            batch
        )
        to_merge = [
            name for name in self._merged if batch.keys() & MERGED_TABLES[name].sources
        ]
        run_concurrently(
            self.spark, to_merge, partial(self._merge, batch_tables, version)
        )

        stale = self._behind()
        run_concurrently(
            self.spark, stale, partial(self._derive, self.tables(), version)
        )

        to_compact = [
            name
            for name in to_merge + stale
            if self[name].backlog() >= self._compact_after
        ]
        run_concurrently(self.spark, to_compact, self._compact)
        log.info(
            "committed version %d of: %s",
            version,
            ", ".join(to_merge + stale) or "no table",
        )
        return version

    def compact(self) -> list[str]:
        """Compact each table into one snapshot, so that changes are no longer merged on read.

        Returns:
            The obsolete folders, for a retention job to expire.
        """
        # Finish any interrupted update first, since it still needs the change history.
        self.apply({})
        table_names = list(self._versions())
        run_concurrently(self.spark, table_names, self._compact)
        return [
            folder for name in table_names for folder in self[name].obsolete_folders()
        ]

    def _compact(self, name: str) -> None:
        table = self[name]
        if table.backlog():
            table.write_snapshot(
                table.version(), table.read(), self._buckets(table.stored_bytes())
            )

    def _behind(self) -> list[str]:
        """List stale derived tables: all inputs exist and at least one has a newer version."""
        versions = self._versions()

        def is_stale(name: str) -> bool:
            input_versions = [
                versions.get(table) for table in DERIVED_TABLES[name].inputs
            ]
            return None not in input_versions and max(input_versions) > versions.get(
                name, -1
            )

        return list(filter(is_stale, self._derived))

    def _require_same_setup(self) -> None:
        """Reject configuration changes, since unaffected rows would still reflect the old one."""
        values = (
            v.normalize() if isinstance(v, Decimal) else v
            for v in astuple(self._parameters)
        )
        config = repr([*self._tables, *values])
        marker = f"_SETUP_{hashlib.sha256(config.encode()).hexdigest()[:16]}"
        if has_marker(self.spark, self.location, marker):
            return
        if has_marker(self.spark, self.location, "_SETUP_*"):
            raise SettingsError(
                f"store {self.location} was begun with other targets or parameters"
            )
        write_marker(self.spark, self.location, marker)

    def _open(self, name: str) -> ChangeTable:
        location = f"{self.location}/{name}"
        if name in DERIVED_TABLES:
            spec = DERIVED_TABLES[name]
            return ChangeTable(self.spark, location, spec.key, bucket_by=spec.bucket_by)
        return ChangeTable(
            self.spark,
            location,
            MERGED_TABLES[name].precedence.key,
            MERGED_TABLES[name].sort_by,
        )

    def _versions(self) -> dict[str, int]:
        versions = {name: table.version() for name, table in self._tables.items()}
        return {
            name: version for name, version in versions.items() if version is not None
        }

    def _merge(self, batch_tables: Tables, version: int, name: str) -> None:
        table, spec = self[name], MERGED_TABLES[name]
        with reported_as(ModelError, f"cannot merge into {name}"):
            cleaned_df = spec.clean(batch_tables)
            if table.version() is None:
                size_bytes = estimate_scan_bytes(batch_tables[spec.sources[0]])
                table.write_snapshot(version, cleaned_df, self._buckets(size_bytes))
            else:
                table.write_changes(version, spec.changes(table.read(), cleaned_df))

    def _derive(self, tables: Tables, version: int, name: str) -> None:
        table, spec = self[name], DERIVED_TABLES[name]
        with reported_as(ModelError, f"cannot update {name}"):
            last_version = table.version()
            if last_version is None:
                df, keys = spec.build(tables), None
            else:
                changes = {
                    source: self[source].changes(after=last_version)
                    for source in spec.inputs
                }
                df, keys = spec.revise(tables, changes, table.read())
            if keys is None:
                table.write_snapshot(version, df)
            else:
                table.replace_keys(version, keys, df)

    def _buckets(self, size_bytes: int) -> int:
        """Return the bucket count: 0 for a small table, else enough to keep join parallelism."""
        if size_bytes <= self._bucket_bytes:
            return 0
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(
            max(size_bytes // self._bucket_bytes, shuffle_partitions), max_buckets
        )


def _empty_source(spark: SparkSession, source: str) -> DataFrame:
    return literal_table(spark, [], SOURCE_SCHEMAS[source]).limit(0)
