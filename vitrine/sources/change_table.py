"""A merge-on-read Parquet table, stored as a snapshot plus appended change sets.

Rewriting a table in place costs its full size and can be interrupted halfway. Here every version
is a new folder that becomes visible only once Spark commits it, so an update writes only its
changes, a failure leaves the previous version intact, and earlier versions stay readable::

    0000000000.snapshot/   all rows
    0000000001.changes/    rows added (sign 1) and the rows or keys they replace (sign -1)

There must be only one writer at a time. Nothing is ever deleted; see ``obsolete_folders``.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vitrine.errors import SourceError
from vitrine.operators.frames import union_all
from vitrine.operators.joins import fits_broadcast
from vitrine.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    resolve_absolute_location,
    list_committed_folders,
    estimate_scan_bytes,
)
from vitrine.sources.warehouse import quote_sql_string

SIGN = "_sign"
VERSION = "_version"

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# A Parquet page is the smallest unit a filter can skip, so use a tenth of the default row limit.
_WRITE_OPTIONS = {
    **SUCCESS_MARKER_OPTIONS,
    **COMPACT_PARQUET_OPTIONS,
    "parquet.page.row.count.limit": "2000",
}


class _Folder(NamedTuple):
    version: int
    kind: str
    buckets: int = 0

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        version, kind, *buckets = name.split(".")
        return cls(int(version), kind, *map(int, buckets))

    def __str__(self) -> str:
        return f"{self.version:010d}.{self.kind}" + (
            f".{self.buckets}" if self.buckets else ""
        )


class ChangeTable:
    """A versioned table stored at ``location``, whose rows are upserted by ``key``.

    Args:
        sort_by: Columns to sort each file by, enabling data skipping for filters on them.
        bucket_by: Bucketing columns. Defaults to the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = resolve_absolute_location(spark, location)
        self.key = list(key)
        self._sort_by = list(sort_by)
        self._bucket_by = list(bucket_by or key)
        self._schema: StructType | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if nothing has been committed."""
        return max((folder.version for folder in self._folders()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest."""
        snapshot, change_folders = self._needed(as_of)
        snapshot_df = self._read_snapshot(snapshot)
        if not change_folders:
            return snapshot_df
        changes_df = self._read_changes(change_folders)
        removed_df = (
            changes_df.where(F.col(SIGN) < 0)
            .select(*self.key, VERSION)
            .alias("removed")
        )
        # Spark would estimate the size of these few keys from all changes and shuffle the table.
        if fits_broadcast(removed_df.count()):
            removed_df = F.broadcast(removed_df)
        added_df = changes_df.where(F.col(SIGN) > 0).alias("added")
        if len(change_folders) > 1:
            key_conditions = [
                F.col(f"added.{name}") == F.col(f"removed.{name}") for name in self.key
            ]
            is_removed_later = F.col(f"removed.{VERSION}") > F.col(f"added.{VERSION}")
            added_df = added_df.join(
                removed_df, [*key_conditions, is_removed_later], "left_anti"
            )
        unchanged_df = snapshot_df.join(removed_df, self.key, "left_anti")
        return unchanged_df.select(snapshot_df.columns).union(
            added_df.select(snapshot_df.columns)
        )

    def changes(self, after: int) -> DataFrame:
        """Return rows added and removed after a version, with their ``SIGN`` and ``VERSION``."""
        return self._read_changes(_get_change_folders_after(self._folders(), after))

    def write_changes(self, version: int, changes_df: DataFrame) -> None:
        """Commit a change set. A row with sign -1 deletes its key's rows from earlier versions."""
        versioned_df = self._sorted(
            changes_df.withColumn(VERSION, F.lit(version).cast("bigint"))
        )
        self._write(versioned_df, _Folder(version, _CHANGES))

    def replace_keys(self, version: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Commit a version that deletes all rows matching ``keys_df`` and inserts ``df``."""
        signed_dfs = [
            df.withColumn(SIGN, F.lit(1)),
            keys_df.toDF(*self.key).withColumn(SIGN, F.lit(-1)),
        ]
        self.write_changes(version, union_all(signed_dfs))

    def write_snapshot(self, version: int, df: DataFrame, buckets: int = 0) -> None:
        """Commit ``df`` as a full snapshot of the table.

        Args:
            buckets: Bucket count, or 0 for none. Joins on the bucket columns avoid a table shuffle.
        """
        folder = _Folder(version, _SNAPSHOT, buckets)
        if buckets:
            repartitioned_df = df.repartition(buckets, *self._bucket_by)
            writer = repartitioned_df.write.bucketBy(buckets, self._bucket_by)
            writer.sortBy(self._sort_by or self.key).options(
                **_WRITE_OPTIONS
            ).saveAsTable(
                self._catalog_name(folder),
                "parquet",
                "overwrite",
                path=self._path(folder),
            )
        else:
            self._write(self._sorted(df), folder)
        self._schema = df.schema

    def backlog(self) -> int:
        """Return the number of change sets a reader must apply on top of the latest snapshot."""
        return len(self._needed()[1])

    def stored_bytes(self) -> int:
        """Return the size of the files that make up the latest version."""
        snapshot, change_folders = self._needed()
        return estimate_scan_bytes(
            self._scan(self._row_schema(), [snapshot, *change_folders])
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders the latest version no longer needs, for a retention job to expire."""
        snapshot, change_folders = self._needed()
        active_folders = {snapshot, *change_folders}
        return [
            self._path(folder)
            for folder in self._folders()
            if folder not in active_folders
        ]

    def _folders(self) -> list[_Folder]:
        return sorted(
            map(_Folder.parse, list_committed_folders(self.spark, self.location))
        )

    def _needed(self, as_of: int | None = None) -> tuple[_Folder, list[_Folder]]:
        folders = [
            folder
            for folder in self._folders()
            if as_of is None or folder.version <= as_of
        ]
        snapshots = [folder for folder in folders if folder.kind == _SNAPSHOT]
        if not snapshots:
            raise SourceError(f"no committed version of the table in {self.location}")
        return snapshots[-1], _get_change_folders_after(folders, snapshots[-1].version)

    def _row_schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(self._path(self._needed()[0])).schema
        return self._schema

    def _read_snapshot(self, folder: _Folder) -> DataFrame:
        snapshot_df = self._scan(self._row_schema(), [folder])
        if not folder.buckets:
            return snapshot_df
        # Spark uses bucketing only via the catalog, which may not have the table in a new session.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name(folder)} ({snapshot_df.schema.toDDL()}) "
            f"USING parquet CLUSTERED BY ({', '.join(self._bucket_by)}) "
            f"INTO {folder.buckets} BUCKETS LOCATION {quote_sql_string(self._path(folder))}"
        )
        return self.spark.table(self._catalog_name(folder))

    def _read_changes(self, folders: Sequence[_Folder]) -> DataFrame:
        metadata_fields = [
            StructField(SIGN, IntegerType()),
            StructField(VERSION, LongType()),
        ]
        changes_df = self._scan(
            StructType([*self._row_schema(), *metadata_fields]), folders
        )
        return changes_df if folders else changes_df.limit(0)

    def _scan(self, schema: StructType, folders: Sequence[_Folder]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._sort_by) if self._sort_by else df

    def _write(self, df: DataFrame, folder: _Folder) -> None:
        # This only ever overwrites uncommitted files left by an interrupted write.
        df.write.options(**_WRITE_OPTIONS).parquet(self._path(folder), mode="overwrite")

    def _path(self, folder: _Folder) -> str:
        return f"{self.location}/{folder}"

    def _catalog_name(self, folder: _Folder) -> str:
        return (
            f"snapshot_{hashlib.sha256(self._path(folder).encode()).hexdigest()[:24]}"
        )


def _get_change_folders_after(
    folders: Sequence[_Folder], version: int
) -> list[_Folder]:
    return [
        folder
        for folder in folders
        if folder.kind == _CHANGES and folder.version > version
    ]
