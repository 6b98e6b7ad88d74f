"""Versioned storage for a full-refresh table, with one subfolder per write attempt.

A version is committed by a marker file, written after all its rows. The latest committed version is
the current table, so a write that fails at any point leaves the previous version intact.
"""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import files

_PUBLISHED_MARKER_PREFIX = "_PUBLISHED_"

# Folders created by this process. Only these may be deleted.
_owned_folders: set[str] = set()
_owned_folders_lock = threading.Lock()


class TableVersions:
    """The table versions stored under ``location``. There must be only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        folder_names = files.list_committed_folders(
            self._spark, self._location, f"{_PUBLISHED_MARKER_PREFIX}*"
        )
        return f"{self._location}/{max(folder_names)}" if folder_names else None

    def publish(
        self, df: DataFrame, partition_by: str | None, input_digest: str | None
    ) -> str:
        """Write ``df`` as the next version and return its folder.

        Args:
            input_digest: Identifies the inputs of ``df``. If the current version has the same
                digest, its folder is returned and nothing is written.
        """
        current_folder = self.current()
        if (
            input_digest
            and current_folder
            and files.has_marker(
                self._spark, current_folder, _PUBLISHED_MARKER_PREFIX + input_digest
            )
        ):
            return current_folder
        next_version = (
            int(current_folder.rpartition("/")[2].partition("-")[0]) + 1
            if current_folder
            else 0
        )
        folder = f"{self._location}/{next_version:010d}-{uuid.uuid4().hex[:12]}"
        with _owned_folders_lock:
            _owned_folders.add(folder)
        if partition_by:
            # Rebalance to write few files per date partition while splitting oversized ones.
            rebalanced_df = df.hint("rebalance", partition_by)
            rebalanced_df.write.options(**files.COMPACT_PARQUET_OPTIONS).parquet(
                folder, partitionBy=partition_by
            )
        if not partition_by or not files.has_marker(
            self._spark, folder, f"{partition_by}=*"
        ):
            # An empty partitioned write leaves no file for later sessions to infer the schema from.
            unpartitioned_df = df.limit(0) if partition_by else df
            unpartitioned_df.write.options(**files.COMPACT_PARQUET_OPTIONS).parquet(
                folder, mode="append"
            )
        files.write_marker(
            self._spark, folder, _PUBLISHED_MARKER_PREFIX + (input_digest or "")
        )
        return folder

    def obsolete(self) -> list[str]:
        """List all entries except the current version: earlier versions and failed writes."""
        entry_names = files.list_entries(self._spark, self._location)
        return sorted(
            {f"{self._location}/{name}" for name in entry_names} - {self.current()}
        )

    def remove_own_obsolete(self) -> None:
        """Delete only the obsolete versions written by this process."""
        with _owned_folders_lock:
            removable_folders = _owned_folders.intersection(self.obsolete())
        for folder in removable_folders:
            files.remove_folder(self._spark, folder)
