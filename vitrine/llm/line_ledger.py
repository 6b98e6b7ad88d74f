"""An LSM-style index of the first documents to contain each line, stored as sorted runs of hashes.

Each line has a fixed number of slots (the ``seat`` column), filled in order by the first documents
that contain it. Once its last slot is filled, the line is common and is kept by the document in the
first slot. A run is an immutable list of filled slots, each with the line's largest ``doc_id`` in
the batch that filled it. Each batch is sort-merge anti-joined with the runs to find the free slots,
and writes those it fills as a level 0 run. When enough runs accumulate at one level, they are
compacted into one run at the next, so a batch joins against only a logarithmic number of runs.

Runs are bucketed by hash, so adding a batch shuffles only that batch. A run becomes visible once
Spark commits its folder, so an interrupted job can resume. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.errors import SettingsError
from vitrine.operators.frames import literal_table, union_all
from vitrine.scratch import generate_unique_name
from vitrine.sources import files
from vitrine.sources.warehouse import quote_sql_string

_RUN_SCHEMA = "line_hash binary, seat int, doc_id bigint"


class IndexRun(NamedTuple):
    """Metadata for a run covering batches ``first`` to ``last``, encoded in its folder name.

    Attributes:
        attempt: A random id that keeps a write from colliding with an interrupted write's output.
    """

    first: int
    last: int
    level: int
    seats: int
    buckets: int
    attempt: int = 0

    @classmethod
    def parse(cls, name: str) -> IndexRun:
        """Parse run metadata from a folder name."""
        return cls(*map(int, re.findall(r"\d+", name)))

    def __str__(self) -> str:
        return "{:06d}-{:06d}.level{}.seats{}.buckets{}.{}".format(*self)


class LineIndex:
    """A persistent line index stored at ``location``.

    Args:
        seats: The number of slots per line, i.e. how many documents make a line common.
        fan_in: The number of runs at one level to compact into a run at the next.
        buckets: The number of files per run in a new index. Defaults to the shuffle partitions.

    Raises:
        SettingsError: An index with a different ``seats`` value already exists at ``location``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seats: int = 3,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if seats < 1 or fan_in < 2:
            raise ValueError("a ledger needs a seat, and two runs or more to merge")
        self.spark = spark
        self.location = files.resolve_absolute_location(spark, location)
        self._seats, self._fan_in = seats, fan_in
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        for run in self.runs()[:1]:
            if run.seats != seats:
                raise SettingsError(
                    f"{location} counts to {run.seats} documents, not {seats}"
                )
            self._buckets = run.buckets

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        active_runs = []
        for run in sorted(self._committed(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def obsolete_folders(self) -> list[str]:
        """Return the folders of runs superseded by compaction. The index never deletes them."""
        return [
            self._path(run) for run in sorted(set(self._committed()) - set(self.runs()))
        ]

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch, assigning slots by descending ``doc_id`` with nulls last.

        Args:
            batch_id: An increasing batch number. Ids up to the last committed one are skipped.
            lines: Rows of ``line_hash`` and ``doc_id``, for documents not in any earlier batch.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            slots = self._claims(lines)
            for run in runs:
                filled = (
                    self._read(run)
                    .select("line_hash", "seat")
                    .toDF("taken_hash", "taken")
                )
                # Slots fill in order. Using an inequality keeps ``seat`` out of the join keys.
                is_filled = F.expr("line_hash = taken_hash AND seat <= taken")
                slots = slots.join(filled.hint("merge"), is_filled, "left_anti")
            self._write(
                self._seated(slots),
                IndexRun(batch_id, batch_id, 0, self._seats, self._buckets),
            )
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return each ``line_hash`` with all slots filled, and its first document as ``keeper``."""
        runs = [self._read(run) for run in self.runs()]
        slots = union_all(runs or [literal_table(self.spark, [], _RUN_SCHEMA)])
        common_hashes = slots.where(F.col("seat") == self._seats).select("line_hash")
        first_docs = slots.where("seat = 1").select(
            "line_hash", F.col("doc_id").alias("keeper")
        )
        return first_docs.join(common_hashes, "line_hash", "left_semi")

    def _claims(self, lines: DataFrame) -> DataFrame:
        """Return every slot of each line, with its document count (``holders``) and largest id."""
        return (
            lines.select("line_hash", F.col("doc_id").cast("bigint"))
            .distinct()
            .groupBy("line_hash")
            .agg(F.count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
            .repartition(self._buckets, "line_hash")
            .withColumn("seat", F.explode(F.sequence(F.lit(1), F.lit(self._seats))))
        )

    def _seated(self, free_slots: DataFrame) -> DataFrame:
        """Select the lowest free slots of each line, one per document that contains it."""
        slot_rank = F.row_number().over(Window.partitionBy("line_hash").orderBy("seat"))
        assigned = free_slots.withColumn("turn", slot_rank).where("turn <= holders")
        return assigned.select("line_hash", "seat", "doc_id")

    def _compact(self) -> None:
        while len(recent_runs := self.runs()[-self._fan_in :]) == self._fan_in:
            oldest, latest = recent_runs[0], recent_runs[-1]
            if oldest.level != latest.level:
                return
            merged = union_all(map(self._read, recent_runs)).repartition(
                self._buckets, "line_hash"
            )
            self._write(
                merged, oldest._replace(last=latest.last, level=oldest.level + 1)
            )

    def _write(self, seats: DataFrame, run: IndexRun) -> None:
        path = self._path(run._replace(attempt=secrets.randbits(48)))
        writer = seats.write.bucketBy(run.buckets, "line_hash").sortBy(
            "line_hash", "seat"
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(
                table, format="parquet", path=path, **files.SUCCESS_MARKER_OPTIONS
            )

    def _read(self, run: IndexRun) -> DataFrame:
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash, seat) INTO {run.buckets} BUCKETS "
                f"LOCATION {quote_sql_string(self._path(run))}"
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        Spark only tracks bucketing metadata through the catalog.
        """
        table = generate_unique_name("line_run")
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _committed(self) -> list[IndexRun]:
        return [
            IndexRun.parse(name)
            for name in files.list_committed_folders(self.spark, self.location)
        ]

    def _path(self, run: IndexRun) -> str:
        return f"{self.location}/{run}"
