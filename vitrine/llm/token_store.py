"""Storage for a tokenized corpus: bit-packed shards sorted by ``doc_id``, plus a manifest.

Each task attempt writes uniquely named shards, and the manifest lists only those from attempts
that Spark commits. Losing an executor can therefore leave orphan files, but never missing or
duplicate data. A store exists only once its manifest is committed.
"""

import uuid
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.errors import SettingsError, SourceError
from vitrine.llm.token_shard import ShardReader, ShardWriter
from vitrine.llm.tokenizing import Encoder
from vitrine.llm.workers import (
    Batches,
    to_binary_rows,
    slice_by_size,
    map_batches,
    sliced_batches,
)
from vitrine.operators.ranking import with_running_totals
from vitrine.scratch import checkpoint_to_parquet
from vitrine.sources import files

IDS_PER_SHARD = 1 << 27

_IDS_PER_READ = 1 << 21
_SHARD_SCHEMA = (
    "task bigint, part bigint, file string, n_documents bigint, n_ids bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)


class TokenStore:
    """Token shards stored in ``location``, a directory accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.resolve_absolute_location(spark, location)
        self._manifest = f"{self.location}/manifest"

    def write(
        self, docs_df: DataFrame, encoder: Encoder, shard_ids: int = IDS_PER_SHARD
    ) -> None:
        """Tokenize and store the full ``text`` of every row, in ascending ``doc_id`` order.

        Null or empty text is stored as a single EOS token, and a document never spans shards.
        Null ids sort first. Rows with duplicate ids are all kept, ordered by text hash. Other
        columns are ignored, and empty input produces a store with no shards.

        Args:
            shard_ids: The token count at which a shard is closed and a new one started.

        Raises:
            SettingsError: The directory already contains a store.
        """
        if self._exists():
            raise SettingsError(f"{self.location} already holds a token store")
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = (
            docs_df.select(F.col("doc_id").cast("bigint"), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        folder = self.location
        metadata_df = map_batches(
            sorted_df,
            lambda it: _write_shards(it, folder, encoder, shard_ids),
            _SHARD_SCHEMA,
        )
        shards = with_running_totals(
            checkpoint_to_parquet(metadata_df), ["task", "part"], stop=F.col("n_ids")
        )
        manifest = shards.withColumn("start", F.col("stop") - F.col("n_ids")).drop(
            "task", "part"
        )
        manifest.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(self._manifest)

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, document id range, and ``start`` and ``stop`` offsets."""
        if not self._exists():
            raise SourceError(f"{self.location} holds no finished token store")
        return self.spark.read.parquet(self._manifest)

    def documents(self) -> DataFrame:
        """Return all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids,
        including EOS, as little-endian unsigned 32-bit integers.
        """
        return self._unpack(self.manifest())

    def document(self, doc_id: int) -> DataFrame:
        """Return the ``documents`` rows for ``doc_id``, reading only the blocks containing them."""
        shards = self.manifest().where(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        return self._unpack(shards, doc_id)

    def window(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in a small offset range, which may span documents and shards."""
        shards = self.manifest().where(
            (F.col("start") < stop) & (F.col("stop") > start)
        )
        chunks = [np.empty(0, "<u4")]
        for shard in sorted(shards.collect(), key=lambda shard: shard.start):
            with closing(ShardReader(f"{self.location}/{shard.file}")) as reader:
                chunks.append(reader.read(start - shard.start, stop - shard.start))
        return np.concatenate(chunks)

    def _exists(self) -> bool:
        return files.has_marker(self.spark, self._manifest, files.SUCCESS_MARKER)

    def _unpack(self, shards: DataFrame, doc_id: int | None = None) -> DataFrame:
        folder = self.location

        def read_shards(batches: Batches) -> Batches:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with closing(ShardReader(f"{folder}/{shard['file']}")) as reader:
                    yield from _read_documents(reader, shard["start"], doc_id)

        partitioned_df = shards.repartitionByRange(max(shards.count(), 1), "start")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(partitioned_df, read_shards, schema)


def _write_shards(
    batches: Batches, folder: str, encoder: Encoder, shard_ids: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    batches = sliced_batches(batches)
    for shard_index, first_batch in enumerate(batches):
        file_name = (
            f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.ids"
        )
        writer = ShardWriter(f"{folder}/{file_name}", encoder.id_bits)
        for batch in chain([first_batch], batches):
            writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
            if writer.n_ids >= shard_ids:
                break
        doc_ids = writer.close()
        yield pa.record_batch(
            {
                "task": [partition_id],
                "part": [shard_index],
                "file": [file_name],
                "n_documents": [len(doc_ids)],
                "n_ids": [writer.n_ids],
                "first_doc_id": pa.repeat(pc.min(doc_ids), 1),
                "last_doc_id": pa.repeat(pc.max(doc_ids), 1),
            }
        )


def _read_documents(
    reader: ShardReader, shard_start: int, doc_id: int | None
) -> Batches:
    doc_ids, offsets = reader.doc_ids, reader.borders
    if doc_id is not None:
        matches = np.flatnonzero(pc.equal(doc_ids, doc_id).fill_null(False))
        doc_ids = doc_ids.take(matches)
        offsets = offsets[np.append(matches, matches[-1:] + 1)]
    for row_slice in slice_by_size(np.diff(offsets), _IDS_PER_READ):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_rows(
                    reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
