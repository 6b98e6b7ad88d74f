"""Bin-pack documents into training sequences, splitting only those longer than one sequence.

The corpus is packed globally. Spark counts chunks by length, ``packing_plan`` turns that histogram
into runs of slots, and a distributed rank by length assigns each chunk to a slot. The result
matches single-machine packing regardless of how the input is partitioned.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.packing_plan import BinGroup, plan_packing
from vitrine.llm.tokenizing import Encoder
from vitrine.llm.workers import (
    Batches,
    make_arrow_udf,
    to_binary_rows,
    map_batches,
    sliced_batches,
)
from vitrine.operators.ranking import with_rank
from vitrine.scratch import checkpoint_to_parquet

CAPACITY = 2048

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Split documents into chunks and assign each to a sequence of at most ``capacity`` tokens.

    A null or empty text produces one chunk containing only the end token. A text longer than the
    capacity is split into full chunks, with any remainder as the first chunk. All rows are packed,
    including duplicates and rows with a null ``doc_id``. Chunks of equal length are assigned slots
    in ``doc_id`` order. Other columns are ignored, and empty input produces no chunks.

    Returns:
        One row per chunk: ``doc_id``, ``piece`` (chunk index), ``start`` (position in the
        document), ``length``, ``ids`` (token ids as bytes of ``encoder.id_type``), ``sequence_id``
        and ``offset`` (position in the sequence). Sequence ids start at 0. Sequences with the same
        layout are adjacent, so shuffle them before training.
    """
    chunks = _split_into_chunks(docs, encoder, capacity)
    keyed_chunks = chunks.withColumns(
        {"row": F.monotonically_increasing_id(), "content": F.xxhash64("ids")}
    )
    checkpointed = checkpoint_to_parquet(keyed_chunks, compression="zstd")

    histogram = dict(checkpointed.groupBy("length").count().collect())
    slots = _Slots(plan_packing(histogram, capacity))
    find_slot = make_arrow_udf(
        docs.sparkSession, slots.find, "sequence_id bigint, offset bigint"
    )
    sort_keys = ["length", "doc_id", "piece", "content", "row"]
    assignments = with_rank(checkpointed.select(sort_keys), sort_keys, "rank").select(
        "row", find_slot(F.col("rank") - 1).alias("slot")
    )
    return checkpointed.join(assignments, "row").select(*chunks.columns, "slot.*")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate the chunks from ``pack_documents`` into one row per sequence.

    Returns:
        ``sequence_id``, ``n_tokens`` and the concatenated ``ids``, plus the ``doc_ids``, ``starts``
        and ``lengths`` of the chunks in order, from which a trainer builds its attention mask.
    """
    chunk = F.struct("offset", "doc_id", "start", "length", "ids")
    return (
        chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(chunk)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.start").alias("starts"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _split_into_chunks(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    def split(batches: Batches) -> Batches:
        for batch in sliced_batches(batches):
            token_ids, doc_lengths = encoder.encode(batch["text"])
            n_chunks = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_chunks) - n_chunks)[doc_index]
            )
            stop = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": to_binary_rows(
                        token_ids, np.concatenate([[0], np.cumsum(length)])
                    ),
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), split, _CHUNK_SCHEMA
    )


class _Slots:
    """Lookup table for the slots in a packing plan, indexed from 0 in ascending order of length.

    Slots are run-length encoded, with one run per chunk length in each group of identical bins.
    """

    def __init__(self, plan: Sequence[BinGroup]) -> None:
        runs, sequence_id = [], 0
        for n_bins, content in plan:
            offset = 0
            for length, slots_per_bin in content:
                runs.append(
                    (length, sequence_id, offset, slots_per_bin, n_bins * slots_per_bin)
                )
                offset += length * slots_per_bin
            sequence_id += n_bins
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._runs = run_table[:, :4]
        run_sizes = run_table[:, 4]
        self._firsts = np.cumsum(run_sizes) - run_sizes

    def find(self, slots: pa.Array) -> pa.Array:
        slot_indices = slots.to_numpy()
        run_index = np.searchsorted(self._firsts, slot_indices, side="right") - 1
        length, sequence_id, offset, slots_per_bin = self._runs[run_index].T
        bin_index, slot_in_bin = np.divmod(
            slot_indices - self._firsts[run_index], slots_per_bin
        )
        fields = [sequence_id + bin_index, offset + slot_in_bin * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])
