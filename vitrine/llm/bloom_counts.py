"""Counts of 64-bit keys in a log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count c is quantised to its level, 1 + floor(log2 c), and the pairs (key, 1) to (key, level) are
inserted. A lookup probes successive levels until a probe misses. The keys themselves are not
stored. Levels are never underestimated, and are overestimated in about 1% of lookups.

The filter is partitioned into parts by the keys' leading bits. Each part is counted and built by
one task and sized to its contents, so the false positive rate does not depend on data volume.
Within a part, a key is identified by its lowest 40 bits, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import mix64
from vitrine.llm.workers import (
    Batches,
    to_binary_rows,
    flatten_binary_rows,
    map_batches,
)
from vitrine.operators.frames import union_all
from vitrine.scratch import checkpoint

MAX_LEVEL = 63

# Midpoint of the count range that each level represents: 0, 1, 2.5, 5.5, 11.5 and so on.
LEVEL_COUNTS = np.array([0, *((3 * 2**level - 1) / 2 for level in range(MAX_LEVEL))])

_KEY_BYTES = 5
_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_LEVEL_SALTS = mix64(np.arange(MAX_LEVEL + 1, dtype=np.uint64))

# Number of keys a task buffers and pre-aggregates before the shuffle.
_KEYS_PER_BATCH = 4_000_000


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count, which is its bit length."""
    return np.frexp(counts)[1].astype(np.uint8)


@dataclass(frozen=True)
class BloomCounts:
    """An in-memory filter. Each probe reads a single 64-bit word, so it costs one memory access.

    Attributes:
        words: The concatenated bit arrays of all parts.
        sizes: The number of words in each part, at least 1.
    """

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> BloomCounts:
        """Build a single-part filter from distinct keys and their counts."""
        levels = count_levels(counts)
        bloom = cls.of_part(
            np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, "<u8")
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(bloom.words, *bloom._probes(keys, level))
        return bloom

    @classmethod
    def of_part(cls, words: np.ndarray) -> BloomCounts:
        """Wrap one part as a standalone filter. Lookups of its keys match the full filter."""
        return cls(words, np.array([len(words)]))

    def levels(
        self, keys: np.ndarray, at_most: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Return the level of each key, or 0 if unseen. Probing stops at level ``at_most``."""
        levels = np.zeros(len(keys), np.uint8)
        at_most = np.broadcast_to(at_most, len(keys))
        active, level = np.flatnonzero(at_most), 1
        while len(active):
            word_indices, masks = self._probes(keys[active], level)
            active = active[self.words[word_indices] & masks == masks]
            levels[active] = level
            active = active[at_most[active] > level]
            level += 1
        return levels

    def _probes(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each key at the given level."""
        hashes = mix64((keys << (64 - 8 * _KEY_BYTES)) ^ _LEVEL_SALTS[level])
        parts = _part_index(keys, len(self.sizes))
        offsets = np.cumsum(self.sizes) - self.sizes
        masks = np.zeros(len(keys), np.uint64)
        for bit in range(_BITS_PER_PROBE):
            masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
        return offsets[parts] + _part_index(hashes, self.sizes[parts]), masks


@dataclass(frozen=True)
class StoredCounts:
    """A filter stored as a table, with one row of ``words`` per non-empty ``part``."""

    table: DataFrame
    n_parts: int
    n_bytes: int

    @classmethod
    def count(
        cls,
        df: DataFrame,
        extract_keys: Callable[[Batches], Iterable[np.ndarray]],
        n_parts: int,
    ) -> StoredCounts:
        """Compute exact counts of the keys from ``extract_keys`` and store their levels."""

        def pre_aggregate(batches: Batches) -> Batches:
            for key_batch in _rebatch_arrays(extract_keys(batches)):
                keys, counts = np.unique(key_batch, return_counts=True)
                yield serialize_by_part(keys, n_parts, counts=counts.astype("<u4"))

        def build(partials: pa.Table) -> pa.Table:
            decoded_keys = _decode_keys(flatten_binary_rows(partials["keys"], "u1"))
            keys, inverse = np.unique(decoded_keys, return_inverse=True)
            counts = np.bincount(
                inverse, flatten_binary_rows(partials["counts"], "<u4")
            )
            words = BloomCounts.of(keys, counts).words
            return pa.table({"part": partials["part"][:1], "words": [words.tobytes()]})

        partials = map_batches(
            df, pre_aggregate, "part bigint, keys binary, counts binary"
        )
        table = checkpoint(
            partials.groupBy("part").applyInArrow(build, "part bigint, words binary")
        )
        return cls(
            table, n_parts, table.agg(F.sum(F.octet_length("words"))).first()[0] or 0
        )

    def load(self) -> BloomCounts:
        """Collect the full filter into driver memory. The caller must check ``n_bytes`` first."""
        stored = self.table.toArrow()
        row_indices = pc.index_in(np.arange(self.n_parts), stored["part"])
        parts = [
            stored["words"][i] if i.is_valid else pa.scalar(bytes(8))
            for i in row_indices
        ]
        sizes = np.array([part.as_buffer().size // 8 for part in parts])
        return BloomCounts(flatten_binary_rows(parts, "<u8"), sizes)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up keys by shuffling them to their part, for a filter too large for one machine.

        Args:
            requests: Rows from ``serialize_by_part``, each tagged with a ``sender`` id.

        Returns:
            The ``sender`` and ``part`` of each request, with one byte of ``levels`` for each key.
        """

        def probe(batches: Batches) -> Batches:
            current_part = None
            for batch in batches:
                levels = []
                for row in batch.to_pylist():
                    if row["part"] != current_part:
                        words = np.frombuffer(row["words"] or bytes(8), "<u8")
                        current_part = row["part"]
                        bloom = BloomCounts.of_part(words)
                    if row["keys"]:
                        levels.append(bloom.levels(_decode_keys(row["keys"])).tobytes())
                request_rows = batch.select(["sender", "part"]).filter(
                    batch["keys"].is_valid()
                )
                yield request_rows.append_column(
                    "levels", pa.array(levels, pa.binary())
                )

        part_then_requests = (
            union_all([self.table, requests])
            .repartition("part")
            .sortWithinPartitions("part", F.isnull("words"))
        )
        return map_batches(
            part_then_requests, probe, "sender bigint, part bigint, levels binary"
        )


def serialize_by_part(
    keys: np.ndarray, n_parts: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Serialize sorted ``keys`` and their associated values into one binary row per ``part``."""
    parts = _part_index(keys, n_parts)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    offsets = np.append(starts, len(keys))
    low_bytes = keys.astype("<u8", copy=False).view("u1").reshape(-1, 8)[:, :_KEY_BYTES]
    columns = {"keys": low_bytes.copy().view(f"S{_KEY_BYTES}"), **values}
    serialized = {
        name: to_binary_rows(column, offsets) for name, column in columns.items()
    }
    return pa.record_batch({"part": parts[starts], **serialized})


def _decode_keys(encoded: bytes | np.ndarray) -> np.ndarray:
    """Decode truncated keys from ``serialize_by_part``. They are only valid within their part."""
    low_bytes = np.frombuffer(encoded, "u1").reshape(-1, _KEY_BYTES)
    return np.pad(low_bytes, [(0, 0), (0, 8 - _KEY_BYTES)]).view("<u8").reshape(-1)


def _part_index(hashes: np.ndarray, n_parts: np.ndarray | int) -> np.ndarray:
    """Map each hash to one of ``n_parts`` equal-width ranges."""
    return (hashes >> 32).view(np.int64) * n_parts >> 32


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _KEYS_PER_BATCH:
            batch, buffer = np.concatenate(buffer), []
            yield batch
    if buffer:
        yield np.concatenate(buffer)
