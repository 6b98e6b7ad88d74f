"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from vitrine.errors import SettingsError
from vitrine.llm.text import utf8_buffer_and_offsets, utf8_texts
from vitrine.llm.workers import to_binary_rows

_MEMO_BYTES = 160 << 20
_CACHE_BYTES_PER_ENTRY = 130
_SEGMENTS_PER_CALL = 8192


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and the EOS token id appended to every document.

    Attributes:
        id_bits: The minimum bit width that fits every token id.
    """

    definition: Broadcast
    end_id: int
    id_bits: int

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_file: str, end_id: int) -> Encoder:
        """Load and broadcast a tokenizer file. Only the driver needs access to the file."""
        try:
            definition = Path(tokenizer_file).read_text(encoding="utf-8")
        except OSError as error:
            raise SettingsError(f"cannot read the tokenizer: {error}") from error
        max_id = max(end_id, 1, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition), end_id, max_id.bit_length()
        )

    @property
    def id_type(self) -> str:
        """The NumPy dtype for training: little-endian uint16 if all ids fit, otherwise uint32."""
        return "<u2" if self.id_bits <= 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        ids, lengths = _get_cached_tokenizer(
            self.definition.value, self.id_type
        ).encode(texts)
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1


class _CachedTokenizer:
    """Tokenizer wrapper that produces identical ids but only encodes words on a cache miss.

    A byte-level tokenizer never merges a word with the whitespace after it, so text can safely be
    split at those boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._id_type = id_type
        self._known: dict[str, bytes] = {}
        self._bytes = 0
        self._lasting = (0, 0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._make_room()
        buffer, offsets = utf8_buffer_and_offsets(texts)
        is_boundary = (
            _word_ends(buffer) if self._by_word else np.zeros(len(buffer) + 1, bool)
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_rows(buffer, segment_offsets).dictionary_encode()
        unique_segments = utf8_texts(segments.dictionary).tolist()
        cache_misses = filterfalse(self._known.__contains__, unique_segments)
        while batch := list(islice(cache_misses, _SEGMENTS_PER_CALL)):
            self._learn(batch)
        encoded = pa.array(
            list(map(self._known.__getitem__, unique_segments)), pa.binary()
        )
        id_bytes, id_offsets = utf8_buffer_and_offsets(encoded.take(segments.indices))
        ids = id_bytes.view(self._id_type)
        return (
            ids,
            np.diff(id_offsets[np.searchsorted(segment_offsets, offsets)])
            // ids.itemsize,
        )

    def _learn(self, segments: list[bytes]) -> None:
        texts = [segment.decode(errors="replace") for segment in segments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        ids = id_lists.values.to_numpy().astype(self._id_type)
        encoded = to_binary_rows(ids, id_lists.offsets.to_numpy()).to_numpy(
            zero_copy_only=False
        )
        self._known.update(zip(segments, encoded, strict=True))
        self._bytes += ids.nbytes + sum(map(len, segments))
        self._bytes += _CACHE_BYTES_PER_ENTRY * len(segments)

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent words tend to be cached first."""
        if self._bytes <= _MEMO_BYTES // 2:
            self._lasting = len(self._known), self._bytes
        elif self._bytes > _MEMO_BYTES:
            n_retained, self._bytes = self._lasting
            self._known = dict(islice(self._known.items(), n_retained))


def _word_ends(buffer: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where ASCII whitespace follows known non-whitespace.

    Known non-whitespace is a visible ASCII character, or a multi-byte character whose leading byte
    rules out whitespace.
    """
    padded = np.pad(buffer, (3, 1))
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    next_byte = padded[3:]
    after_word = (
        (last > 0x20) & (last < 0x7F)
        | (second_last >= 0xC3) & (last >= 0x80)
        | ((third_last == 0xE0) | (third_last >= 0xE4)) & (last >= 0x80)
    )
    return after_word & (
        (next_byte == 0x20) | (next_byte >= 0x09) & (next_byte <= 0x0D)
    )


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str, id_type: str) -> _CachedTokenizer:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedTokenizer(definition, id_type)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )
