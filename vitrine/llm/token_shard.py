"""Shard file format for token ids, bit-packed at the minimum width the vocabulary requires.

All numbers are little-endian, and ids are packed into 64-bit words least significant bit first::

    blocks      packed ids, ``block_ids`` per block, padded to a multiple of 64 ids
    block index byte offset, byte length and CRC-32 of each block
    documents   document id, validity flag and end token offset of each document
    footer      the counts needed to locate both indexes, followed by the magic bytes

A token's block can be computed from its offset, so any contiguous range takes a single read.
"""

import re
import struct
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from vitrine.errors import SourceError

BLOCK_IDS = 16_384

_MAGIC = b"VITTOK01"
_FOOTER = struct.Struct("<IIQQ8s")
_BLOCK = np.dtype([("offset", "<i8"), ("bytes", "<u4"), ("crc32", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

# 64 ids of any bit width fill a whole number of 64-bit words, so every group has the same layout.
_LANES = 64


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a width of 1 to 32 bits, zero-padding to a multiple of 64 ids."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids cannot be stored in {bits} bits")
    word_index, shift = _bit_layout(bits)
    groups = np.zeros((-(-len(ids) // _LANES), _LANES), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    first_lanes = np.searchsorted(word_index, np.arange(bits))
    packed = np.bitwise_or.reduceat(groups << shift, first_lanes, axis=1)
    last_lanes = first_lanes[1:] - 1
    packed[:, 1:] |= groups[:, last_lanes] >> (64 - shift[last_lanes])
    return packed.astype("<u8", copy=False).tobytes()


def unpack(packed: bytes | memoryview, bits: int) -> np.ndarray:
    """Decode the output of ``pack`` into ids, including the padding."""
    word_index, shift = _bit_layout(bits)
    groups = np.frombuffer(packed, "<u8").reshape(-1, bits)
    ids = groups.take(word_index, axis=1) >> shift
    split_lanes = np.flatnonzero(shift + bits > 64)
    ids[:, split_lanes] |= groups[:, word_index[split_lanes] + 1] << (
        64 - shift[split_lanes]
    )
    return (ids & ((1 << bits) - 1)).astype("<u4").reshape(-1)


class ShardWriter:
    """Streams documents to a new shard, buffering only the indexes and one block in memory."""

    def __init__(self, location: str, bits: int, block_ids: int = BLOCK_IDS) -> None:
        file_system, path = _resolve_filesystem(location)
        file_system.create_dir(path.rpartition("/")[0])
        self._file = file_system.open_output_stream(path)
        self._bits, self._block_ids = bits, block_ids
        self._waiting = np.empty(0, np.uint16)
        self._blocks: list[tuple[int, int, int]] = []
        self._documents = [np.empty(0, _DOCUMENT)]
        self.n_ids = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        documents = np.empty(len(doc_ids), _DOCUMENT)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["end"] = self.n_ids + np.cumsum(lengths)
        self._documents.append(documents)
        self.n_ids += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def close(self) -> pa.Array:
        """Flush the buffer, write the indexes and footer, and return the document ids."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        footer_fields = self._bits, self._block_ids, len(self._blocks), len(documents)
        with self._file:
            self._file.write(np.array(self._blocks, _BLOCK).tobytes())
            self._file.write(documents.tobytes())
            self._file.write(_FOOTER.pack(*footer_fields, _MAGIC))
        return _doc_ids(documents)

    def _write_block(self) -> None:
        block = pack(self._waiting[: self._block_ids], self._bits)
        self._waiting = self._waiting[self._block_ids :]
        self._blocks.append((self._file.tell(), len(block), zlib.crc32(block)))
        self._file.write(block)


class ShardReader:
    """Random-access shard reader. It needs no Spark session, so training code can also use it.

    Attributes:
        doc_ids: The document ids, in file order.
        borders: The start token offset of each document, followed by the end offset of the last.

    Raises:
        SourceError: The file is not a complete shard, or a block fails its checksum when read.
    """

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        self._location = location
        self._file = file_system.open_input_file(path)
        footer_offset = max(self._file.size() - _FOOTER.size, 0)
        footer = self._file.read_at(_FOOTER.size, footer_offset)
        if not footer.endswith(_MAGIC):
            raise SourceError(f"{location} is not a complete token shard")
        self.bits, self._block_ids, n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_bytes = n_blocks * _BLOCK.itemsize + n_documents * _DOCUMENT.itemsize
        index = self._file.read_at(index_bytes, footer_offset - index_bytes)
        self._blocks = np.frombuffer(index, _BLOCK, n_blocks)
        documents = np.frombuffer(index, _DOCUMENT, n_documents, self._blocks.nbytes)
        self.doc_ids = _doc_ids(documents)
        self.borders = np.concatenate([[0], documents["end"]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``, clamped to the shard's bounds."""
        start = max(start, 0)
        stop = min(stop, self.borders[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        first_block, start_in_block = divmod(start, self._block_ids)
        blocks = self._blocks[first_block : (stop - 1) // self._block_ids + 1]
        base_offset = blocks["offset"][0]
        buffer = memoryview(self._file.read_at(blocks["bytes"].sum(), base_offset))
        unpacked = []
        for offset, size, checksum in blocks.tolist():
            block = buffer[offset - base_offset : offset - base_offset + size]
            if zlib.crc32(block) != checksum:
                raise SourceError(f"{self._location} is damaged at byte {offset}")
            unpacked.append(unpack(block, self.bits)[: self._block_ids])
        return np.concatenate(unpacked)[start_in_block : start_in_block + stop - start]

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()


def _bit_layout(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and bit offset of each id in a group."""
    word_index, shift = np.divmod(np.arange(_LANES) * bits, 64)
    return word_index, shift.astype(np.uint64)


def _doc_ids(documents: np.ndarray) -> pa.Array:
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )
