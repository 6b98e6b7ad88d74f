"""Word embeddings using random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed, sparse index vector with a few random +1/-1 entries. Its context vector is
the sum of its neighbours' index vectors across the corpus, so words in similar contexts get similar
vectors. Training takes a single pass and needs no labels or co-occurrence matrix.

Words are hashed into a fixed-size table, so model size is independent of the corpus. Frequent words
dominate their hash buckets, while rare words carry little signal. To compensate, each word also has
a shape embedding based on its character classes, its first and last character class, and its length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import EncodedWords, mix64, utf8_buffer_and_offsets
from vitrine.llm.workers import Batches, map_batches, sliced_batches

DIMENSIONS = 64
WORD_ROWS = 1 << 15
SHAPE_ROWS = 1 << 12
POOLED_FEATURES = 2 * DIMENSIONS + 3

_ROWS = WORD_ROWS + SHAPE_ROWS

# The non-zero components of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)

# Character classes used for word shapes. All other bytes share one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,:;'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SHAPE_LENGTHS = (2, 3, 5, 8, 12, 20)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of L2-normalized context vectors. Rows unused by the corpus are zero."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Train on ``text`` by summing neighbouring index vectors in exact integer arithmetic."""
        partial_sums_df = map_batches(
            docs.select("text"), _sum_contexts, "row bigint, sums array<bigint>"
        )
        sums = F.array(
            *(F.sum(F.col("sums")[dimension]) for dimension in range(DIMENSIONS))
        )
        totals = partial_sums_df.groupBy("row").agg(sums.alias("sums")).toArrow()
        contexts = np.zeros((_ROWS, DIMENSIONS))
        values = totals["sums"].combine_chunks().flatten().to_numpy()
        contexts[totals["row"].to_numpy()] = values.reshape(-1, DIMENSIONS)
        # Project out the common direction: frequent words co-occur with everything and add no signal.
        common = _l2_normalize(contexts.sum(axis=0))
        return cls(
            _l2_normalize(contexts - np.outer(contexts @ common, common)).astype(
                np.float32
            )
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return ``POOLED_FEATURES`` features for each full text, or zeros if it has no words.

        The features are the mean word vector, the mean shape vector, the L2 norm of the mean word
        vector, the mean similarity of adjacent words, and ``log1p`` of the word count.
        """
        words = EncodedWords.of(texts)
        word_rows, shape_rows = _embedding_indices(words, words.spelling_hashes())
        pooled = np.zeros((len(texts), POOLED_FEATURES), np.float32)
        for features, (start, stop) in zip(
            pooled, pairwise(words.borders()), strict=True
        ):
            if count := stop - start:
                word_vectors = self.table.take(word_rows[start:stop], axis=0)
                shape_vectors = self.table.take(shape_rows[start:stop], axis=0)
                mean = word_vectors.sum(axis=0) / count
                similarity = np.vdot(word_vectors[1:], word_vectors[:-1]) / count
                features[:DIMENSIONS] = mean
                features[DIMENSIONS:-3] = shape_vectors.sum(axis=0) / count
                features[-3:] = np.sqrt(mean @ mean), similarity, np.log1p(count)
        return pooled


def _sum_contexts(batches: Batches) -> Batches:
    sums = np.zeros((_ROWS, DIMENSIONS), np.int64)
    for batch in sliced_batches(batches):
        words = EncodedWords.of(batch["text"])
        hashes = words.spelling_hashes()
        right_idx = np.flatnonzero(words.positions())
        centres, neighbours = (
            np.append(right_idx, right_idx - 1),
            words.codes[np.append(right_idx - 1, right_idx)],
        )
        row_offsets = [
            rows[centres] * DIMENSIONS for rows in _embedding_indices(words, hashes)
        ]
        for sign in _INDEX_SIGNS:
            hashes = mix64(hashes)
            dimensions = (hashes % DIMENSIONS).astype(np.uint8)[neighbours]
            for offsets in row_offsets:
                np.add.at(sums.reshape(-1), offsets + dimensions, sign)
    rows = np.flatnonzero(sums.any(axis=1))
    vectors = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * DIMENSIONS, sums[rows].reshape(-1)
    )
    yield pa.record_batch({"row": rows, "sums": vectors})


def _embedding_indices(
    words: EncodedWords, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and shape embedding row indices for each word, in order."""
    word_rows = hashes % WORD_ROWS
    shape_rows = WORD_ROWS + mix64(_encode_word_shapes(words.spellings)) % SHAPE_ROWS
    return (
        word_rows.astype(np.intp)[words.codes],
        shape_rows.astype(np.intp)[words.codes],
    )


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = 1 << bit
    data, offsets = utf8_buffer_and_offsets(words)
    char_classes = byte_to_class[data]
    features = (
        np.bitwise_or.reduceat(char_classes, offsets[:-1]),
        char_classes[offsets[:-1]],
        char_classes[offsets[1:] - 1],
        np.digitize(np.diff(offsets), _SHAPE_LENGTHS),
    )
    return sum(feature.astype(np.uint64) << 8 * i for i, feature in enumerate(features))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
