"""Word tokenization for Spark columns and for Arrow arrays within a task.

Words are delimited by the six ASCII whitespace characters, and lowercasing applies only to A-Z.
Both rules are independent of locale and Unicode version. Null text is treated as empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# End-of-text token. Words are never empty, so it cannot collide with a real word.
END_TOKEN = ""


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``.

    The struct fields are nullable to match the schema read back from storage. Otherwise, joining to
    a stored key would add a cast and reshuffle rows that are already partitioned by the key.
    """
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def utf8_texts(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes`` so that ``split``, ``strip`` and ``lower`` use ASCII rules."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def utf8_buffer_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` offsets delimiting them."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int32)[texts.offset :][
        : len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    Attributes:
        spellings: The dictionary of distinct words.
        codes: The index into ``spellings`` of each word, flattened across texts in order.
        per_text: The word count of each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words and dictionary-encode them, preserving case."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = (
            word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), word_counts
        )

    @classmethod
    def tokens_of(cls, texts: pa.Array) -> EncodedWords:
        """Encode the lowercased words, appending ``END_TOKEN`` to each text."""
        dictionary, codes, word_counts = cls.of(pc.ascii_lower(texts))
        return cls(
            pa.concat_arrays([dictionary, pa.array([END_TOKEN])]),
            np.insert(codes, np.cumsum(word_counts), len(dictionary)),
            word_counts + 1,
        )

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        hashes = map(xxhash.xxh3_64_intdigest, utf8_texts(self.spellings))
        return np.fromiter(hashes, np.uint64, len(self.spellings))

    def spelling_counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.spellings))

    def borders(self) -> np.ndarray:
        """Return each text's start offset in ``codes``, followed by the final end offset."""
        return np.concatenate([[0], np.cumsum(self.per_text)])

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - np.repeat(
            self.borders()[:-1], self.per_text
        )
