"""Near-duplicate detection using SimHash (Charikar, STOC 2002).

Shingles are lowercased, space-joined word n-grams, including duplicates. A fingerprint bit is set
if it is set in more than half of the shingles' XXH64 hashes, so similar texts have a small Hamming
distance. Exact duplicates share a fingerprint; only distinct fingerprints are searched and linked.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.hamming_index import link_fingerprints
from vitrine.llm.text import document_key, utf8_texts
from vitrine.llm.workers import make_text_udf
from vitrine.operators.components import connected_components
from vitrine.operators.joins import lookup_join
from vitrine.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a full UTF-8 text as a signed 64-bit integer.

    Text shorter than ``shingle_words`` words forms a single shingle. Text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Produces one row per input row, including duplicates. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. Matching uses only the text, so a shared ID does
    not link rows. Other columns are ignored, and empty input produces an empty result.

    Returns:
        ``doc_id``, ``fingerprint`` and ``component_id``. The component ID is the group's minimum
        ``doc_id``, and is null only if every ID in the group is null.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    components_df = _cluster_fingerprints(fingerprints_df, max_distance)
    canonical_df = lookup_join(
        components_df.drop("first"), _firsts(components_df, "component"), "component"
    )
    return lookup_join(fingerprints_df, canonical_df, "fingerprint").select(
        "document.doc_id",
        "fingerprint",
        F.col("first.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    Selects the row with the smallest ``doc_id``, with nulls last. Ties are broken by hashes of the
    text and the remaining columns, so the result is deterministic.
    """
    components_df = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys_df = _firsts(components_df, "component").select("first.document")
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).where("copy = 1")
    return deduplicated_df.join(canonical_keys_df, "document", "left_semi").select(
        "row.*"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(text, shingle_words) for text in utf8_texts(texts)]
        return pa.array(fingerprints, pa.int64())

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, "bigint")
    return checkpoint_to_parquet(
        docs.select(
            document_key().alias("document"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the canonical document (``first``) and ``component`` per distinct ``fingerprint``."""
    candidates_df = fingerprints_df.withColumn(
        "first", F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    )
    distinct_df = checkpoint_to_parquet(_firsts(candidates_df, "fingerprint"))
    nodes_df = distinct_df.select(
        F.col("fingerprint").alias("node"), "first", F.lit(1).alias("size")
    )
    components_df = connected_components(
        nodes_df, link_fingerprints(distinct_df, max_distance)
    )
    return components_df.select(
        F.col("node").alias("fingerprint"), "first", "component"
    )


def _firsts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("first").alias("first"))
