"""Line-level deduplication of boilerplate such as menus, notices and licence texts.

Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lower-casing
A to Z. Each is identified by a 128-bit hash, so the risk of accidental collisions is negligible.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.line_ledger import LineIndex
from vitrine.llm.text import document_key, utf8_texts
from vitrine.llm.workers import Batches, map_batches, sliced_batches
from vitrine.operators.joins import lookup_join
from vitrine.scratch import generate_scratch_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Each such line is kept only in the document with the largest ``doc_id``. Lines shorter than
    ``min_chars`` code points are always kept. The corpus is loaded into a new ``LineIndex`` in
    ``batches`` of descending ids. The batch count limits the size of each step and does not affect
    the result.

    Rows sharing a ``doc_id`` count as one document, and a null id is treated as the smallest. Empty
    input produces empty output. See ``drop_common_lines`` for details of the output.
    """
    spark = docs.sparkSession
    scratch_dir = generate_scratch_path(spark, "lines")
    quantiles = [(batch + 1) / batches for batch in range(batches)]
    bounds = sorted(set(docs.approxQuantile("doc_id", quantiles, 0.01)[:-1]))
    batch = sum(
        ((F.col("document.doc_id") <= bound).cast("int") for bound in bounds), F.lit(0)
    )
    hashed = hash_lines(docs, min_chars).withColumn(
        "batch", F.ifnull(batch, F.lit(len(bounds)))
    )
    hashed.write.parquet(f"{scratch_dir}/hashes", partitionBy="batch")
    lines = spark.read.schema(hashed.schema).parquet(f"{scratch_dir}/hashes")

    index = LineIndex(spark, f"{scratch_dir}/ledger", seats=min_documents)
    for batch_id in range(len(bounds) + 1):
        index.add(
            batch_id,
            lines.where(F.col("batch") == batch_id).select("line_hash", "document.*"),
        )
    return drop_common_lines(docs, lines, index)


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``document``, ``position`` and ``line_hash`` for each line meeting ``min_chars``."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in sliced_batches(batches):
            row_indices, positions, hashes = [], [], []
            for row_index, text in enumerate(utf8_texts(batch["text"])):
                for position, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key.decode(errors="replace")) >= min_chars:
                        row_indices.append(row_index)
                        positions.append(position)
                        hashes.append(xxhash.xxh3_128_digest(key))
            yield pa.record_batch(
                {
                    "document": batch["document"].take(np.array(row_indices, np.int64)),
                    "position": pa.array(positions, pa.int32()),
                    "line_hash": pa.array(hashes, pa.binary()),
                }
            )

    keyed = docs.select(document_key().alias("document"), "text")
    key_type = keyed.schema["document"].dataType.simpleString()
    return map_batches(
        keyed, hash_batches, f"document {key_type}, position int, line_hash binary"
    )


def drop_common_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Remove common lines from each ``text``, except in the document chosen to keep them.

    All rows are preserved, including duplicates and rows that lose every line. A null or empty text
    counts as one empty line and is left unchanged. Adds or replaces ``n_lines`` (the count before
    removal) and ``n_dropped``. All other columns are preserved.

    Args:
        lines: The output of ``hash_lines`` for ``docs``.
    """
    to_drop = (
        lookup_join(lines, index.common_lines(), "line_hash", "inner")
        .where(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    keyed = docs.drop("n_lines", "n_dropped").select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    doc_lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    joined = lookup_join(keyed, to_drop, "document").withColumn(
        "lines", F.explode(F.array(doc_lines))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    return joined.select(
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .alias("row"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")
