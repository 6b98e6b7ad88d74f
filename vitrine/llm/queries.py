"""Named queries that each run one corpus operator on a directory of tables and report the results.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). Text and token IDs are reported as digests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import recipe
from vitrine.llm.language_model import LanguageModel
from vitrine.llm.line_dedup import deduplicate_lines
from vitrine.llm.packing import pack_documents
from vitrine.llm.pivot_search import PivotIndex, quantise
from vitrine.llm.quality_rules import LikelihoodRatio, apply_rules
from vitrine.llm.simhash import near_duplicate_groups
from vitrine.llm.text import text_or_empty
from vitrine.llm.token_store import TokenStore
from vitrine.llm.vocabulary import Vocabulary
from vitrine.llm.workers import make_arrow_udf
from vitrine.operators.joins import KeySet
from vitrine.scratch import generate_scratch_path
from vitrine.sources.files import read_source


def token_files(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token IDs, then read back and summarize each one."""
    store = TokenStore(spark, generate_scratch_path(spark, "tokens"))
    store.write(
        _read_texts(spark, folder), recipe.load_encoder(spark, tokenizer_folder)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    encoder = recipe.load_encoder(spark, tokenizer_folder)
    id_type = encoder.id_type

    def compute_checksums(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in pieces
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    checksum = make_arrow_udf(spark, compute_checksums, "bigint")("ids").alias(
        "ids_crc32"
    )
    return pack_documents(_read_texts(spark, folder), encoder).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with an n-gram model and a unigram baseline trained on a 90% split."""
    docs = _read_texts(spark, folder).withColumn("held_out", recipe.in_fold(0, 10))
    train_df = docs.where(~F.col("held_out"))
    vocabulary = Vocabulary.of(train_df)
    scored_df = vocabulary.baseline(
        LanguageModel.train(train_df, vocabulary).score(docs)
    )
    train_tokens = F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample sources by weight and return the number of words each document contributes."""
    sizes_df = recipe.document_sizes(read_source(spark, folder, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed_df = recipe.plan_source_mix(sizes_df).with_copies(sizes_df)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "inclusion"
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return top-k inner product matches for each vector whose ID is a multiple of ``every``."""
    vectors_df = read_source(spark, folder, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.where(F.col("vec_id") % every == 0), k
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by three or more documents and return line counts and text digests."""
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicate_lines(_read_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a quality classifier trained on two thirds of the labels."""
    docs = _read_texts(spark, folder)
    held_out = recipe.held_out_from_classifier().alias("held_out")
    predicted = (
        (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored_df = recipe.train_quality_classifier(docs, folder).score(docs)
    return scored_df.select("doc_id", held_out, "score", predicted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all documents with threshold rules and a likelihood ratio fit on positive labels."""
    docs = _read_texts(spark, folder)
    labels_df = read_source(spark, folder, "labels")
    high_quality_docs = KeySet.of(
        labels_df.where("quality = 1").select("doc_id")
    ).inside(docs)
    return apply_rules(docs, LikelihoodRatio.fit(high_quality_docs, docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "documents").select("doc_id", "text")
