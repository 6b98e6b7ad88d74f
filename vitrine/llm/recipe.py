"""Operator configuration shared by the named queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.errors import SettingsError
from vitrine.llm.mixing import MixPlan, assign_cyclic_weights
from vitrine.llm.quality_classifier import QualityClassifier
from vitrine.llm.text import text_or_empty, words
from vitrine.llm.tokenizing import Encoder
from vitrine.scratch import checkpoint_to_parquet
from vitrine.sources.files import read_source

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.5

# Word count at which a document gets half the sampling weight of a very long document.
_PREFERENCE_MIDPOINT_WORDS = 100


def load_encoder(spark: SparkSession, tokenizer_folder: str | None = None) -> Encoder:
    """Load the corpus tokenizer from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Encoder.load(spark, str(Path(folder) / TOKENIZER_FILE), END_ID)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def held_out_from_classifier() -> Column:
    """Return a predicate for the classifier's test split, one third of the documents."""
    return in_fold(1, 3)


def train_quality_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Train a classifier on ``docs`` using the labels in ``folder``, excluding the test split."""
    labels_df = read_source(docs.sparkSession, folder, "labels")
    return QualityClassifier.train(docs, labels_df.where(~held_out_from_classifier()))


def word_count() -> Column:
    """Count the words in ``text``. Used as the document size for source mixing."""
    return F.size(words(text_or_empty())).cast("bigint")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size``, checkpointed to Parquet."""
    return checkpoint_to_parquet(
        docs.select("doc_id", "source", word_count().alias("size"))
    )


def plan_source_mix(sizes_df: DataFrame) -> MixPlan:
    """Plan a source mix the same size as the corpus, weighting full articles above fragments."""
    preference = F.col("size") / (F.col("size") + _PREFERENCE_MIDPOINT_WORDS)
    return MixPlan.plan(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), preference=preference
    )
