"""Classify document quality with a small neural network over pooled word vectors.

The word vectors are learned from the whole corpus without labels. The network is trained on a
bounded sample of the labelled documents. A document's score depends only on its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.network import Network
from vitrine.llm.random_indexing import POOLED_FEATURES, WordVectors
from vitrine.llm.workers import to_binary_rows, flatten_binary_rows, make_text_udf
from vitrine.operators.joins import lookup_join, sized_lookup_join

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. Its broadcast ``WordVectors`` have a fixed size of 9 MB."""

    vectors: Broadcast
    network: Network

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``docs``, using ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

        Labels with a null id, a null value or no matching document are ignored. Labels are averaged
        per id, and duplicate ids produce a single training example. With no training examples,
        every score is 0.5.

        Args:
            max_examples: Maximum number of labelled documents to train the network on, sampled by
                id hash. Their features (0.5 KB per document) are collected to the driver.
        """
        spark = docs.sparkSession
        vectors = spark.sparkContext.broadcast(WordVectors.learn(docs))

        def extract_features(texts: pa.Array) -> pa.Array:
            pooled = vectors.value.pool(texts).astype("<f4").reshape(-1)
            return to_binary_rows(pooled, np.arange(len(texts) + 1) * POOLED_FEATURES)

        mean_labels = (
            labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
        )
        sample = (
            lookup_join(
                mean_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
            .limit(max_examples)
        )
        examples = (
            sized_lookup_join(
                docs.select("doc_id", "text"), sample, max_examples, "doc_id", "inner"
            )
            .withColumn(
                "features", make_text_udf(spark, extract_features, "binary")("text")
            )
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = flatten_binary_rows(examples["features"], "<f4").reshape(
            -1, POOLED_FEATURES
        )
        return cls(vectors, Network.train(features, examples["label"].to_numpy(), seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the predicted probability that the quality is 1.

        Each row is scored on its full ``text``, regardless of other columns or duplicate rows.
        Null, empty and blank texts all get the same score.
        """
        return docs.withColumn("score", self._probability(docs))

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        vectors, network = self.vectors, self.network
        return make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(network.probabilities(vectors.value.pool(texts))),
            "double",
        )("text")
