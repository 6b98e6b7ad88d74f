"""Exact corpus token counts and a unigram baseline for evaluating language models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import EncodedWords
from vitrine.llm.workers import Batches, map_batches, sliced_batches, make_text_udf
from vitrine.operators.joins import BROADCAST_ROWS, lookup_join
from vitrine.scratch import checkpoint_to_parquet

# Additive smoothing constant applied to every token count, including out-of-vocabulary tokens.
PSEUDO_COUNT = 0.1

_MAX_BROADCAST_TOKEN_LENGTH = 32
_BASELINE_COLUMNS = ("n_tokens", "n_known", "base_score")


@dataclass(frozen=True)
class Vocabulary:
    """The ``occurrences`` of each ``token``. Tokens are lowercased words and the EOS marker."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> Vocabulary:
        """Count the tokens in the ``text`` column. Null or empty text counts as one EOS token."""

        def count_tokens(batches: Batches) -> Batches:
            for batch in sliced_batches(batches):
                tokens = EncodedWords.tokens_of(batch["text"])
                yield pa.record_batch(
                    {"token": tokens.spellings, "n": tokens.spelling_counts()}
                )

        batch_counts = map_batches(
            docs_df.select("text"), count_tokens, "token string, n bigint"
        )
        counts = checkpoint_to_parquet(
            batch_counts.groupBy("token").agg(F.sum("n").alias("occurrences"))
        )
        n_tokens, n_distinct = counts.agg(F.sum("occurrences"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def baseline(
        self, docs_df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
    ) -> DataFrame:
        """Score each row, replacing ``text`` with ``n_tokens``, ``n_known`` and ``base_score``.

        The score is the log10 probability of the text under a smoothed unigram model. Null or
        empty text counts as one EOS token. All rows are scored, including duplicates. Other columns
        are preserved unless their names collide with the three output columns.

        Tokens with a relative frequency above ``1 / broadcast_rows`` are broadcast; there are
        always fewer than ``broadcast_rows`` of them. The remaining tokens are looked up with a
        join, which avoids skew because the hot keys are already handled.
        """
        spark = docs_df.sparkSession
        frequent_df = self.counts.where(
            (F.col("occurrences") > self.n_tokens // broadcast_rows)
            & (F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
        )
        broadcast_counts = spark.sparkContext.broadcast(
            frequent_df.toArrow().combine_chunks()
        )
        score_frequent_udf = make_text_udf(
            spark,
            lambda texts: _score_frequent(
                EncodedWords.tokens_of(texts), broadcast_counts.value
            ),
            "n_tokens bigint, n_frequent bigint, frequent_logs double, others array<string>",
        )
        passthrough = F.struct("*").dropFields("text")
        partial_scores = checkpoint_to_parquet(
            docs_df.drop(*_BASELINE_COLUMNS)
            .select(passthrough.alias("row"), score_frequent_udf("text").alias("found"))
            .select("row", "found.*", F.monotonically_increasing_id().alias("number"))
        )
        unmatched_df = partial_scores.select(
            "number", F.explode("others").alias("token")
        )
        rare_scores = (
            lookup_join(unmatched_df, self.counts, "token", "inner")
            .groupBy("number")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("occurrences") + PSEUDO_COUNT)).alias("rare_logs"),
            )
        )
        log_normalizer = math.log10(
            self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)
        )
        n_known = F.col("n_frequent") + F.zeroifnull("n_rare")
        oov_log_sum = (F.col("n_tokens") - n_known) * math.log10(PSEUDO_COUNT)
        log_count_sum = F.col("frequent_logs") + F.zeroifnull("rare_logs") + oov_log_sum
        return partial_scores.join(rare_scores, "number", "left").select(
            "row.*",
            "n_tokens",
            n_known.alias("n_known"),
            (log_count_sum - F.col("n_tokens") * log_normalizer).alias("base_score"),
        )


def _score_frequent(tokens: EncodedWords, frequent: pa.Table) -> pa.Array:
    """Compute a partial score for each text from the frequent-token lookup table.

    Each result holds the total token count, the number of frequent tokens, the sum of their
    smoothed log counts, and the unmatched tokens.
    """
    counts = frequent["occurrences"].take(
        pc.index_in(tokens.spellings, frequent["token"])
    )
    counts = counts.fill_null(0).to_numpy()
    log_counts = np.where(counts, np.log10(counts + PSEUDO_COUNT), 0)
    is_unmatched = (counts == 0)[tokens.codes]
    offsets = tokens.borders()
    unmatched_offsets = np.searchsorted(np.flatnonzero(is_unmatched), offsets)
    partial_scores = {
        "n_tokens": tokens.per_text,
        "n_frequent": tokens.per_text - np.diff(unmatched_offsets),
        "frequent_logs": np.add.reduceat(log_counts[tokens.codes], offsets[:-1]),
        "others": pa.ListArray.from_arrays(
            unmatched_offsets, tokens.spellings.take(tokens.codes[is_unmatched])
        ),
    }
    return pa.record_batch(partial_scores).to_struct_array()
