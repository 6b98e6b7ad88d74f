"""Quality filters based on thresholds and a likelihood ratio, with no Python on the executors.

Unigrams and bigrams are hashed into a fixed number of buckets, as in importance resampling (Xie et
al., NeurIPS 2023). One multinomial over the buckets is fitted to trusted documents and another to
the raw corpus. Each document is scored by the mean log-likelihood ratio of its n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import text_measures as measures
from vitrine.llm.text import text_or_empty, words
from vitrine.llm.text_measures import evaluate_once
from vitrine.operators.frames import literal_array

BUCKETS = 1 << 15

# Smoothing pseudocount per bucket for the trusted corpus, scaled proportionally for the raw corpus.
PRIOR_COUNT = 10.0

# Log ratios are stored as fixed-point integers (thousandths of a nat) so that sums are exact.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        max_repeat_percent: Maximum percentage of words in repeated passages.
        min_log_ratio: Minimum mean log ratio, in nats. At 0, a document is equally likely under
            both multinomials. The default is slightly lower to allow for sampling noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.1


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of trusted to raw probability, in thousandths of a nat."""

    steps: tuple[int, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
    ) -> LikelihoodRatio:
        """Fit log ratios to the ``text`` n-grams of both corpora, collecting only bucket counts.

        If either corpus has no words, there is nothing to compare and every log ratio is 0.
        """
        trusted_counts = _bucket_counts(trusted, buckets)
        raw_counts = _bucket_counts(raw, buckets)
        trusted_total = sum(trusted_counts)
        raw_total = sum(raw_counts)
        if not trusted_total or not raw_total:
            return cls((0,) * buckets)
        prior = PRIOR_COUNT / trusted_total
        ratios = (
            (trusted_count / trusted_total + prior) / (raw_count / raw_total + prior)
            for trusted_count, raw_count in zip(trusted_counts, raw_counts, strict=True)
        )
        return cls(tuple(round(math.log(ratio) * _STEPS_PER_NAT) for ratio in ratios))

    def mean_over(self, ngrams: Column) -> Column:
        """Return the mean log ratio of an array of n-gram hashes, or 0 if it is empty."""
        log_ratios = literal_array(self.steps, "int")
        buckets = len(self.steps)
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("bigint"),
            lambda acc, ngram: acc + F.get(log_ratios, _bucket(ngram, buckets)),
        )
        return total / F.greatest(F.size(ngrams), F.lit(1)) / _STEPS_PER_NAT


def apply_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags on each row's full ``text``, without a shuffle.

    Results depend only on the text, so null ids and duplicate rows need no special handling. All
    metrics are 0 for null or empty text. Thresholds are inclusive. Output columns overwrite
    existing columns of the same name, and other columns are preserved.

    Returns:
        The input rows with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
        ``n_repeat_words``, ``log_ratio``, ``base_failed`` (too short or too repetitive) and
        ``kept`` (passes both the base checks and the log ratio threshold).
    """
    text = text_or_empty()

    def build_metrics(unigrams: Column, bigrams: Column, n_chars: Column) -> Column:
        counts = {
            "n_words": F.size(unigrams),
            "word_chars": n_chars,
            "n_symbols": measures.symbol_count(text),
            "n_dup_lines": measures.duplicate_line_count(text),
            "n_repeat_words": measures.repeated_word_count(bigrams),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            evaluate_once(F.concat(unigrams, bigrams), model.mean_over).alias(
                "log_ratio"
            ),
        )

    def compute_metrics(tokens: Column) -> Column:
        n_chars = F.length(F.concat_ws("", tokens))
        return _with_ngrams(
            tokens, lambda unigrams, bigrams: build_metrics(unigrams, bigrams, n_chars)
        )

    metrics = F.inline(F.array(evaluate_once(words(text), compute_metrics)))
    scored = docs.drop(*docs.select(metrics).columns).select("*", metrics)
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    ratio_passed = F.col("log_ratio") >= thresholds.min_log_ratio
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ratio_passed}
    )


def _with_ngrams(tokens: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the unigram and bigram hashes of ``tokens``, evaluating each only once."""
    return evaluate_once(
        measures.word_hashes(tokens),
        lambda unigrams: evaluate_once(
            measures.doubled_ngrams(unigrams, 1),
            lambda bigrams: func(unigrams, bigrams),
        ),
    )


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    ngrams = docs.select(
        F.explode(_with_ngrams(words(text_or_empty()), F.concat)).alias("ngram")
    )
    counts = dict(ngrams.groupBy(_bucket(F.col("ngram"), buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]
