"""Tests for the log-frequency Bloom filter, the n-gram model and the exact unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_matches_sql,
    make_dataframe,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import queries
from vitrine.llm.bloom_counts import LEVEL_COUNTS, BloomCounts
from vitrine.llm.language_model import LanguageModel, Smoothing
from vitrine.llm.vocabulary import Vocabulary


def tokens_of(text):
    return [*split_words(ascii_lower(text)), ""]


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    states = np.cumsum(rng.choices([1, 7], k=60)) % 30
    return " ".join(f"w{state}" for state in states)


def build_exact_scorer(texts, smoothing):
    """Build a reference scorer that stores n-gram counts in a dict instead of a Bloom filter."""
    counts = Counter()
    for tokens in (("", *tokens_of(text)) for text in texts):
        for stop in range(2, len(tokens) + 1):
            counts.update(
                tokens[start:stop]
                for start in range(max(stop - smoothing.order, 0), stop)
            )
    quantized = Counter(
        {ngram: LEVEL_COUNTS[count.bit_length()] for ngram, count in counts.items()}
    )
    total = (
        sum(count + 0.1 for ngram, count in quantized.items() if len(ngram) == 1) + 0.1
    )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (quantized[ngram] + 0.1) / total
        context_count = quantized[ngram[:-1]]
        weight = smoothing.trust * context_count / (context_count + smoothing.doubt)
        return weight * quantized[ngram] / (context_count or 1) + (
            1 - weight
        ) * estimate_probability(ngram[1:])

    def score(text):
        tokens = ("", *tokens_of(text))
        ngrams = (
            tokens[:stop][-smoothing.order :] for stop in range(2, len(tokens) + 1)
        )
        return sum(math.log10(estimate_probability(ngram)) for ngram in ngrams)

    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, unseen_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    true_levels = np.array([int(count).bit_length() for count in counts])
    bloom = BloomCounts.of(keys, counts)
    assert (bloom.levels(keys) >= true_levels).all()
    assert (bloom.levels(keys) > true_levels).mean() < 0.02
    assert (bloom.levels(unseen_keys) > 0).mean() < 0.02
    assert (bloom.levels(keys, at_most=2) == np.minimum(bloom.levels(keys), 2)).all()


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_model_and_prefer_natural_word_order(spark, order):
    smoothing = Smoothing(order, doubt=5)
    train_texts = [generate_markov_text(seed) for seed in range(100)]
    train_df = make_dataframe(spark, list(enumerate(train_texts)))
    natural_texts = [generate_markov_text(seed) for seed in range(100, 110)]
    held_out_texts = [
        *natural_texts,
        *(" ".join(reversed(text.split())) for text in natural_texts),
    ]
    model = LanguageModel.train(train_df, Vocabulary.of(train_df), smoothing)

    scored_rows = collect_rows(
        model.score(make_dataframe(spark, list(enumerate(held_out_texts)))),
        "doc_id",
        "score",
    )
    scores = [score for _, score in scored_rows]
    assert scores == pytest.approx(
        list(map(build_exact_scorer(train_texts, smoothing), held_out_texts)), abs=2
    )
    assert min(scores[:10]) > max(scores[10:]) + 50


def test_broadcast_and_shuffle_scores_match_on_edge_cases(spark, many_partitions):
    docs_df = with_conflicting_columns(make_dataframe(spark, EDGE_CASE_DOCUMENTS))
    for train_df in (docs_df, docs_df.where("doc_id = 50")):
        model = LanguageModel.train(
            train_df, Vocabulary.of(train_df), Smoothing(order=3)
        )
        broadcast_df = model.score(docs_df)
        shuffle_df = model.score(docs_df, broadcast_bytes=0)
        assert broadcast_df.dtypes == shuffle_df.dtypes
        scored_rows = collect_rows(broadcast_df)
        assert_same_rows(collect_rows(shuffle_df), scored_rows)
        assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
            -math.inf < row[-1] < 0 for row in scored_rows
        )


@pytest.mark.parametrize("broadcast_rows", [1, 100, 10**6])
def test_baseline_is_exact_for_any_broadcast_limit(spark, broadcast_rows):
    train_rows = EDGE_CASE_DOCUMENTS[::2]
    counts = Counter(token for _, text, _ in train_rows for token in tokens_of(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
        )
        for doc_id, tokens in (
            (doc_id, tokens_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        )
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, EDGE_CASE_DOCUMENTS))
    result_df = Vocabulary.of(make_dataframe(spark, train_rows)).baseline(
        docs_df, broadcast_rows
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )


def test_empty_training_set_yields_zero_scores(spark):
    empty_df = make_dataframe(spark, [])
    vocabulary = Vocabulary.of(empty_df)
    model = LanguageModel.train(empty_df, vocabulary)
    scored_df = vocabulary.baseline(model.score(make_dataframe(spark, [(1, "a b")])))
    assert collect_rows(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0, 0)
    ]
    assert vocabulary.baseline(model.score(empty_df)).isEmpty()


def test_query_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, sample, sample_documents
):
    result_df = queries.language_model_scores(spark, sample)
    assert_matches_sql(result_df, "unigram_scores", documents=sample_documents)
    baseline_score, model_score = (
        result_df.where("held_out").groupBy().sum("base_score", "score").first()
    )
    assert baseline_score < model_score < 0
