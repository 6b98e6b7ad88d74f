"""Test text metrics against their SQL definition and the likelihood ratio on synthetic data."""

import math
import random

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_dataframe,
    generate_text,
    make_arrow_table,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_rows, sample_folder
from vitrine.llm import queries
from vitrine.llm.quality_rules import PRIOR_COUNT, LikelihoodRatio, apply_rules
from vitrine.sources.files import read_source

NEUTRAL = LikelihoodRatio((0,))


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_rule_thresholds_are_inclusive(spark):
    repeated = f"{make_numbered_words(0, 9)} x {make_numbered_words(0, 9)}"
    texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        *(f"{repeated} {make_numbered_words(9, n)}" for n in (40, 41)),
    ]
    result = apply_rules(make_dataframe(spark, list(enumerate(texts))), NEUTRAL)
    assert collect_rows(result, "n_words", "n_repeat_words", "base_failed", "kept") == [
        (19, 0, True, False),
        (20, 0, False, True),
        (59, 18, True, False),
        (60, 18, False, True),
    ]


def test_metrics_match_sql_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a\n", "b ", "b\n", "b\r\n", " \n", "<b>\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=size)) for size in range(5, 200, 3)
    ]
    rows = list(enumerate(texts))
    result = apply_rules(make_dataframe(spark, rows), NEUTRAL).drop(
        "text", "source", "log_ratio"
    )
    assert_matches_sql(
        result, "text_measures", documents=make_arrow_table(rows, DOCUMENTS_SCHEMA)
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    trusted = [(1, "a b")] * 100
    ratio = LikelihoodRatio.fit(
        make_dataframe(spark, trusted),
        make_dataframe(spark, trusted + [(2, "c")] * 300),
    )
    prior = PRIOR_COUNT / 300
    good = math.log((1 / 3 + prior) / (1 / 6 + prior))
    bad = math.log(prior / (1 / 2 + prior))
    scored_df = apply_rules(
        make_dataframe(spark, list(enumerate(["a b", "c", "a b c", None]))), ratio
    )
    actual = [value for _, value in collect_rows(scored_df, "doc_id", "log_ratio")]
    assert actual == pytest.approx([good, bad, (3 * good + bad) / 5, 0], abs=1e-3)


def test_rules_preserve_edge_case_rows_and_columns_without_python_udf_or_shuffle(spark):
    clean_rows = [(n, generate_text(n, 200), "a") for n in range(100, 140)]
    noisy_rows = [
        (n, " | ".join(generate_text(n, 200).split()), "a") for n in range(140, 150)
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, clean_rows + noisy_rows + EDGE_CASE_DOCUMENTS)
    )
    result = apply_rules(
        docs, LikelihoodRatio.fit(docs.where("doc_id BETWEEN 100 AND 119"), docs)
    )
    assert result.count() == docs.count() and set(docs.columns) < set(result.columns)
    kept_df = result.where("kept")
    assert collect_rows(kept_df, "doc_id") == [
        (n,) for n in (6, 50, 50, *range(100, 140), 2**62, 2**62, None)
    ]
    assert not any(node in physical_plan(kept_df) for node in ("Python", "Exchange"))


def test_fit_on_empty_corpus_gives_neutral_ratio(spark):
    empty_df = make_dataframe(spark, [])
    assert not any(
        LikelihoodRatio.fit(empty_df, make_dataframe(spark, [(1, "a")])).steps
    )
    assert apply_rules(empty_df, LikelihoodRatio.fit(empty_df, empty_df)).isEmpty()


def test_query_matches_sql_definition(spark, sample, sample_documents):
    result = queries.quality_rule_results(spark, sample)
    assert_matches_sql(result, "text_measures", documents=sample_documents)


def test_predictions_agree_with_labels_outside_trusted_set(spark):
    docs, labels = (
        read_source(spark, sample_folder("sf0.01"), t) for t in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id")
    ratio = LikelihoodRatio.fit(
        labelled_df.where("quality = 1 AND doc_id % 4 > 0"), docs
    )
    scored_pdf = apply_rules(
        labelled_df.where("quality = 0 OR doc_id % 4 = 0"), ratio
    ).toPandas()
    pass_rates = scored_pdf[~scored_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.2 and pass_rates[1] > 0.95
