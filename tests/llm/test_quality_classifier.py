"""Tests for the quality classifier: word vectors, network, calibration and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, sample_folder
from vitrine.llm import queries
from vitrine.llm.network import Network, fit_temperature
from vitrine.llm.quality_classifier import QualityClassifier
from vitrine.llm.random_indexing import DIMENSIONS, WordVectors
from vitrine.sources.files import read_source

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(text):
    """Corrupt text to simulate a low-quality document."""
    return "!! ".join(text.upper().split())


def test_words_with_same_context_have_cosine_similarity_one(spark):
    texts = [
        "a cat purrs",
        "a kitten purrs",
        "one stone sinks",
        *[generate_text(1, 50)] * 5,
    ]
    vectors = WordVectors.learn(make_dataframe(spark, list(enumerate(texts))))
    cat, kitten, stone = vectors.pool(pa.array(["cat", "kitten", "stone"]))[
        :, :DIMENSIONS
    ]
    assert cat @ kitten == pytest.approx(1, abs=1e-5)
    assert abs(cat @ stone) < 0.5
    assert not vectors.pool(pa.array([None, "", " "])).any()
    reordered_vectors = WordVectors.learn(
        make_dataframe(spark, list(enumerate(texts[::-1])))
    )
    assert (reordered_vectors.table == vectors.table).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_noisy_xnor_with_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.choice([-1.0, 1.0], (4000, 2))
    true_labels = features[:, 0] == features[:, 1]
    network = Network.train(
        features, (true_labels ^ (rng.random(4000) < 0.2)).astype(float)
    )
    assert network.probabilities(features) == pytest.approx(
        np.where(true_labels, 0.8, 0.2), abs=0.05
    )


def test_edge_case_documents_and_labels_yield_one_probability_per_row(spark):
    rows = [
        (i, generate_text(i, 40) if i % 2 else corrupt_text(generate_text(i, 40)), "a")
        for i in range(100, 180)
    ]
    labels = [(i, i % 2) for i in range(100, 160)]
    labels += [(None, 1), (161, None), (999, 0), (50, 0), (50, 1), (101, 1)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    classifier = QualityClassifier.train(
        docs_df,
        with_conflicting_columns(make_dataframe(spark, labels, LABELS_SCHEMA)),
        50,
    )

    scores = collect_rows(classifier.score(docs_df), "doc_id", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[0][1] == pytest.approx(scores[1][1]) == scores[2][1]
    filtered_df = classifier.keep(docs_df.where("doc_id BETWEEN 160 AND 179"))
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (i, "extra") for i in range(161, 180, 2)
    ]


def test_empty_training_set_yields_probability_one_half(spark):
    classifier = QualityClassifier.train(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_rows(
        classifier.score(make_dataframe(spark, [(1, "text")])), "score"
    ) == [(0.5,)]
    assert classifier.score(make_dataframe(spark, [])).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    sample_dir = sample_folder("sf0.01")
    scores_df = queries.quality_scores(spark, sample_dir)
    labeled_df = scores_df.join(read_source(spark, sample_dir, "labels"), "doc_id")
    held_out_pdf = labeled_df.where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.02

    flipped_labels_df = labeled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        collect_rows(queries.quality_scores(spark, str(tmp_path))),
        collect_rows(scores_df),
    )
