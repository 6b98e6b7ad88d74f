"""Test mix targets against iterative reallocation and samples against inclusion probabilities."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_dataframe, with_conflicting_columns, split_words
from tests.support import collect_rows
from vitrine.llm import queries
from vitrine.llm.mixing import MixPlan, assign_cyclic_weights

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(rows):
    """Assert that (source, size, source_size, target, copies) rows meet each source's target."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, *_, copies in rows:
        source_sizes[source] += size
        sampled_sizes[source] += size * copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_expected_targets(source_sizes)
    for source, size, source_size, target, copies in rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 0.5
        assert copies <= 3 and (not size or abs(copies - target / source_size) < 1)


def test_skewed_sources_meet_targets(spark, many_partitions):
    rng = random.Random(1)
    doc_counts = {
        "hot": 900,
        "Z": 300,
        "": 3,
        "é": 25,
        "b": 150,
        "c": 2,
        "d": 60,
        None: 90,
    }
    rows = [
        (doc_id, source, rng.randint(0, 90))
        for doc_id, source in enumerate(Counter(doc_counts).elements())
    ]

    def mix_sources(docs_df):
        return MixPlan.plan(
            docs_df, assign_cyclic_weights(docs_df, [1, 2, 3])
        ).with_copies(docs_df)

    result_df = mix_sources(make_dataframe(spark, rows, SIZED_DOCUMENTS_SCHEMA))
    assert_meets_targets(
        collect_rows(result_df, "source", "size", "source_size", "target", "copies")
    )
    assert collect_rows(
        mix_sources(make_dataframe(spark, rows[::-1], SIZED_DOCUMENTS_SCHEMA))
    ) == collect_rows(result_df)


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size"
    )
    preference = F.col("doc_id") % 5 / 4
    plan = MixPlan.plan(
        docs_df,
        make_dataframe(spark, [("a", 1)], WEIGHTS_SCHEMA),
        preference=preference,
        budget_share=1.4,
    )
    stats_df = (
        plan.with_copies(docs_df)
        .groupBy("inclusion")
        .agg(F.avg("copies") - 1, F.sum("copies"))
    )
    inclusion, frequency, copies = np.array(collect_rows(stats_df)).T
    assert copies.sum() == 28_000
    assert inclusion == pytest.approx([0.2, 0.3, 0.4, 0.5, 0.6])
    assert frequency == pytest.approx(inclusion, abs=0.025)


def test_upsampling_replicates_edge_case_rows_unchanged(spark):
    rows = [
        (None, None, 4),
        *[(1, None, 4)] * 2,
        (2, None, None),
        (3, None, 0),
        (4, "x", 99),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    )
    mixed_df = MixPlan.plan(
        docs_df, make_dataframe(spark, [(None, 1), ("absent", 5)], WEIGHTS_SCHEMA)
    ).apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_rows(mixed_df, "doc_id", "copies")) == {
        (None, "extra"): 3,
        (1, "extra"): 6,
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_dataframe(spark, [], SIZED_DOCUMENTS_SCHEMA)
    assert (
        MixPlan.plan(docs_df, assign_cyclic_weights(docs_df, [1]))
        .apply(docs_df)
        .isEmpty()
    )


def test_query_mixes_all_documents_by_word_count(spark, sample, sample_documents):
    docs_by_id = {row["doc_id"]: row for row in sample_documents.to_pylist()}
    result = queries.source_mix(spark, sample).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        (doc_id, len(split_words(row["text"]))) for doc_id, row in docs_by_id.items()
    )
    assert all(row.taken == row.size * row.copies for row in result)
    assert_meets_targets(
        [(docs_by_id[row[0]]["source"], *row[1:4], row.copies) for row in result]
    )
