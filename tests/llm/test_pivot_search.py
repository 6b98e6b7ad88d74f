"""Tests for pivot search against brute-force k-NN."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_matches_sql,
    make_dataframe,
    make_arrow_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.errors import MalformedValueError
from vitrine.llm import queries
from vitrine.llm.pivot_search import IndexBlock, PivotIndex, PivotSpace

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(rows, k):
    valid_rows = [
        (vec_id, vec)
        for vec_id, vec in rows
        if vec_id is not None and vec is not None and None not in vec
    ]
    neighbors = []
    for query_id, query in valid_rows:
        candidates = [
            (-sum(map(math.prod, zip(query, vec))), vec_id)
            for vec_id, vec in valid_rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize(("spread", "largest_share"), [(3, 0.1), (30, 0.1), (10**4, 1)])
def test_early_termination_returns_exact_top_k(spread, largest_share):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-200, 200, (40, 6))
    vectors = centroids.repeat(100, axis=0) + rng.integers(-spread, spread, (4000, 6))
    ids = rng.permutation(4000)
    space = PivotSpace.choose(
        vectors, np.linalg.norm(vectors, axis=1).max(), n_pivots=32
    )
    block = IndexBlock(space, ids, vectors, space.table(vectors))
    n_scored = []
    for query in vectors[::40]:
        matches = block.search(query, k=5)
        scores = vectors @ query
        top_indices = np.lexsort((ids, -scores))[:5]
        assert matches.ids.tolist() == ids[top_indices].tolist()
        assert matches.scores.tolist() == scores[top_indices].tolist()
        n_scored.append(matches.n_scored)
    assert np.mean(n_scored) <= largest_share * len(vectors)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_ranking_matches_brute_force_on_ties_and_edge_cases(spark, block_rows):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist()))
    rows += [
        (-1, [0, 0, 0]),
        (-2, []),
        (-3, [9]),
        (-4, [1, 1, 1, 10**9]),
        *[(-5, [2, 2, 2])] * 2,
    ]
    rows += [(None, [5, 5, 5]), (-6, None), (-7, [5, None, 5])]
    vectors_df = with_conflicting_columns(make_dataframe(spark, rows, VECTORS_SCHEMA))
    result_df = PivotIndex.build(vectors_df, sample_rows=20).search(
        vectors_df, 4, block_rows=block_rows
    )
    assert_same_rows(collect_rows(result_df), brute_force_knn(rows, 4))


def test_search_handles_empty_input_and_fewer_than_k_vectors(spark):
    vectors_df = make_dataframe(spark, [(1, [1, 2]), (2, [-3, 0])], VECTORS_SCHEMA)
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    index = PivotIndex.build(vectors_df)
    higher_dim_df = make_dataframe(spark, [(1, [1, 1, 7])], VECTORS_SCHEMA)
    assert collect_rows(index.search(higher_dim_df, 5, skip_own_id=False)) == [
        (1, 1, 1, 3),
        (1, 2, 2, -3),
    ]
    assert index.search(empty_df, 5).isEmpty()
    assert PivotIndex.build(empty_df).search(vectors_df, 5).isEmpty()


def test_search_raises_on_potential_score_overflow(spark):
    vectors_df = make_dataframe(spark, [(1, [2**60 + 1]), (2, [3])], VECTORS_SCHEMA)
    index = PivotIndex.build(vectors_df)
    assert collect_rows(index.search(vectors_df.where("vec_id = 2"), 1)) == [
        (2, 1, 1, 3 * 2**60 + 3)
    ]
    with pytest.raises(MalformedValueError):
        index.search(vectors_df, 1)


def test_query_matches_reference_sql_and_skips_invalid_vectors(spark, sample, tmp_path):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").to_pylist()
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    rows += [(-50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    table = make_arrow_table(rows, "vec_id bigint, embedding array<float>")
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.nearest_vectors(spark, str(tmp_path))
    assert_matches_sql(result_df, "nearest_vectors", embeddings=table)
