"""Exact top-k inner-product search over integer vectors, using pivot-based pruning.

Vectors are scaled and given an extra dimension so that they lie on the unit sphere, where a higher
inner product with a query means a shorter distance to it. The index stores each vector's distances
to a set of pivots. By the triangle inequality, the largest difference between the pivot distances
of a query and a vector is a lower bound on their distance, which gives an upper bound on the score.
Candidates are scored in descending order of that bound until none can reach the k-th best score.

Queries and the index are split into blocks, and each pair of blocks is cogrouped into a cell of
bounded size. Neither side is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.errors import MalformedValueError
from vitrine.llm.workers import make_arrow_udf
from vitrine.scratch import checkpoint_to_parquet

PIVOTS = 32
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 8192

# Exceeds any rounding error in the stored distances, so score upper bounds are never too low.
_ROUNDING_MARGIN = 1e-5
_INITIAL_BATCH_SIZE = 64


class Matches(NamedTuple):
    """The top matches for one query by descending score, and the number of candidates scored."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


@dataclass(frozen=True)
class PivotSpace:
    """Pivots on the unit sphere, and the ``radius`` used to scale vectors into the unit ball."""

    pivots: np.ndarray
    radius: float

    @classmethod
    def choose(cls, sample: np.ndarray, radius: float, n_pivots: int) -> PivotSpace:
        """Select pivots from the sample by farthest-first traversal."""
        points = _lift_to_unit_sphere(sample, radius)
        chosen = []
        min_dist = np.full(len(points), np.inf)
        for _ in range(min(n_pivots, len(points))):
            chosen.append(int(min_dist.argmax()))
            min_dist = np.minimum(
                min_dist, _pairwise_distances(points, points[chosen[-1:]])[:, 0]
            )
        return cls(points[chosen], radius)

    @property
    def dimensions(self) -> int:
        """The vector dimensionality before lifting to the unit sphere."""
        return self.pivots.shape[1] - 1

    def table(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the distance from each vector to each pivot."""
        return _pairwise_distances(
            _lift_to_unit_sphere(vectors, self.radius), self.pivots
        )


class IndexBlock:
    """An in-memory block of indexed vectors and their pivot distances."""

    def __init__(
        self, space: PivotSpace, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray
    ) -> None:
        self._space = space
        self._ids = ids
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(table.T)
        self._gaps = np.empty_like(self._by_pivot)

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> Matches:
        """Return the top ``k`` matches by score, breaking ties by ascending id.

        Candidates are scored in batches that double in size, so the work is vectorised in NumPy.
        """
        upper_bounds = self._ceilings(query)
        candidates = np.argsort(-upper_bounds)
        if excluded_id is not None:
            candidates = candidates[self._ids[candidates] != excluded_id]
        ids = scores = np.empty(0, np.int64)
        n_scored, threshold = 0, -np.inf
        while len(candidates):
            batch_size = max(n_scored, k, _INITIAL_BATCH_SIZE)
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            n_scored += len(batch)
            dots = np.einsum("ij,j->i", self._vectors.take(batch, axis=0), query)
            mask = dots >= threshold
            if mask.any():
                ids = np.append(ids, self._ids[batch[mask]])
                scores = np.append(scores, dots[mask])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                threshold = scores[-1] if len(scores) == k else threshold
                candidates = candidates[upper_bounds[candidates] >= threshold]
        return Matches(ids, scores, n_scored)

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        norm = float(np.linalg.norm(query))
        direction = np.append(query / (norm or 1), 0)
        np.subtract(
            self._by_pivot,
            _pairwise_distances(self._space.pivots, direction[None]),
            self._gaps,
        )
        distance_lower_bound = np.abs(self._gaps, self._gaps).max(axis=0)
        return (
            norm
            * self._space.radius
            * (1 + _ROUNDING_MARGIN - distance_lower_bound**2 / 2)
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of all valid vectors and their ``distances`` to the pivots.

    Rows with a null ``vec_id``, ``vector`` or vector component are dropped from both the index and
    the queries. Short or empty vectors are zero-padded. Duplicate rows are treated as separate
    candidates and separate queries. Other columns are ignored.
    """

    rows: DataFrame
    size: int
    space: PivotSpace

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = PIVOTS, sample_rows: int = PIVOT_SAMPLE
    ) -> PivotIndex:
        """Build the index. Pivots are chosen from ``sample_rows`` rows and affect only speed."""
        valid = _filter_valid_vectors(vectors)
        n_vectors, dimensions, radius = _compute_vector_stats(valid)
        id_hash = F.xxhash64("vec_id")
        # Downsample first, otherwise every partition would send a full sample to a single task.
        downsampled = valid.where(id_hash % max(n_vectors // sample_rows, 1) == 0)
        sample = (
            downsampled.orderBy(id_hash, "vector")
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        points = (
            _to_padded_matrix(sample, dimensions)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        space = PivotSpace.choose(points, radius or 1.0, n_pivots)

        def compute_distances(column: pa.Array) -> pa.Array:
            distances = space.table(_to_padded_matrix(column, dimensions))
            offsets = np.arange(len(distances) + 1) * distances.shape[1]
            return pa.ListArray.from_arrays(offsets, distances.reshape(-1))

        distance_udf = make_arrow_udf(
            vectors.sparkSession, compute_distances, "array<float>"
        )
        return cls(
            _checkpoint_with_row_ids(
                valid.withColumn("distances", distance_udf("vector"))
            ),
            n_vectors,
            space,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the top ``k`` matches per query by inner product, or all if there are fewer.

        Args:
            queries: Rows of ``vec_id`` and ``vector``. The result is empty if there are no queries
                or the index is empty.
            skip_own_id: Exclude indexed rows with the same id as the query.
            block_rows: Approximate number of rows per side that a task holds in memory at a time.

        Returns:
            ``query_id``, ``rank`` (1-based, ties broken by ascending id), ``vec_id`` and ``score``.

        Raises:
            MalformedValueError: Vector norms are so large that a score could overflow 64 bits.
        """
        queries = _checkpoint_with_row_ids(_filter_valid_vectors(queries))
        space = self.space
        n_queries, _, max_norm = _compute_vector_stats(queries)
        if max_norm * space.radius >= 2**63:
            raise MalformedValueError(
                f"a score of {max_norm * space.radius:.3g} would overflow"
            )
        n_blocks = {
            "query_block": n_queries // block_rows + 1,
            "index_block": self.size // block_rows + 1,
        }

        def search_cell(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            return _search_cell(space, query_table, index_table, k, skip_own_id)

        query_groups = _replicate_to_cells(queries, "query_block", n_blocks).groupBy(
            *n_blocks
        )
        index_groups = _replicate_to_cells(self.rows, "index_block", n_blocks).groupBy(
            *n_blocks
        )
        matches = query_groups.cogroup(index_groups).applyInArrow(
            search_cell, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )
        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k)


def quantise(embedding: Column, scale: int) -> Column:
    """Scale each component and round it down to an integer. Non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def _search_cell(
    space: PivotSpace,
    query_table: pa.Table,
    index_table: pa.Table,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    block = IndexBlock(
        space,
        index_table["vec_id"].to_numpy(),
        _to_padded_matrix(index_table["vector"], space.dimensions),
        _to_padded_matrix(index_table["distances"], len(space.pivots)),
    )
    query_ids = query_table["vec_id"].to_numpy()
    queries = _to_padded_matrix(query_table["vector"], space.dimensions)
    matches = [
        block.search(query, k, query_id if skip_own_id else None)
        for query_id, query in zip(query_ids, queries, strict=True)
    ]
    match_counts = np.array([len(match.ids) for match in matches], np.int64)
    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "row": query_table["row"].to_numpy().repeat(match_counts),
            "query_id": query_ids.repeat(match_counts),
            "vec_id": np.concatenate([empty, *(match.ids for match in matches)]),
            "score": np.concatenate([empty, *(match.scores for match in matches)]),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(df.withColumn("row", F.monotonically_increasing_id()))


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimensionality and maximum L2 norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_vectors, dimensions, max_norm = df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squared_norm))
    ).first()
    return n_vectors, dimensions or 1, max_norm or 0.0


def _replicate_to_cells(
    df: DataFrame, partition_col: str, n_blocks: dict[str, int]
) -> DataFrame:
    """Hash rows into ``partition_col`` blocks and replicate them across the other side's blocks."""
    for block_col, count in n_blocks.items():
        hashed_block = F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        df = df.withColumn(
            block_col, hashed_block if block_col == partition_col else all_blocks
        )
    return df


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding or truncating rows to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix[:, :width]


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between two sets of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0)).astype(np.float32)
