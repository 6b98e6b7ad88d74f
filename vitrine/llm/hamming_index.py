"""Near-duplicate matching of 64-bit fingerprints by Hamming distance, using multi-index hashing.

If two fingerprints differ in at most r bits, one of their two halves differs in at most r / 2
(Norouzi, Punjani and Fleet, CVPR 2012). Each half therefore indexes a table, each fingerprint
probes both tables with every value in that smaller Hamming ball around its own half, and the
resulting candidates are verified on all 64 bits.

Near-duplicates cluster in a few buckets. To avoid truncating an oversized bucket or comparing it
pairwise, its remaining bits are recursively halved and indexed until every bucket is small.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.workers import Batches, map_batches
from vitrine.operators.frames import literal_array, spread, union_all
from vitrine.operators.joins import KeySet, lookup_join
from vitrine.scratch import checkpoint_to_parquet

MAX_BUCKET_SIZE = 256

# A bucket holds the fingerprints that match ``fixed`` outside the segment starting at ``free_at``.
_BUCKET_KEY = ["free_at", "fixed"]
_SEGMENT_WIDTHS = (32, 16, 8, 4, 2, 1)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs. Those pairs
    never leave a task, because their number is quadratic in the size of a near-duplicate cluster.
    Each iteration runs separately from materialised rows, so query plans do not grow with depth.

    Args:
        fingerprints: A materialised table of distinct ``fingerprint`` values.
        max_bucket_size: The maximum number of candidates per probe, at least 2. It affects only
            performance.
    """
    entries = fingerprints.select("fingerprint", F.lit(0).alias("free_at"))
    probes = spread(entries, "fingerprint").withColumn("target", F.col("fingerprint"))
    edges = []
    for width in _SEGMENT_WIDTHS:
        entries = _with_bucket_key(_explode_halves(entries), "fingerprint", width)
        probes = _with_bucket_key(
            _expand_hamming_balls(_explode_halves(probes), width, max_distance),
            "target",
            width,
        )
        if not edges:
            # Matching is symmetric, so only probe from the fingerprint with the larger half.
            probes = probes.where("target <= fingerprint")
        sizes = entries.groupBy(_BUCKET_KEY).count()
        oversized = KeySet.of(
            sizes.where(F.col("count") > max(max_bucket_size, 2)).select(_BUCKET_KEY)
        )
        buckets = oversized.outside(entries).groupBy(_BUCKET_KEY)
        buckets = buckets.agg(F.collect_list("fingerprint").alias("members"))
        matches = lookup_join(oversized.outside(probes), buckets, _BUCKET_KEY, "inner")
        edges.append(checkpoint_to_parquet(_link_candidates(matches, max_distance)))
        if not oversized.size:
            break
        entries = checkpoint_to_parquet(oversized.inside(entries))
        probes = checkpoint_to_parquet(oversized.inside(probes))
        probes = spread(probes, "fingerprint", probes.count() * width)
    return union_all(edges).distinct()


def _link_candidates(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting each ``fingerprint`` to its ``members`` within ``max_distance``."""
    candidates = matches.where("members <> array(fingerprint)")
    return map_batches(
        candidates.select("fingerprint", "members"),
        lambda batches: _verify_candidates(batches, max_distance),
        "a bigint, b bigint",
    ).distinct()


def _explode_halves(df: DataFrame) -> DataFrame:
    """Emit each row twice, with ``half`` selecting the lower or upper free bits to fix next."""
    return df.withColumn("half", F.explode(F.lit([0, 1])))


def _expand_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Expand each ``target`` to all bit-flip variants within half its remaining distance budget.

    The upper half uses a slightly tighter bound, since the lower half already covers an even split.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    return (
        probes.withColumn("flip", F.explode(literal_array(flip_masks, "bigint")))
        .where(
            f"bit_count(target ^ fingerprint) + 2 * bit_count(flip) + half <= {max_distance:d}"
        )
        .withColumn(
            "target", F.expr(f"target ^ shiftleft(flip, free_at + half * {width})")
        )
        .drop("flip")
    )


def _with_bucket_key(df: DataFrame, value_col: str, width: int) -> DataFrame:
    free_at = F.col("free_at") + (1 - F.col("half")) * width
    fixed = F.expr(f"{value_col} & ~shiftleft({(1 << width) - 1}L, free_at)")
    return df.withColumn("free_at", free_at).withColumn("fixed", fixed).drop("half")


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        candidates = batch["members"].flatten().to_numpy()
        queries = (
            batch["fingerprint"].to_numpy().repeat(batch["members"].value_lengths())
        )
        is_match = (
            np.bitwise_count((candidates ^ queries).view(np.uint64)) <= max_distance
        )
        nodes, edges = np.unique(
            [queries[is_match], candidates[is_match]], return_inverse=True
        )
        roots = nodes[_find_component_roots(len(nodes), edges.reshape(2, -1))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
