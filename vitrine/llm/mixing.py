"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document, and the
remainder is sampled without replacement. Each document has an inclusion probability, 0.4 on
average, and is ranked by the odds of a uniform draw divided by the odds of that probability. The
lowest ranks are selected, up to a sample size fixed in advance in units of ``size``. If ``size`` is
1 for every document, the document count is exact. If it is a word count, a source misses its target
by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.frames import union_all
from vitrine.operators.joins import measured_lookup_join
from vitrine.operators.ranking import with_rank, with_running_totals
from vitrine.scratch import checkpoint_to_parquet

_ADDED_COLUMNS = ("source_size", "target", "inclusion", "copies")

# Ranks are never negative, so this cutoff selects no documents.
_RANK_SENTINEL = -1.0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = checkpoint_to_parquet(docs.select("source").distinct())
    ranked = with_rank(sources, [F.asc_nulls_last("source")], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with one row per source, used to compute each document's copy count.

    Documents need a ``doc_id``, a ``source`` and an integer ``size``. A null source is treated as
    its own source. Documents with a null or zero size get no copies. The random draw is a hash of
    id and size, so sampling is deterministic, and rows that share both or otherwise tie on rank are
    selected or skipped together. Empty input produces an empty mix.
    """

    sources: DataFrame
    preference: Column
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        *,
        preference: Column | None = None,
        budget_share: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ) -> MixPlan:
        """Compute each source's target size and the rank cutoff for sampling an extra copy.

        Args:
            docs: Input documents. They are scanned several times, so materialise their sizes first.
            weights: The ``weight`` of each ``source``. Unlisted sources are excluded from the mix.
            preference: Per-document score from 0 to 1. Within a source, a higher score raises the
                inclusion probability. Null is treated as 0.
            budget_share: Size of the mix as a fraction of the total input size.
            max_copies: Maximum copies per document. Any shortfall caused by this cap is
                redistributed to the other sources by weight.
        """
        preference = F.lit(0.0) if preference is None else preference
        preference = F.least(F.greatest(preference, F.lit(0.0)), F.lit(1.0))
        sources = _aggregate_source_stats(docs, weights, preference)
        mix = cls(_with_targets(sources, budget_share, max_copies), preference, seed)
        sources = mix.sources.join(mix._cut_offs(docs), "key", "left")
        return replace(mix, sources=checkpoint_to_parquet(sources))

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``source_size``, ``target``, ``inclusion`` and ``copies``."""
        extra_copy = F.coalesce(F.col("rank") <= F.col("cut_off"), F.lit(False)).cast(
            "int"
        )
        copies = F.when(
            F.col("size") > 0, F.zeroifnull("certain") + extra_copy
        ).otherwise(0)
        ranked = self._ranked(docs.drop(*_ADDED_COLUMNS))
        return ranked.withColumn("copies", copies).select("row.*", *_ADDED_COLUMNS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` emitted unchanged once per copy."""
        packed = docs.select(
            "doc_id",
            "source",
            "size",
            self.preference.alias("preference"),
            F.struct("*").alias("document"),
        )
        docs_with_copies = replace(self, preference=F.col("preference")).with_copies(
            packed
        )
        exploded_copies = F.explode(F.array_repeat(F.lit(True), "copies"))
        return docs_with_copies.select("document", exploded_copies).select("document.*")

    def _ranked(self, docs: DataFrame) -> DataFrame:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", _size()), 12
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            _source_key(),
            _size().alias("size"),
            self.preference.alias("preference"),
            ((hash_bits + 0.5) / 2**52).alias("draw"),
        )
        # The preference adjustment has zero size-weighted mean and keeps probabilities in [0, 1].
        fraction, draw = F.col("fraction"), F.col("draw")
        centred_preference = F.col("preference") - F.col("mean_preference")
        inclusion_prob = fraction + F.least(fraction, 1 - fraction) * centred_preference
        rank = F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)
        joined = measured_lookup_join(keyed_docs, self.sources, "key")
        return joined.withColumns({"inclusion": inclusion_prob, "rank": rank})

    def _cut_offs(self, docs: DataFrame) -> DataFrame:
        """Find the rank cutoff that brings each source's sample closest to its target size.

        All sources share one running total over balanced partitions, so a very large source is
        spread across many tasks. For each source, a start row subtracts the target sample size and
        an end row resets the total to zero.
        """
        sampled_sources = self.sources.where("fraction > 0")
        quota = F.round(F.col("target") - F.col("certain") * F.col("source_size")).cast(
            "bigint"
        )
        start_rows = sampled_sources.select("key", F.lit(_RANK_SENTINEL), -quota)
        end_rows = sampled_sources.select(
            "key", F.lit(None), quota - F.col("source_size")
        )
        sizes = (
            self._ranked(docs)
            .where("fraction > 0")
            .groupBy("key", "rank")
            .agg(F.sum("size"))
        )
        deltas = union_all(
            df.toDF("key", "rank", "size") for df in (start_rows, sizes, end_rows)
        )
        sort_keys = ["key", F.asc_nulls_last("rank")]
        return (
            with_running_totals(deltas, sort_keys, excess=F.col("size"))
            .where("rank IS NOT NULL")
            .groupBy("key")
            .agg(F.min_by("rank", F.struct(F.abs("excess"), "rank")).alias("cut_off"))
        )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _size() -> Column:
    return F.greatest(F.col("size").cast("bigint"), F.lit(0))


def _aggregate_source_stats(
    docs: DataFrame, weights: DataFrame, preference: Column
) -> DataFrame:
    # Cast to decimal so that the sum is independent of row order.
    weighted_pref = (preference * _size()).cast("decimal(28,6)")
    doc_sizes = docs.select(
        _source_key(), _size().alias("size"), weighted_pref.alias("preferred")
    )
    source_weights = weights.select(_source_key(), F.col("weight").cast("double"))
    mean_preference = F.try_divide(F.sum("preferred").cast("double"), F.sum("size"))
    return checkpoint_to_parquet(
        union_all([doc_sizes, source_weights])
        .groupBy("key")
        .agg(
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.zeroifnull(mean_preference).alias("mean_preference"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` and split its sampling rate into ``certain`` and ``fraction``.

    Sources with the lowest size-to-weight ratio reach ``max_copies`` first. Treating any number of
    them as capped gives a lower bound on the size per unit weight allocated to the rest, so the
    largest of these bounds is the true value.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total, eligible = sources.agg(F.sum(size), F.sum(F.when(weight > 0, size))).first()
    sort_keys = [(size / weight).desc(), "key"]
    running_totals = with_running_totals(
        sources.where(weight > 0), sort_keys, open_size=size, open_weight=weight
    )
    remaining = budget_share * (total or 0) - max_copies * (
        (eligible or 0) - F.col("open_size")
    )
    size_per_weight = (
        running_totals.agg(F.max(remaining / F.col("open_weight"))).first()[0] or 0.0
    )
    target = F.least(weight * size_per_weight, size * float(max_copies))
    rate = F.zeroifnull(F.try_divide(target, size))
    return sources.withColumns(
        {
            "target": target,
            "certain": F.floor(rate).cast("int"),
            "fraction": rate - F.floor(rate),
        }
    )
