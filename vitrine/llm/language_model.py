"""An n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. A token's probability starts as its
additively smoothed frequency, and is then interpolated with its frequency after each longer
context. More frequent contexts get more weight. All counts come from filter lookups.

The filter is broadcast if it fits within the size threshold. Otherwise the n-grams of each block of
documents are shuffled to the filter's parts. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vitrine.llm.bloom_counts import (
    LEVEL_COUNTS,
    MAX_LEVEL,
    StoredCounts,
    serialize_by_part,
)
from vitrine.llm.text import EncodedWords, mix64
from vitrine.llm.vocabulary import PSEUDO_COUNT, Vocabulary
from vitrine.llm.workers import (
    Batches,
    flatten_binary_rows,
    sliced_batches,
    make_text_udf,
)
from vitrine.scratch import checkpoint_to_parquet

BROADCAST_BYTES = 256 << 20

_MIN_PARTS = 256
_NGRAMS_PER_PART = 16_000_000
_DOCUMENTS_PER_BLOCK = 1024

# Takes keys and upper bounds on their levels, and returns the level of each key.
_Lookup = Callable[[np.ndarray, np.ndarray | int], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Interpolation parameters. A context with count c has weight ``trust`` * c / (c + ``doubt``).

    Attributes:
        order: The maximum n-gram length.
    """

    order: int = 2
    trust: float = 0.7
    doubt: float = 300.0

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 <= self.trust < 1 or self.doubt <= 0:
            raise ValueError(f"{self} would not give probabilities")


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model.

    Attributes:
        unigram_total: The sum of all smoothed, quantised token counts, including the unknown token.
    """

    counts: StoredCounts
    unigram_total: float
    smoothing: Smoothing

    @classmethod
    def train(
        cls, docs: DataFrame, vocabulary: Vocabulary, smoothing: Smoothing = Smoothing()
    ) -> LanguageModel:
        """Train on the ``text`` of every row. ``vocabulary`` must be built from the same rows."""

        def extract_keys(batches: Batches) -> Iterator[np.ndarray]:
            for batch in sliced_batches(batches):
                yield from _NGrams(batch["text"], smoothing.order).within_texts()

        n_parts = max(
            _MIN_PARTS, vocabulary.n_tokens * smoothing.order // _NGRAMS_PER_PART
        )
        histogram = (
            vocabulary.counts.groupBy(F.length(F.bin("occurrences"))).count().collect()
        )
        quantised_total = sum(
            LEVEL_COUNTS[level] * count for level, count in sorted(histogram)
        )
        return cls(
            StoredCounts.count(docs.select("text"), extract_keys, n_parts),
            quantised_total + PSEUDO_COUNT * (vocabulary.n_distinct + 1),
            smoothing,
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``score``: the log10 probability of the full ``text``, including its end token.

        Each row is scored independently, regardless of other columns or duplicates. A null or empty
        text is scored as just the end token. An existing ``score`` column is replaced. A model
        trained on empty input scores every row 0.

        Args:
            broadcast_bytes: The maximum filter size to broadcast, in bytes.
        """
        scorer = _Scorer(self.unigram_total, self.smoothing)
        if self.counts.n_bytes > broadcast_bytes:
            return _score_with_shuffle(docs.drop("score"), self.counts, scorer)
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(self.counts.load())
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: scorer.score(
                scorer.ngrams(texts), broadcast_counts.value.levels
            ),
            "double",
        )
        return docs.drop("score").withColumn("score", score_udf("text"))


class _NGrams:
    """Hashes of the n-grams ending at each token in a batch of texts.

    The end token of one text doubles as the start token of the next, so it is the context of each
    text's first word. N-grams that extend further back cross a text boundary and are ignored.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        self.tokens = EncodedWords.tokens_of(texts)
        self.spelling_keys = self.tokens.spelling_hashes()
        self.keys = {1: self.spelling_keys[self.tokens.codes]}
        for n in range(2, order + 1):
            self.keys[n] = mix64(np.roll(self.keys[n - 1], 1)) + self.keys[1]
        self.longest = self.tokens.positions() + 2

    def within_texts(self) -> list[np.ndarray]:
        return [keys[self.longest >= n] for n, keys in self.keys.items()]

    def distinct(self) -> np.ndarray:
        return np.unique_counts(np.concatenate(self.within_texts())).values


@dataclass(frozen=True)
class _Scorer:
    unigram_total: float
    smoothing: Smoothing

    def ngrams(self, texts: pa.Array) -> _NGrams:
        return _NGrams(texts, self.smoothing.order)

    def score(self, ngrams: _NGrams, lookup: _Lookup) -> pa.Array:
        levels = lookup(ngrams.spelling_keys, MAX_LEVEL)[ngrams.tokens.codes]
        probs = (LEVEL_COUNTS[levels] + PSEUDO_COUNT) / self.unigram_total
        for n in range(2, self.smoothing.order + 1):
            context_levels = np.roll(levels, 1) * (ngrams.longest >= n)
            # Prefix and suffix counts bound an n-gram's count, reducing probes and false positives.
            levels = lookup(ngrams.keys[n], np.minimum(levels, context_levels))
            context_counts = LEVEL_COUNTS[context_levels]
            weight_per_count = self.smoothing.trust / (
                context_counts + self.smoothing.doubt
            )
            probs += weight_per_count * (LEVEL_COUNTS[levels] - context_counts * probs)
        log_probs = np.log10(np.minimum(probs, 1))
        return pa.array(np.add.reduceat(log_probs, ngrams.tokens.borders()[:-1]))


def _score_with_shuffle(
    docs: DataFrame, counts: StoredCounts, scorer: _Scorer
) -> DataFrame:
    """Score with distributed lookups, deduplicating each block's n-grams to avoid hot keys."""
    n_parts = counts.n_parts

    def extract_ngrams(block: pa.Table) -> _NGrams:
        return scorer.ngrams(pc.struct_field(block["row"], "text").combine_chunks())

    def build_requests(block: pa.Table) -> pa.Table:
        requests = pa.table(
            serialize_by_part(extract_ngrams(block).distinct(), n_parts)
        )
        return requests.append_column(
            "sender", pa.repeat(block["sender"][0], len(requests))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(block)
        block_keys = ngrams.distinct()
        levels = flatten_binary_rows(responses.sort_by("part")["levels"], "u1")

        def lookup(keys: np.ndarray, at_most: np.ndarray | int) -> np.ndarray:
            return np.minimum(
                levels.take(np.searchsorted(block_keys, keys), mode="clip"), at_most
            )

        return pa.table({"row": block["row"], "score": scorer.score(ngrams, lookup)})

    block_id = F.expr(f"monotonically_increasing_id() DIV {_DOCUMENTS_PER_BLOCK}")
    with_block_id = docs.select(F.struct("*").alias("row"), block_id.alias("sender"))
    checkpointed = checkpoint_to_parquet(with_block_id, compression="zstd")
    blocks = checkpointed.groupBy("sender")
    responses = counts.answer(
        blocks.applyInArrow(build_requests, "part bigint, keys binary, sender bigint")
    )
    output_schema = StructType([checkpointed.schema["row"]]).add("score", DoubleType())
    cogrouped = blocks.cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(score_block, output_schema).select("row.*", "score")
