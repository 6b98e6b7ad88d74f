"""Conversation formatting for supervised training, with a loss mask over the model's responses."""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.template_compiler import ChatTemplate
from vitrine.llm.text import utf8_texts, text_or_empty
from vitrine.llm.workers import make_arrow_udf
from vitrine.operators.joins import KeySet, sized_lookup_join
from vitrine.operators.ranking import with_rank

TURNS_PER_PART = 1000

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a compiled template.

    A conversation of up to ``turns_per_part`` turns produces one row. A longer one is split into
    parts that are rendered in parallel; concatenating them in order gives the full text.

    Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls last, with ties
    broken by role and text. A null role or text is treated as empty, and text is never truncated.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.

    Returns:
        ``conv_id``, ``part`` (zero-based), ``n_parts``, ``text``, and ``loss_spans``: the ``start``
        and ``stop`` code point offsets in ``text`` of each span the template marks as generation.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sizes = turns.groupBy("conversation").count()
    long_ids = KeySet.of(
        sizes.where(F.col("count") > turns_per_part).select("conversation")
    )
    parts = _group_whole_conversations(long_ids.outside(turns))
    if long_ids.size:
        parts = parts.unionByName(
            _split_into_parts(long_ids.inside(turns), long_ids.size, turns_per_part)
        )

    render_udf = make_arrow_udf(
        turns.sparkSession,
        lambda *columns: _render(template, *columns),
        "text string, loss_spans array<struct<start: bigint, stop: bigint>>",
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        F.ceil(F.col("length") / turns_per_part).alias("n_parts"),
        render_udf("turns", F.col("part") * turns_per_part, "length").alias("rendered"),
    ).select("conv_id", "part", "n_parts", "rendered.*")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy("conversation").agg(
        _collect_sorted_turns(), F.count("*").alias("length")
    )
    return grouped.withColumn("part", F.lit(0).cast("bigint"))


def _split_into_parts(
    turns: DataFrame, n_conversations: int, turns_per_part: int
) -> DataFrame:
    ranked = with_rank(turns, ["conversation", *_TURN_ORDER], "rank")
    rank_ranges = ranked.groupBy("conversation").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("length")
    )
    return (
        sized_lookup_join(ranked, rank_ranges, n_conversations, "conversation")
        .withColumn("part", F.expr(f"(rank - first_rank) DIV {turns_per_part:d}"))
        .groupBy("conversation", "part", "length")
        .agg(_collect_sorted_turns())
    )


def _render(
    template: ChatTemplate, parts: pa.Array, starts: pa.Array, lengths: pa.Array
) -> pa.Array:
    roles, texts = (
        [
            value.decode(errors="replace")
            for value in utf8_texts(parts.values.field(name))
        ]
        for name in ("role", "text")
    )
    turns = list(zip(roles, texts, strict=True))
    ranges = zip(
        pairwise(parts.offsets.tolist()), starts.tolist(), lengths.tolist(), strict=True
    )
    results = [
        template.render(turns[slice(*bounds)], start, length)
        for bounds, start, length in ranges
    ]
    columns = {
        "text": [result.text for result in results],
        "loss_spans": pa.array([result.spans for result in results], _SPANS_TYPE),
    }
    return pa.record_batch(columns).to_struct_array()
