"""Find strings at edit distance 1 without pairwise comparison.

Two strings differ by one substitution if deleting the same position makes them equal, and by one
insertion if deleting a character from one gives the other. Both are equi-joins on deletion variants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import KeySet


def one_edit_links(texts_df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting strings in a scope that differ by one code point.

    Every edge is such a pair. Strings that differ only at the same position are linked through the
    string with that position deleted, if it exists, or else through one of them. This gives the
    same connected components as linking all pairs, with a linear number of edges.

    Args:
        texts_df: A ``node`` id for each distinct ``scope`` and non-empty ``text``.
    """
    text, position = F.col("text"), F.col("position")
    variant = F.concat(F.left(text, position), F.substr(text, position + 2)).alias(
        "text"
    )
    variants_df = _candidate_edit_positions(texts_df).select(
        "node", "scope", "position", variant
    )
    shorter_df = texts_df.select("scope", "text", F.col("node").alias("shorter"))
    # Each window holds strings that differ at one position, so the alphabet bounds its size.
    representative = F.min("node").over(Window.partitionBy("scope", "text", "position"))
    return (
        variants_df.join(shorter_df, ["scope", "text"], "left")
        .select(
            F.col("node").alias("a"), F.coalesce("shorter", representative).alias("b")
        )
        .where("a <> b")
    )


def _candidate_edit_positions(texts_df: DataFrame) -> DataFrame:
    """Return each string with the 0-based positions at which it may be one edit from another.

    Generating every deletion variant is quadratic in the string length n. Instead, each string is
    split into blocks of sqrt(n) characters, and a block is expanded only if another string has the
    same prefix and suffix around it. Each string is also blocked as length n + 1 to match
    insertions. A hash collision only adds candidates and never produces a false match.
    """
    blocks_df = (
        texts_df.selectExpr("*", "explode(array(0, 1)) AS missing")
        .selectExpr("*", "length(text) + missing AS size")
        .selectExpr("*", "int(ceil(sqrt(size))) AS width")
        .selectExpr("*", "explode(sequence(0, size - 1, width)) AS start")
        .selectExpr("*", "least(start + width, size) AS stop")
        .selectExpr(
            "*",
            "xxhash64(scope, size, left(text, start), right(text, size - stop)) AS around",
        )
    )
    shared_hashes = KeySet.of(
        blocks_df.groupBy("around").count().where("count > 1").select("around")
    )
    return shared_hashes.inside(blocks_df.where("missing = 0")).selectExpr(
        "node", "scope", "text", "explode(sequence(start, stop - 1)) AS position"
    )
