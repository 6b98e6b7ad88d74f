"""Text metrics as native Spark expressions, computed per row in linear space."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.text import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced.

    Spark would otherwise re-evaluate it for every array element in a higher-order function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def word_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def doubled_ngrams(hashes: Column, n: int) -> Column:
    """Combine word n-gram hashes into 2n-gram hashes."""
    count = F.greatest(F.size(hashes) - n, F.lit(0))
    prefixes = F.slice(hashes, 1, count)
    suffixes = F.slice(hashes, n + 1, count)
    return F.zip_with(
        prefixes, suffixes, lambda prefix, suffix: F.xxhash64(prefix, suffix)
    )


def symbol_count(text: Column) -> Column:
    """Count characters that are more typical of markup than prose."""
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN))


def duplicate_line_count(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def repeated_word_count(bigram_hashes: Column) -> Column:
    """Count words covered by any window of ``REPEAT_WINDOW`` words that occurs more than once.

    Args:
        bigram_hashes: Hashes of all word bigrams. Windows are compared by their 64-bit hashes.
    """

    def count_repeated_words(windows: Column) -> Column:
        sorted_by_hash = F.sort_array(
            F.transform(
                windows, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))
            )
        )
        starts = F.sort_array(
            evaluate_once(sorted_by_hash, _filter_repeated_windows)["at"]
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(starts, _count_covered_words)
        )

    return evaluate_once(
        evaluate_once(
            doubled_ngrams(bigram_hashes, 2),
            lambda fourgrams: doubled_ngrams(fourgrams, 4),
        ),
        count_repeated_words,
    )


def _filter_repeated_windows(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        prev_window = F.get(windows, i - 1)
        next_window = F.get(windows, i + 1)
        return (window["hash"] == prev_window["hash"]) | (
            window["hash"] == next_window["hash"]
        )

    return F.filter(windows, is_repeated)


def _count_covered_words(starts: Column) -> Column:
    """Count words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
