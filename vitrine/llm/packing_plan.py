"""Bin packing on a histogram of lengths, using dominance reduction and best-fit decreasing.

Items of equal length are interchangeable, so a plan only records how many bins hold each
combination of lengths. Plan size and running time depend on the capacity, not on the item count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``number`` identical bins, with ``content`` as (length, count per bin) pairs."""

    number: int
    content: tuple[tuple[int, int], ...]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Return bin groups holding exactly the items in ``histogram``, which maps length to count."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_groups, remaining_counts = fix_dominant_bins(counts)
    return fixed_groups + best_fit_decreasing(remaining_counts)


def fix_dominant_bins(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins guaranteed to be part of some optimal packing, and the remaining item counts.

    Implements the reduction procedure of Martello and Toth (1990). Item set A dominates set B if B
    can be partitioned into subsets that each fit in place of a distinct item of A. A bin that
    dominates every other feasible bin containing a given item can be fixed without losing
    optimality. Removing items only eliminates alternatives, so the bin is repeated as many times as
    the counts allow. The search then repeats on the remaining items until no more bins are fixed.

    Args:
        counts: Item counts indexed by length, from 0 to the capacity.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    fixed_groups, prev_n_groups = [], -1
    while prev_n_groups < len(fixed_groups):
        prev_n_groups = len(fixed_groups)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                candidate_counts = counts[: capacity - length + 1].copy()
                candidate_counts[length : length + 1] -= 1
                dominant_lengths = _find_dominant_lengths(candidate_counts)
                if dominant_lengths is None:
                    break
                content = Counter([length, *dominant_lengths])
                n_bins = min(
                    int(counts[size]) // per_bin for size, per_bin in content.items()
                )
                counts[list(content)] -= n_bins * np.array(list(content.values()))
                fixed_groups.append(BinGroup(n_bins, tuple(content.items())))
    return fixed_groups, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed.

    The chosen bin remains the best fit for as long as it has space for that length, so identical
    bins are filled in bulk.
    """
    capacity = len(counts) - 1
    groups_by_space = [(capacity, BinGroup(int(counts.sum()), ()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            space, group = groups_by_space.pop(bisect_left(groups_by_space, (length,)))
            per_bin = min(space // length, n_remaining)
            n_bins = min(group.number, n_remaining // per_bin)
            n_remaining -= n_bins * per_bin
            updated_group = BinGroup(n_bins, (*group.content, (length, per_bin)))
            insort(groups_by_space, (space - per_bin * length, updated_group))
            if n_bins < group.number:
                insort(
                    groups_by_space,
                    (space, BinGroup(group.number - n_bins, group.content)),
                )
    return [group for _, group in groups_by_space if group.content]


def _find_dominant_lengths(counts: np.ndarray) -> tuple[int, ...] | None:
    """Return up to two item lengths that are provably optimal for a bin's free space, or None.

    Args:
        counts: Available item counts indexed by length, from 0 to the bin's free space.
    """
    space = len(counts) - 1
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return ()
    longest = int(lengths[-1])
    shortest = np.repeat(lengths[:3], np.minimum(counts[lengths[:3]], 3))[:3]
    max_items = np.count_nonzero(np.cumsum(shortest) <= space)
    if longest == space or max_items == 1:
        return (longest,)
    if max_items > 2:
        return None
    larger, smaller = _best_pairs(counts, lengths)
    if (larger + smaller).max() <= longest:
        return (longest,)
    if larger[-1] == longest and smaller[-1] == smaller.max():
        return longest, int(smaller[-1])
    return None


def _best_pairs(
    counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (larger, smaller) lengths of pairs that fit, maximising the smaller in each pair."""
    space = len(counts) - 1
    limits = np.minimum(space - lengths, lengths - (counts[lengths] < 2))
    smaller_indices = np.searchsorted(lengths, limits, side="right") - 1
    return lengths[smaller_indices >= 0], lengths[smaller_indices[smaller_indices >= 0]]
