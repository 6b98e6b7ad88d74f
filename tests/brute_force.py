"""Brute-force reference implementations of the operators."""

from collections import Counter
from itertools import permutations

from vitrine.operators.baskets import WEIGHT_SCALE


def components_of(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def is_one_edit_apart(first, second):
    """Return whether one insertion, deletion or substitution turns one string into the other."""
    shorter, longer = sorted([first, second], key=len)
    offset = 1 - (len(longer) - len(shorter))
    return offset >= 0 and any(
        longer[:i] == shorter[:i] and longer[i + 1 :] == shorter[i + offset :]
        for i in range(len(longer))
    )


def find_companions(baskets, one_in):
    """Return (item, companion) pairs by enumerating every item pair in every basket."""
    item_counts = Counter()
    pair_counts = Counter()
    pair_weights = Counter()
    for basket in baskets:
        item_counts.update(set(basket))
        for pair in permutations(set(basket), 2):
            pair_counts[pair] += 1
            pair_weights[pair] += WEIGHT_SCALE // (len(basket) - 1)
    return [
        (a, b)
        for a, b in pair_counts
        if pair_counts[a, b] >= 2
        and pair_weights[a, b] * one_in >= WEIGHT_SCALE * item_counts[a]
    ]
