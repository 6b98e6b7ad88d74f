"""Tests for sequence packing against exhaustive search and naive best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vitrine.llm import queries
from vitrine.llm.packing import assemble_sequences, pack_documents
from vitrine.llm.packing_plan import (
    BinGroup,
    best_fit_decreasing,
    fix_dominant_bins,
    plan_packing,
)


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    candidate_indices = [i for i, length in enumerate(lengths) if length <= room]
    if not candidate_indices:
        return (
            1 + fewest_bins(lengths[:-1], capacity, capacity - lengths[-1])
            if lengths
            else 0
        )
    subproblems = (
        (lengths[:i] + lengths[i + 1 :], room - lengths[i]) for i in candidate_indices
    )
    return min(
        fewest_bins(remaining, capacity, free_space)
        for remaining, free_space in subproblems
    )


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def expand_plan(plan):
    return [
        [length for length, count in bin_group.content for _ in range(count)]
        for bin_group in plan
        for _ in range(bin_group.number)
    ]


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def split_into_chunks(token_ids, capacity):
    stops = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (max(stop - capacity, 0), token_ids[max(stop - capacity, 0) : stop])
        for stop in stops
    ]


def test_fixing_dominant_bins_preserves_optimality():
    rng, bin_item_counts = random.Random(1), set()
    for _ in range(1500):
        lengths = sorted(
            rng.choices(range(rng.randint(1, 7), rng.randint(12, 31)), k=10)
        )
        fixed_groups, remaining_counts = fix_dominant_bins(
            length_histogram(lengths, 30)
        )
        bins, remaining_lengths = (
            expand_plan(fixed_groups),
            np.arange(31).repeat(remaining_counts).tolist(),
        )
        assert sorted(sum(bins, remaining_lengths)) == lengths and all(
            sum(items) <= 30 for items in bins
        )
        assert len(bins) + fewest_bins(tuple(remaining_lengths), 30) == fewest_bins(
            tuple(lengths), 30
        )
        bin_item_counts.update(map(len, bins))
    assert bin_item_counts == {1, 2, 3}


def test_fixes_singleton_exact_pair_and_dominant_triple():
    fixed_groups, remaining_counts = fix_dominant_bins(
        length_histogram([99, 70, 30, 50, 26, 20], 100)
    )
    assert expand_plan(fixed_groups) == [[99], [70, 30], [50, 26, 20]]
    assert not remaining_counts.any()


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths = rng.choices(range(1, rng.randint(2, 41)), k=rng.randint(1, 200))
        bins = expand_plan(best_fit_decreasing(length_histogram(lengths, 40)))
        assert sorted(sum(bins, [])) == sorted(lengths)
        assert sorted(map(sum, bins)) == best_fit_loads(lengths, 40)


def test_plan_size_does_not_grow_with_chunk_count():
    assert plan_packing({3: 10**12, 7: 10**12}, 10) == [
        BinGroup(10**12, ((7, 1), (3, 1)))
    ]
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 8192
    )


def test_packing_preserves_all_chunks_of_edge_case_documents(
    spark, encoder, ids_of, many_partitions
):
    packed_df = pack_documents(
        with_conflicting_columns(make_dataframe(spark, EDGE_CASE_DOCUMENTS)),
        encoder,
        capacity=41,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, encoder.id_type)
        assert len(token_ids) == sequence.n_tokens == sum(sequence.lengths) <= 41
        chunks = map(tuple, np.split(token_ids, np.cumsum(sequence.lengths)[:-1]))
        actual.update(zip(sequence.doc_ids, sequence.starts, chunks, strict=True))
    assert actual == Counter(
        (doc_id, start, tuple(token_ids))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        for start, token_ids in split_into_chunks(ids_of(text), 41)
    )
    reordered_df = pack_documents(
        make_dataframe(spark, EDGE_CASE_DOCUMENTS[::-1]), encoder, capacity=41
    )
    assert collect_rows(reordered_df) == collect_rows(packed_df)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert assemble_sequences(
        pack_documents(make_dataframe(spark, []), encoder)
    ).isEmpty()


def test_query_packs_contiguously_and_no_worse_than_best_fit(
    spark, sample, sample_documents, ids_of
):
    result = collect_rows(queries.packed_pieces(spark, sample))
    assert [row[:5] for row in result] == sorted(
        (
            row["doc_id"],
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for row in sample_documents.to_pylist()
        for chunk_index, (start, token_ids) in enumerate(
            split_into_chunks(ids_of(row["text"]), 2048)
        )
    )
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(result, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= len(
        best_fit_loads([row[3] for row in result], 2048)
    )
