"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, collect_rows
from vitrine.llm import queries
from vitrine.llm.hamming_index import link_fingerprints
from vitrine.llm.simhash import drop_near_duplicates, near_duplicate_groups


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(values, max_distance):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = [value for _, value in fingerprints]
    groups = connected_components(values, find_near_pairs(values, 3))
    for doc_id, value in fingerprints:
        member_ids = (
            n for n, other in fingerprints if other in groups[value] and n is not None
        )
        yield doc_id, value, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 256), (3, 256), (3, 4), (4, 16)]
)
def test_linked_components_match_brute_force(spark, distance, bucket_limit):
    rng, values = random.Random(1), set()
    for bits in [range(64)] * 25 + [range(50, 64), range(10), range(24, 40)] * 2:
        centre = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, 6)) for _ in range(25))
        values.update(
            to_signed_int64(centre ^ sum(1 << bit for bit in flip)) for flip in flips
        )
    fingerprints_df = make_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, distance, bucket_limit))
    assert connected_components(values, edges) == connected_components(
        values, find_near_pairs(values, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    edges = collect_rows(link_fingerprints(fingerprints_df, 3))
    assert len(set(connected_components(range(1024), edges).values())) == 1
    assert len(edges) < len(find_near_pairs(range(1024), 3)) / 8


def test_oversized_buckets_do_not_accumulate_joins_in_plan(spark):
    edges_df = link_fingerprints(spark.range(1024).toDF("fingerprint"), 3)
    assert "Join" not in physical_plan(edges_df)
    assert (
        len(set(connected_components(range(1024), collect_rows(edges_df)).values()))
        == 1
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark, many_partitions):
    long_text = generate_text(7, 2000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (70, long_text, "a"),
        (60, long_text + " more", "a"),
        (None, long_text, "a"),
    ]
    expected = [
        (n, to_signed_int64(value), group) for n, value, group in expected_groups(rows)
    ]
    assert [group for *_, group in expected[-3:]] == [60] * 3
    docs = with_conflicting_columns(make_dataframe(spark, rows))
    assert_same_rows(collect_rows(near_duplicate_groups(docs)), expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_rows(deduped_df, "doc_id") == [
        (n,) for n in (-2, *range(1, 7), 50, 50, 60, 2**62, None)
    ]


def test_deduplication_shuffles_texts_and_retained_keys_once_each(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = physical_plan(
        drop_near_duplicates(make_dataframe(spark, [(1, "a"), (2, "b")]).repartition(2))
    )
    assert len(re.findall(r"hashpartitioning\((?:cast\()?document", plan)) == 2


def test_empty_input_returns_empty_results(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).isEmpty()
    assert drop_near_duplicates(make_dataframe(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents.to_pylist()]
    expected = [
        (n, f"{value:016x}", group) for n, value, group in expected_groups(rows)
    ]
    assert any(n != group for n, _, group in expected)
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample)), expected)
