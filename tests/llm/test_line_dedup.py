"""Tests for line deduplication against a brute-force reference, and for its line index."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    assert_matches_sql,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.errors import SettingsError
from vitrine.llm import queries
from vitrine.llm.line_dedup import deduplicate_lines
from vitrine.llm.line_ledger import LineIndex

LINES_SCHEMA = "line_hash binary, doc_id bigint"
NOTICE = "All rights are reserved."


def normalize_line(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force_deduplicate(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_common_line_only_in_document_with_max_id(spark):
    rare_line = "only two documents have this"
    rows = [
        (1, f"short\n{NOTICE}\n{rare_line}\n{NOTICE}\n"),
        (2, f"\t{NOTICE.upper()}\r"),
        (3, f"{NOTICE}\nshort\n{NOTICE}\n{rare_line}"),
        (4, "short"),
    ]
    assert collect_rows(
        deduplicate_lines(make_dataframe(spark, rows)), "doc_id", "text", "n_dropped"
    ) == [
        (1, f"short\n{rare_line}\n", 2),
        (2, "", 1),
        (*rows[2], 0),
        (*rows[3], 0),
    ]


@pytest.mark.parametrize("batches", [1, 7])
def test_edge_cases_match_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(1)
    line_pool = [f"line number {i} of the pool" for i in range(80)]
    line_pool += ["é" * 19, "é" * 20, "É" * 20, ""] * 3
    doc_ids = [*range(100, 150), 120, 121, None, None]
    rows = [
        (doc_id, "\n".join([*rng.choices(line_pool, k=4), NOTICE]))
        for doc_id in doc_ids
    ] + EDGE_CASE_DOCUMENTS
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    result_df = deduplicate_lines(docs_df, batches=batches)
    assert set(result_df.columns) == {*docs_df.columns, "n_dropped"}
    actual = collect_rows(result_df, "doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, list(brute_force_deduplicate(rows)))


def test_line_index_compacts_runs_and_resumes_after_reopening(spark, tmp_path):
    batches = [[(b"a", 5), (b"b", 5)], [(b"a", 8), (b"c", 8)], [(b"a", 9), (b"c", 9)]]
    tables_before = spark.catalog.listTables()
    for batch_id, lines in enumerate(batches):
        index = LineIndex(spark, str(tmp_path), fan_in=2, buckets=batch_id + 1)
        index.add(batch_id, make_dataframe(spark, lines, LINES_SCHEMA))
    index.add(2, make_dataframe(spark, batches[2], LINES_SCHEMA))

    assert [run[:3] for run in index.runs()] == [(0, 1, 1), (2, 2, 0)]
    assert len(index.obsolete_folders()) == 2
    assert collect_rows(index.common_lines()) == [(b"a", 5)]
    (compacted_file,) = Path(tmp_path, str(index.runs()[0])).glob("*.parquet")
    entries = [tuple(row.values()) for row in pq.read_table(compacted_file).to_pylist()]
    assert entries == [(b"a", 1, 5), (b"a", 2, 8), (b"b", 1, 5), (b"c", 1, 8)]
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(SettingsError):
        LineIndex(spark, str(tmp_path), seats=2)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_dataframe(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample, sample_documents):
    result_df = queries.deduplicated_lines(spark, sample)
    assert_matches_sql(result_df, "deduplicated_lines", documents=sample_documents)
    assert not result_df.where("n_dropped > 0").isEmpty()
