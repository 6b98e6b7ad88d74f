"""Test tokenization, bit packing and the token store."""

import os
import shutil
import zlib
from contextlib import closing
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vitrine.errors import SettingsError, SourceError
from vitrine.llm import queries
from vitrine.llm.token_shard import ShardReader, ShardWriter, pack, unpack
from vitrine.llm.token_store import TokenStore
from vitrine.llm.tokenizing import Encoder

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
LOOKALIKES = ["\N{MONGOLIAN VOWEL SEPARATOR}", "\N{ZERO WIDTH SPACE}"]
LETTERS = "aéàЖठ語\N{GRINNING FACE}"
FRAGMENTS = [
    *SPACES,
    *LOOKALIKES,
    *LETTERS,
    *" " * 9,
    *"\n" * 4,
    "7",
    "!",
    "'s",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=2)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(texts)[1:])
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert actual == list(map(ids_of, texts[1:]))


def test_cache_overflow_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("vitrine.llm.tokenizing._MEMO_BYTES", 40_000)
    for text in (generate_text(seed, 100) for seed in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_encoder_supports_other_tokenizers_and_ids_over_16_bits(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = Encoder.load(spark, path, end_id=70_000)
    text = generate_text(1, 50)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoder.id_bits == 17
    assert encoder.encode(pa.array([text, None]))[0].tolist() == [
        *expected,
        70_000,
        70_000,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_contiguously_at_exact_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=129), (1 << bits) - 1
    )
    packed = pack(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(n) << bits * i for i, n in enumerate(ids)
    )
    assert unpack(packed, bits)[:130].tolist() == ids.tolist()
    with pytest.raises(ValueError, match="cannot be stored"):
        pack(ids + 1, bits)


def test_shard_reader_reads_ranges_and_detects_corruption(tmp_path):
    ids = np.arange(1000) * 7 % 2**13
    path = tmp_path / "a b%20.ids"
    writer = ShardWriter(f"file:{path}", bits=13, block_ids=100)
    writer.append(pa.array([None, 5]), ids[:333], np.array([1, 332]))
    writer.append(pa.array([6]), ids[333:], np.array([667]))
    writer.close()

    # Deliberately corrupt the first block.
    path.write_bytes(b"\xff" + path.read_bytes()[1:])
    with closing(ShardReader(f"file:{path}")) as reader:
        assert reader.doc_ids.tolist() == [None, 5, 6]
        assert reader.borders.tolist() == [0, 1, 333, 1000]
        for start, stop in [(100, 200), (199, 201), (150, 150), (333, 5000)]:
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
        with pytest.raises(SourceError, match="damaged"):
            reader.read(99, 101)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(SourceError, match="not a complete"):
        ShardReader(f"file:{path}")


def test_edge_case_rows_round_trip_in_order(
    spark, encoder, ids_of, tmp_path, many_partitions
):
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(
        with_conflicting_columns(make_dataframe(spark, EDGE_CASE_DOCUMENTS)), encoder
    )
    shards = sorted(tmp_path.rglob("*.ids"))
    assert len(shards) > 1
    # Simulate an orphaned file from a failed task.
    shutil.copy(shards[0], shards[0].with_name("shard-000000-0000-lost.ids"))

    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    expected = [(doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *range(-2, 7),
        50,
        50,
        2**62,
        2**62,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    all_token_ids = list(chain.from_iterable(ids for _, ids in actual))
    assert store.window(3, len(all_token_ids) - 3).tolist() == all_token_ids[3:-3]
    assert store.document(50).collect() == [row for row in stored if row.doc_id == 50]
    assert store.document(49).isEmpty()


def test_task_rolls_over_to_new_shard_when_full(
    spark, configure, encoder, ids_of, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    texts = [generate_text(seed, 30) for seed in range(7)]
    store = TokenStore(spark, str(tmp_path))
    store.write(make_dataframe(spark, list(enumerate(texts))), encoder, shard_ids=1)
    assert collect_rows(store.manifest(), "first_doc_id") == [(0,), (2,), (4,), (6,)]
    assert store.window(0, 10**6).tolist() == list(
        chain.from_iterable(map(ids_of, texts))
    )


def test_empty_store_is_readable_after_write_and_rejects_overwrite(
    spark, encoder, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    with pytest.raises(SourceError):
        store.documents()
    store.write(make_dataframe(spark, []), encoder)
    assert store.documents().isEmpty()
    with pytest.raises(SettingsError, match="already"):
        store.write(make_dataframe(spark, []), encoder)


def test_query_returns_token_metadata_for_every_document(
    spark, sample, sample_documents, ids_of
):
    expected, offset = [], 0
    for row in sample_documents.sort_by("doc_id").to_pylist():
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_rows(queries.token_files(spark, sample)) == expected
