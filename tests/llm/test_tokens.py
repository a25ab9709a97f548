import zlib
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from staymill.llm import queries, tokens
from staymill.llm.piece_cache import PieceCache
from staymill.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from staymill.llm.token_store import (
    TokenStoreLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from staymill.llm.tokens import DocumentEncoder, vocabulary_path
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan

WHITESPACE_CHARS = "   \n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\u0301aZ1.,!#(×ÉßéΣ語😀",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STORE_VOCABULARY])
def test_per_word_encoding_agrees_with_full_text_encoding(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(tokens, "PieceCache", partial(PieceCache, slot_bits=6))
    encoder = DocumentEncoder(spark, vocabulary_path(vocabulary))
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    assert encoder.by_words and encoder.spelling

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encodings_match()


def test_cache_hits_only_on_exact_match_of_short_pieces():
    cache_misses = []

    def encode(piece: str) -> list[int]:
        cache_misses.append(piece)
        return [len(piece)] * piece.count("a")

    cache = PieceCache(encode, np.uint16)
    cacheable = ["a", "a\0", "\0", "b" * 22 + "a"]
    oversized = ["b" * 23 + "a", "a" * 13]
    pieces = [*cacheable, *oversized, f"{oversized[0]}a"]
    for _ in range(2):
        ids, _ = tokens.encode_texts(pa.array(pieces * 2), cache, by_words=False)
        assert ids.tolist() == [1, 2, 23, 24, *[13] * 13, 25, 25] * 2
    assert cache_misses == pieces + pieces[len(cacheable) :]


def test_falls_back_to_full_text_encoding_when_tokens_span_words(spark, tmp_path):
    vocabulary = {"a": 0, "b": 1, " ": 3, "a ": 4, "a b": 5}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(
        str(tmp_path / "phrases.json")
    )
    ids, _ = DocumentEncoder(spark, str(tmp_path / "phrases.json")).encode(
        pa.array(["a b b"])
    )
    assert ids.tolist() == [5, 3, 1, 2]


def test_token_store_round_trips_edge_case_documents(spark, tmp_path):
    documents = make_edge_case_documents()
    write_token_store(
        add_clashing_columns(create_documents_df(spark, documents)),
        str(tmp_path),
        vocabulary_path(STORE_VOCABULARY),
    )
    rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected_ids = reference_token_ids(
        STORE_VOCABULARY, [text for _, text in documents]
    )
    expected = [(doc_id, *ids) for (doc_id, _), ids in zip(documents, expected_ids)]
    assert_same_rows(((row.doc_id, *row.ids) for row in rows), expected)
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc[0] for doc in documents if doc[0]
    )


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows output by the token table scan, before any filter operator."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_column_pruning_and_data_skipping(
    spark, tmp_path, configure, encoding, stored_as
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    texts = [generate_text(seed, 60) for seed in range(900)]
    store_dir = str(tmp_path)
    layout = TokenStoreLayout(encoding, row_group_bytes=16_000, page_rows=16)
    write_token_store(
        create_documents_df(spark, reversed(make_documents(texts))),
        store_dir,
        vocabulary_path(STORE_VOCABULARY),
        layout=layout,
    )

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store_dir, "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(900))
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    ids_column = files[0].metadata.row_group(0).column(4)
    assert (
        stored_as in ids_column.encodings
        and ids_column.has_offset_index
        and ids_column.has_column_index
    )

    store_df = read_token_store(spark, store_dir)
    assert "ids" not in get_executed_plan(store_df.select("doc_id", "start")).replace(
        store_dir, ""
    )
    assert 1 <= count_scanned_rows(store_df.filter("doc_id = 500")) <= 16

    token_stream = sum(reference_token_ids(STORE_VOCABULARY, texts), [])
    for start, end in (
        (0, 1),
        (50_001, 50_300),
        (1000, 90_000),
        (len(token_stream) - 5, 10**9),
        (7, 7),
        (10**8, 10**9),
    ):
        rows = read_token_range(spark, store_dir, start, end).collect()
        assert (
            sum((row.ids for row in sorted(rows, key=lambda row: row.start)), [])
            == token_stream[start:end]
        )
    assert count_scanned_rows(read_token_range(spark, store_dir, 50_001, 50_300)) <= 32


def test_balances_shards_by_text_size_not_row_count(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    texts = [generate_text(seed, 500 if seed < 60 else 3) for seed in range(1000)]
    layout = TokenStoreLayout(shard_text_bytes=sum(map(len, texts)) // 10)
    write_token_store(
        create_documents_df(spark, make_documents(texts)),
        str(tmp_path),
        vocabulary_path(STORE_VOCABULARY),
        layout=layout,
    )
    shard_sizes = pq.read_table(tmp_path / "shards")["shard_tokens"].to_pylist()
    assert len(shard_sizes) >= 10 and max(shard_sizes) < sum(shard_sizes) / 5
    start_offsets = accumulate(
        map(len, reference_token_ids(STORE_VOCABULARY, texts[:-1])), initial=0
    )
    assert_same_rows(
        read_token_store(spark, str(tmp_path)).select("doc_id", "start"),
        enumerate(start_offsets),
    )


def test_empty_store_returns_no_rows(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), vocabulary_path(STORE_VOCABULARY)
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []


def test_query_agrees_with_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    expected_ids = reference_token_ids(STORE_VOCABULARY, texts)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in expected_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, expected_ids), initial=0),
        map(len, expected_ids),
        checksums,
    )
    assert_same_rows(queries.parquet_tokens(spark, small_dir), expected)
