import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymill.llm import queries
from staymill.llm.frames import stored
from staymill.llm.hilbert import hilbert_keys
from staymill.llm.ordering import with_cumulative_offset
from staymill.llm.packing import assemble_sequences, pack_documents
from staymill.llm.queries import PACKING_VOCABULARY
from staymill.llm.tokens import vocabulary_path
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows


def pack(docs_df, **options):
    return pack_documents(docs_df, vocabulary_path(PACKING_VOCABULARY), **options)


def sort_and_validate_pieces(pieces_df, sequence_length=4096) -> list:
    """Return the sorted pieces, asserting that they are contiguous and fill every sequence except the last."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    positions = list(accumulate((row.length for row in rows), initial=0))
    assert [(row.sequence_id, row.offset) for row in rows] == [
        divmod(pos, sequence_length) for pos in positions[:-1]
    ]
    assert all(0 < row.length <= sequence_length - row.offset for row in rows)
    return rows


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_of_edge_case_documents_exactly_once(spark):
    documents = make_edge_case_documents()
    reassembled = []
    for piece in sort_and_validate_pieces(
        pack(add_clashing_columns(create_documents_df(spark, documents)))
    ):
        if piece.start == 0:
            reassembled.append([piece.doc_id, piece.doc_tokens])
        assert (
            reassembled[-1][0] == piece.doc_id
            and len(reassembled[-1]) == 2 + piece.start
        )
        reassembled[-1] += piece.ids
    expected_ids = reference_token_ids(
        PACKING_VOCABULARY, [text for _, text in documents]
    )
    assert_same_rows(
        reassembled,
        ((doc[0], len(ids), *ids) for doc, ids in zip(documents, expected_ids)),
    )


def test_packs_similar_documents_together_regardless_of_partitioning(spark, configure):
    topics = [
        "ka ki ko ku ke ky",
        "bra bre bri bro bru ab",
        "sun sea sky sand salt ship",
        "zz qx vw jj xy ww",
    ]
    docs_df = create_documents_df(
        spark,
        make_documents(
            generate_text(seed, 150, topics[seed % 4]) for seed in range(200)
        ),
    )
    pieces = sort_and_validate_pieces(pack(docs_df, sequence_length=1000), 1000)
    doc_order = [piece.doc_id for piece in pieces if piece.start == 0]
    assert sum(
        doc_id % 4 == next_id % 4 for doc_id, next_id in pairwise(doc_order)
    ) > 0.75 * len(doc_order)
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sort_and_validate_pieces(
            pack(docs_df.repartition(2), sequence_length=1000), 1000
        )
        == pieces
    )


def test_spreads_hot_key_across_range_partitions(spark):
    skewed_df = stored(
        spark.range(9000).selectExpr(
            "if(id < 6000, 0, id % 9 - 4) as key", "id", "2L as size"
        )
    )
    rows = (
        with_cumulative_offset(skewed_df, ["key", "id"], "size", 1000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.position for row in sorted(rows)] == list(range(0, 18_000, 2))
    assert np.bincount([row.task for row in rows]).max() < 1000


@pytest.mark.parametrize("n_words, last_length", [(19, 4), (20, 16), (31, 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, n_words, last_length):
    pieces_df = pack(
        create_documents_df(spark, [(7, "word " * n_words)]), sequence_length=16
    )
    first, last = (
        assemble_sequences(pieces_df, 16, pad_id=-1).orderBy("sequence_id").collect()
    )
    (ids,) = reference_token_ids(PACKING_VOCABULARY, ["word " * n_words])
    assert first.ids + last.ids == (ids + [-1] * 16)[: 16 + last_length]
    assert (last.n_tokens, last.doc_ids, last.offsets) == (n_words - 15, [7], [0])


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack(create_documents_df(spark, []))).collect() == []


def test_query_agrees_with_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    token_ids = dict(zip(doc_ids, reference_token_ids(PACKING_VOCABULARY, texts)))
    pieces = sort_and_validate_pieces(queries.hilbert_packing(spark, small_dir))
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
