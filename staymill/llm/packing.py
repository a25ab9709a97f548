"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's tokens are feature-hashed into a sparse vector, then reduced to a few dimensions by a
fixed random projection. Similar documents map to nearby points, and a Hilbert curve preserves most of
that locality in a single sort key. Documents are concatenated in key order and split into sequences,
so each sequence holds related documents and only the last one can need padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    records,
    chunked_text_udf,
)
from staymill.llm.frames import stored
from staymill.llm.hilbert import hilbert_keys
from staymill.llm.ordering import with_cumulative_offset
from staymill.llm.tokens import END_ID, DocumentEncoder
from staymill.llm.vectors import unit_vectors
from staymill.llm.words import mix64

SEQUENCE_LENGTH = 4096
DIMENSIONS = 6
FEATURE_BITS = 16
KEY_BITS = 63
TOKENS_PER_TASK = 1 << 28


def _random_projection(dimensions: int) -> np.ndarray:
    """Build a dimensions-by-features matrix of random signs that is identical on every machine."""
    hashes = mix64(
        np.arange(1, (dimensions << FEATURE_BITS) // 64 + 1, dtype=np.uint64)
    )
    return (2 * np.unpackbits(hashes.view(np.uint8)).view(np.int8) - 1).reshape(
        dimensions, -1
    )


def document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Compute the Hilbert key of each document. Consecutive `offsets` delimit a document's token ids."""
    id_to_feature = mix64(
        np.arange(ids.max(initial=0) + 1, dtype=np.uint64)
    ) >> np.uint64(64 - FEATURE_BITS)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    points = unit_vectors(rows, id_to_feature[ids], len(offsets) - 1, FEATURE_BITS).dot(
        _random_projection(dimensions)
    )

    # Coordinates are roughly standard normal; a logistic approximation of the CDF makes them uniform on [0, 1].
    bits = min(KEY_BITS // dimensions, 31)
    cells = np.minimum((1 << bits) / (1 + np.exp(-1.702 * points)), (1 << bits) - 1)
    return hilbert_keys(cells.astype(np.int64), bits)


def _encode(texts: pa.Array, encoder: DocumentEncoder, dimensions: int) -> pa.Array:
    (ids, offsets), id_type = encoder.encode(texts), encoder.id_type
    return records(
        {
            "curve_key": document_hilbert_keys(ids, offsets, dimensions),
            "doc_tokens": np.diff(offsets),
            "id_bytes": to_binary_array(
                ids.astype(id_type), offsets * id_type.itemsize
            ).cast(pa.binary()),
        }
    )


def _id_array(id_bytes: Column, id_type: np.dtype) -> Column:
    def unpack_ids(values: pa.Array) -> pa.Array:
        data, byte_offsets = to_bytes_and_offsets(values)
        offsets = (byte_offsets // id_type.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, data.view(id_type).astype(np.int32))

    return F.arrow_udf(unpack_ids, "array<int>")(id_bytes)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the documents into pieces at sequence boundaries.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`,
    `sequence_id` (zero-based, in curve order), `offset` (within the sequence), `curve_key` and `ids`.
    Texts are tokenized once, and ids are shuffled once, as two bytes each if the vocabulary allows.

    A null or empty text yields only `end_id`, and a long text spans as many sequences as needed.
    Ties on the curve key are broken by `doc_id`, nulls first. Duplicate rows are packed separately.
    The result is independent of partitioning. Empty input yields empty output. Other columns are ignored.
    """
    if sequence_length < 1 or not 1 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 1 to {KEY_BITS}"
        )
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    id_type = encoder.id_type
    result_schema = "curve_key bigint, doc_tokens bigint, id_bytes binary"
    encode_udf = chunked_text_udf(
        partial(_encode, encoder=encoder, dimensions=dimensions), result_schema
    )
    encoded = docs.select("doc_id", encode_udf("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    encoded = stored(encoded.withColumn("tie_break", F.xxhash64("id_bytes")))
    ordered = with_cumulative_offset(
        encoded, ["curve_key", "doc_id", "tie_break"], "doc_tokens", TOKENS_PER_TASK
    )

    sequence_ids_expr = f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    sequence_start = F.col("sequence_id") * sequence_length
    global_start = F.greatest("position", sequence_start)
    global_end = F.least(
        F.col("position") + F.col("doc_tokens"), sequence_start + sequence_length
    )
    start = global_start - F.col("position")
    length = global_end - global_start
    bytes_per_id = id_type.itemsize
    id_bytes = F.substring(
        "id_bytes",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return ordered.withColumn(
        "sequence_id", F.explode(F.expr(sequence_ids_expr))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        "curve_key",
        _id_array(id_bytes, id_type).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `sequence_length` unless `n_tokens` is a power of two, which is already a usable length.
    """
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            n_tokens,
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(
                F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length)
            ).alias("ids"),
        )
    )
