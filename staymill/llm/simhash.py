"""Near-duplicate document detection with SimHash.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). Each text is read once
and reduced to a 64-bit fingerprint. All documents with the same fingerprint then share one graph vertex.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymill.llm.batches import chunked_text_udf
from staymill.llm.frames import document_key, stored, unique_column_name
from staymill.llm.pigeonring import BITS, MAX_DISTANCE, hamming_links
from staymill.operators.components import connected_components
from staymill.operators.skew import lookup_join

SHINGLE_WORDS = 3
HASH_SEED = 42

# Per-batch vote counts must fit in 16 bits.
_VOTE_BATCH_SIZE = 60_000


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _fingerprint(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `fingerprint` per document `key`, and the minimum key and cluster `label` per fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = chunked_text_udf(
        partial(_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints = stored(
        docs.select(
            document_key(docs).alias("key"), simhash_udf("text").alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    vertices = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = hamming_links(vertices.select("fingerprint"), max_distance)
    labelled = lookup_join(
        vertices,
        connected_components(edges).toDF("fingerprint", "label"),
        "fingerprint",
    )
    return fingerprints, labelled.withColumn(
        "label", F.coalesce("label", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents transitively by linking fingerprints within a Hamming distance of `max_distance`.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 hashes of the text's shingles of `shingle_words` words; a shorter text
    is a single shingle. Returns one row per input row: `doc_id`, the signed 64-bit `fingerprint`, and
    `component_id`, the smallest id in the cluster.

    Null or empty texts have fingerprint 0 and are clustered like any other. Long texts are never
    truncated, and a tied vote leaves the bit unset. Duplicate rows are preserved. `component_id` is null
    only if all ids in the cluster are null. Empty input gives empty output. Other columns are ignored.
    """
    fingerprints, labelled = _cluster_fingerprints(docs, shingle_words, max_distance)
    labelled = stored(labelled)
    component_ids = stored(
        labelled.groupBy("label").agg(F.min("first.key.doc_id").alias("component_id"))
    )
    components = stored(
        lookup_join(labelled, component_ids, "label", "inner").select(
            "fingerprint", "component_id"
        )
    )
    return lookup_join(fingerprints, components, "fingerprint", "inner").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to one row per `find_near_duplicates` cluster, preserving all columns.

    Keeps the row with the smallest id. On a tie, exactly one row is kept, even if the rows are identical.
    """
    _, labelled = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "number")
    canonical_keys = (
        labelled.groupBy("label")
        .agg(F.min("first")["key"].alias(key_col))
        .select(key_col)
    )
    candidates = docs.withColumn(key_col, document_key(docs)).join(
        canonical_keys, key_col, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return (
        candidates.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )
