"""Detect evaluation benchmark contamination in training documents.

The benchmark is broadcast to avoid shuffling the documents. It is split into size-bounded shards,
and each shard requires one pass over the documents.
"""

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import chunked_text_udf, sanitise_text
from staymill.llm.frames import document_key, stored, unique_column_name
from staymill.llm.words import SPANS_TYPE
from staymill.llm.wu_manber import WindowMatcher
from staymill.operators.merging import stack

WINDOW = 10
# In each task, the matcher's lookup tables use about twenty times as much memory as the shard's text.
SHARD_BYTES = 8 << 20

_COVERED_WORDS = """
    aggregate(
        array_sort(spans),
        named_struct('total', 0L, 'reach', 0L),
        (seen, span) -> named_struct(
            'total', seen.total + greatest(span.end - greatest(span.start, seen.reach), 0),
            'reach', greatest(span.end, seen.reach)
        )
    ).total
"""


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = ceil(total_bytes / shard_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    ]


def _shard_search_column(shard: DataFrame, window: int) -> Column:
    broadcast_items = shard.sparkSession.sparkContext.broadcast(shard.toArrow())
    matcher = None

    def search(texts: pa.Array) -> pa.Array:
        nonlocal matcher
        matcher = matcher or WindowMatcher(
            *(column.combine_chunks() for column in broadcast_items.value.columns),
            window,
        )
        return matcher.match(texts)

    return chunked_text_udf(
        search, f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
    )("text")


def _find_shard_hits(docs: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    results = docs.select(
        document_key(docs).alias("key"),
        _shard_search_column(shard, window).alias("hits"),
    )
    return stored(results.filter("size(hits.spans) > 0"))


def _with_hits(
    docs: DataFrame, hits_col: str, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    first_shard, *extra_shards = _shard_benchmark(benchmark, shard_bytes)
    results = docs.withColumn(hits_col, _shard_search_column(first_shard, window))
    if not extra_shards:
        return results

    extra_col = unique_column_name(results, "more_hits")
    extra_hits = stack(
        *(_find_shard_hits(docs, shard, window) for shard in extra_shards)
    ).groupBy("key")
    extra_hits = extra_hits.agg(
        F.struct("key", F.collect_set("hits").alias("hits")).alias(extra_col)
    ).select(extra_col)
    all_hits = F.array_append(
        F.coalesce(extra_hits[extra_col]["hits"], F.array()), F.col(hits_col)
    )
    merged_fields = (
        F.flatten(all_hits[field]).alias(field) for field in ("spans", "item_ids")
    )
    return (
        results.join(
            extra_hits, document_key(results) == extra_hits[extra_col]["key"], "left"
        )
        .withColumn(
            hits_col,
            F.struct(F.col(hits_col)["n_words"].alias("n_words"), *merged_fields),
        )
        .drop(extra_col)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find every word n-gram of length `window` in `docs` that also occurs in a `benchmark` item.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
    Items shorter than `window` words are matched in full, and items with no words are ignored. Returns
    one row per input row: `doc_id`, `n_words`, `n_hit` (the number of words in any match), `spans` that
    cover exactly those words, the distinct `item_ids` as sorted strings, and `contaminated`.

    Null or empty texts have no words, and long texts are never truncated. Duplicate documents each get
    a row, while duplicate items count once. Items with a null id still match but are omitted from
    `item_ids`. An empty benchmark flags no documents. Other columns are ignored.
    """
    results = _with_hits(
        docs.select("doc_id", "text"), "hits", benchmark, window, shard_bytes
    )
    return results.select("doc_id", "hits.*").select(
        "doc_id",
        "n_words",
        F.expr(_COVERED_WORDS).alias("n_hit"),
        F.array_sort("spans").alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    hits_col = unique_column_name(docs, "hits")
    results = _with_hits(docs, hits_col, benchmark, window, shard_bytes)
    return results.filter(F.size(F.col(hits_col)["spans"]) == 0).drop(hits_col)
