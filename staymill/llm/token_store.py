"""Storage for token ids as Parquet list columns, optimised for selective reads.

A store is a folder with two tables:

- `tokens`: one row per document, in ascending `doc_id` order across all files, with its `shard`, the
  `shard_start` and `shard_end` offsets of its ids within that shard, `n_tokens` and the list column `ids`.
- `shards`: one row per shard, with its global `first_token` offset, `shard_tokens` and `n_documents`.

Row groups and pages are small and sorted by document and offset, so readers can use statistics and
page indexes to skip all but the pages they need. Queries that do not select `ids` read no token pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymill.llm.batches import chunks, sanitise_text
from staymill.llm.frames import low_footprint_write_conf
from staymill.llm.ordering import range_partition_and_sort
from staymill.llm.tokens import END_ID, DocumentEncoder
from staymill.operators.skew import lookup_join

_ENCODINGS = {
    "dictionary": {
        "parquet.writer.version": "v1",
        "parquet.enable.dictionary#ids.list.element": "true",
    },
    # With dictionary encoding disabled, Parquet v2 delta-encodes every integer column.
    "delta": {"parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class TokenStoreLayout:
    """Settings for id encoding ('dictionary' or 'delta'), data skipping granularity and text bytes per shard."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    shard_text_bytes: int = 512 << 20

    def writer_options(self) -> dict[str, str | int]:
        if self.encoding not in _ENCODINGS:
            raise ValueError(
                f"encoding must be one of {sorted(_ENCODINGS)}, not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # By default, size checks are at least 100 rows apart, which can be megabytes of ids.
            "parquet.page.size.row.check.min": 8,
            "parquet.enable.dictionary": "false",
            **_ENCODINGS[self.encoding],
        }


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> None:
    """Encode the `text` of every row, append `end_id`, and write a new store in `doc_id` order.

    Texts are range-partitioned and sorted first, then encoded during the write, so token ids are never
    shuffled. Shards hold similar amounts of text. There is one per shuffle partition, or as many as the
    layout's shard size requires. `shards` is written last, so a store without it is incomplete.

    Null or empty texts produce only the end id, and each text is one row regardless of length. Null
    document ids sort first; rows with duplicate ids are all kept, in a deterministic order. Empty input
    produces an empty store. Other columns are ignored. Fails if the store already exists.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            ids, offsets = encoder.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard_start": shard_offset + offsets[:-1],
                    "shard_end": shard_offset + offsets[1:],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )
            shard_offset += len(ids)

    keyed = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie_break")
    )
    text_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    tokens = (
        range_partition_and_sort(
            keyed, ["doc_id", "tie_break"], text_bytes, layout.shard_text_bytes
        )
        .select("doc_id", sanitise_text("text").alias("text"))
        .mapInArrow(
            encode_shard,
            "doc_id long, shard_start long, shard_end long, n_tokens long, ids array<int>",
        )
        .withColumn("shard", F.spark_partition_id())
    )
    with low_footprint_write_conf(spark):
        tokens.write.options(**options).parquet(f"{folder}/tokens")
    _shard_index(spark.read.parquet(f"{folder}/tokens")).write.parquet(
        f"{folder}/shards"
    )


def _shard_index(tokens: DataFrame) -> DataFrame:
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens"), F.count("*").alias("n_documents")
    )
    return sizes.withColumn(
        "first_token", F.zeroifnull(F.sum("shard_tokens").over(preceding_shards))
    )


def _with_start_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = lookup_join(
        tokens, shards.select("shard", "first_token"), "shard", "inner"
    )
    return joined.selectExpr(
        "doc_id", "first_token + shard_start as start", "n_tokens", "ids"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to skip row groups and pages. Omitting `ids` reads only metadata.
    """
    return _with_start_offsets(
        spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token ids in the global range [`start`, `end`), returning `doc_id`, `start` and `ids` per document.

    The range bounds are pushed down as predicates on stored columns, so only pages in the range are read.
    """
    tokens = spark.read.parquet(f"{folder}/tokens")
    shards = spark.read.parquet(f"{folder}/shards")
    shard = F.col("shard")
    first_token = F.col("first_token")
    overlapping = shards.filter(
        (first_token < end) & (first_token + F.col("shard_tokens") > start)
    )
    first, last = overlapping.agg(
        F.min(F.struct(shard, first_token)), F.max(F.struct(shard, first_token))
    ).first()
    if first is None or start >= end:
        predicate = F.lit(False)
    else:
        after_start = (shard > first.shard) | (
            F.col("shard_end") > start - first.first_token
        )
        before_end = (shard < last.shard) | (
            F.col("shard_start") < end - last.first_token
        )
        predicate = shard.between(first.shard, last.shard) & after_start & before_end

    low = F.greatest("start", F.lit(start))
    high = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    sliced_ids = F.slice(
        "ids", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")
    )
    return _with_start_offsets(tokens.filter(predicate), shards).select(
        "doc_id", low.alias("start"), sliced_ids.alias("ids")
    )
