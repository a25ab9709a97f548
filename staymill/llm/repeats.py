"""Substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix fits and can
be built independently. Prefixes start at one word and are extended when too many suffixes share them,
as in Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long
strings" (2011). Tasks build the subtrees, whose deep nodes represent repeats; see `suffix_trees` for
terminology. Hashes are only used for pruning and partitioning. Repeats are verified on the actual words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import (
    offsets_from_sizes,
    to_binary_array,
    records,
    segment_sums,
    chunked_text_udf,
    rebatch_by_key,
    sanitise_text,
)
from staymill.llm.frames import (
    find_hot_keys,
    document_key,
    shuffle_partitions,
    stored,
    unique_column_name,
)
from staymill.llm.suffix_trees import anchored_suffixes, repeats_in_subtrees
from staymill.llm.words import SPANS_TYPE, Words, covered
from staymill.operators.merging import stack
from staymill.operators.skew import lookup_join

WINDOW = 35
ANCHOR_WORDS = 10
# Building a subtree takes about 3 kB of memory per leaf.
SUBTREE_LEAVES = 20_000

_LEAVES_PER_BATCH = 5_000
_LEAST_LEAVES_WORTH_SPLITTING = 1_000


def _shared_anchor_leaves(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Collect each document's leaves whose anchor occurs more than once. Only these can be under a deep node."""
    suffixes_udf = chunked_text_udf(
        partial(anchored_suffixes, window=window, anchor_words=anchor_words),
        "array<struct<anchor: bigint, start: int, lead: int, length: int>>",
    )
    keyed = docs.select(document_key(docs).alias("key"), "text")
    leaves = stored(
        keyed.select("key", suffixes_udf("text").alias("leaves")).select(
            "key", F.inline("leaves")
        )
    )
    shared_leaves = lookup_join(
        leaves, find_hot_keys(leaves, "anchor", 1), "anchor", "left_semi"
    )
    return stored(
        shared_leaves.groupBy("key").agg(
            F.collect_set(F.array("start", "lead", "length")).alias("leaves")
        )
    )


def _with_stretches(docs: DataFrame, shared_leaves: DataFrame) -> DataFrame:
    """Return one row per leaf, with the words of its `stretch` joined by single spaces."""

    def iter_leaves(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, (text, leaves) in enumerate(
            zip(batch["text"].cast(pa.binary()), batch["leaves"])
        ):
            words = text.as_py().split()
            for start, lead, length in sorted(
                leaves.values.flatten().to_numpy().reshape(-1, 3).tolist()
            ):
                yield row, start, lead, length, b" ".join(words[start : start + length])

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaves in batched(iter_leaves(batch), _LEAVES_PER_BATCH):
                rows, *int_columns, stretches = zip(*leaves)
                columns = [pa.array(column, pa.int32()) for column in int_columns]
                yield pa.record_batch(
                    [
                        batch["key"].take(pa.array(rows)),
                        *columns,
                        pa.array(stretches, pa.string()),
                    ],
                    ["key", "start", "lead", "length", "stretch"],
                )

    texts = docs.select(document_key(docs).alias("key"), "text").join(
        shared_leaves, "key"
    )
    schema = f"key {dict(shared_leaves.dtypes)['key']}, start int, lead int, length int, stretch string"
    return texts.withColumn("text", sanitise_text("text")).mapInArrow(
        extract_stretches, schema
    )


def _slice_words(first: str, count: int) -> Column:
    return F.expr(
        f"substring_index(substring_index(stretch, ' ', {first} + {count}), ' ', -{count})"
    )


def _partition_by_prefix(
    leaves: DataFrame, prefix_cols: list[str], max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Set each leaf's `prefix` to its shortest prefix shared by at most `max_leaves` leaves.

    `prefix_cols` must be ordered from shortest to longest. Returns the assigned leaves and the leaves
    whose longest prefix is still hot. Prefixes of all lengths are counted in one pass. Hot prefixes
    form the top of the tree and are few: at most one per `max_leaves` leaves for each length.
    """
    hot_keys = find_hot_keys(
        leaves.select(F.explode(F.array(*prefix_cols)).alias("prefix")),
        "prefix",
        max_leaves,
    )
    *shorter_cols, longest_col = prefix_cols
    leaves = leaves.withColumnRenamed(longest_col, "prefix")
    assigned = lookup_join(leaves, hot_keys, "prefix", "left_anti")
    for name in reversed(shorter_cols):
        prefix = F.when(F.isnull("crowded"), F.col(name)).otherwise(F.col("prefix"))
        assigned = (
            lookup_join(assigned, hot_keys.toDF(name, "crowded"), name)
            .withColumn("prefix", prefix)
            .drop(name, "crowded")
        )
    return assigned, stored(
        lookup_join(leaves, hot_keys, "prefix", "left_semi").drop(
            "prefix", *shorter_cols
        )
    )


def _split_hot_prefixes(
    leaves: DataFrame, window: int, max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Extend prefixes past a hot anchor. Return the leaves assigned a `prefix` and the confirmed repeats.

    Leaves with identical stretches end at the same node, so they are repeats and are deduplicated to
    one representative. Each of its windows is then indexed by the suffix at the window's first word,
    using the whole window as the prefix. A prefix that is still hot is itself a deep node, so its
    leaves do not need to be shuffled to the same partition.
    """
    first = F.min(F.struct("key", "start", "length")).alias("first")
    deduplicated = stored(
        leaves.groupBy("stretch").agg(first, F.count("*").alias("copies"))
    )
    duplicates = lookup_join(
        leaves,
        deduplicated.filter("copies > 1").select("stretch"),
        "stretch",
        "left_semi",
    )

    offset = F.explode(F.sequence(F.lit(0), F.col("first.length") - window)).alias(
        "offset"
    )
    windows = deduplicated.select("first.key", "first.start", "stretch", offset).select(
        "key",
        (F.col("start") + F.col("offset")).alias("start"),
        F.lit(0).alias("lead"),
        F.lit(window).alias("length"),
        _slice_words("offset", window).alias("stretch"),
    )
    windows = windows.withColumn("prefix", F.xxhash64("stretch"))
    candidates = lookup_join(
        windows, find_hot_keys(windows, "prefix", max_leaves), "prefix", "left_semi"
    )
    hot_windows = find_hot_keys(candidates, "stretch", 1)
    repeats = stack(
        duplicates, lookup_join(windows, hot_windows, "stretch", "left_semi")
    )
    return lookup_join(windows, hot_windows, "stretch", "left_anti"), repeats


def _search_subtrees(leaves: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in rebatch_by_key(batches, "prefix"):
            starts, ends = repeats_in_subtrees(
                group["stretch"], group["lead"].to_numpy(), window
            )
            offset = group["start"].to_numpy()
            spans = pa.record_batch(
                {"key": group["key"], "start": offset + starts, "end": offset + ends}
            )
            yield spans.filter(ends > 0)

    partitioned = (
        leaves.drop("length").repartition("prefix").sortWithinPartitions("prefix")
    )
    return partitioned.mapInArrow(
        search_partition, f"key {dict(leaves.dtypes)['key']}, start int, end int"
    )


def _repeated_spans(docs: DataFrame, window: int, subtree_leaves: int) -> DataFrame:
    """Return the word `spans` covering all repeated windows for each affected document `key`. Spans may overlap."""
    if window < 1 or subtree_leaves < 1:
        raise ValueError("window and subtree_leaves must be positive")
    anchor_words = min(ANCHOR_WORDS, (window + 1) // 2)
    # A prefix longer than the anchor would separate leaves whose repeat lies mostly before the anchor.
    depths = sorted({min(depth, anchor_words) for depth in (1, 3, anchor_words)})
    prefixes = {
        f"prefix_{depth}": F.xxhash64(_slice_words("lead", depth)) for depth in depths
    }
    leaves = stored(
        _with_stretches(
            docs, _shared_anchor_leaves(docs, window, anchor_words)
        ).withColumns(prefixes)
    )
    leaves_per_partition = max(
        leaves.count() // shuffle_partitions(leaves), _LEAST_LEAVES_WORTH_SPLITTING
    )
    max_leaves = min(subtree_leaves, leaves_per_partition)

    assigned_leaves, hot_leaves = _partition_by_prefix(
        leaves, list(prefixes), max_leaves
    )
    if hot_leaves.isEmpty():
        spans = _search_subtrees(assigned_leaves, window)
    else:
        window_leaves, repeats = _split_hot_prefixes(hot_leaves, window, max_leaves)
        subtree_spans = _search_subtrees(
            assigned_leaves.unionByName(window_leaves), window
        )
        spans = subtree_spans.unionByName(
            repeats.selectExpr("key", "start", "start + length as end")
        )
    return stored(
        spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    first_word = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    span_starts, span_ends = (
        first_word + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = covered(span_starts, span_ends, len(words))
    starts, ends = words.runs(is_removed)

    # Remove each run with its trailing whitespace, or its leading whitespace if it ends the text.
    text_ends = words.text_starts[1:] - 1
    keep_mask = np.ones(len(words.written), bool)
    keep_mask[text_ends] = False
    for start, end, text_idx in zip(starts, ends, words.text_of[starts]):
        if end < words.bounds[text_idx + 1]:
            keep_mask[words.starts[start] : words.starts[end]] = False
        else:
            trim_start = (
                words.ends[start - 1]
                if start > words.bounds[text_idx]
                else words.text_starts[text_idx]
            )
            keep_mask[trim_start : text_ends[text_idx]] = False

    return records(
        {
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.bounds),
            "removed": words.spans(is_removed),
            "kept_text": to_binary_array(
                words.written[keep_mask],
                offsets_from_sizes(keep_mask)[words.text_starts],
            ).cast(pa.string()),
        }
    )


def _with_removal_result(
    docs: DataFrame, name: str, window: int, subtree_leaves: int
) -> DataFrame:
    remove_udf = chunked_text_udf(
        _remove_spans,
        f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string",
    )
    repeats = _repeated_spans(docs, window, subtree_leaves).select(
        F.struct("key", "spans").alias(name)
    )
    joined = docs.join(repeats, document_key(docs) == repeats[name]["key"], "left")
    return joined.withColumn(name, remove_udf("text", repeats[name]["spans"]))


def find_repeats(
    docs: DataFrame, window: int = WINDOW, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Find all words in sequences of `window` consecutive words that occur more than once in `docs`.

    Words are split on ASCII whitespace and compared exactly. Every occurrence counts, including the first
    and those within a single document. No task holds a subtree with more than `subtree_leaves` leaves.
    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal `removed` passages as
    half-open spans of word indices, and `kept_text`, the original text with only those passages removed.

    Null or empty texts have no words and an empty `kept_text`; long texts are never truncated.
    Duplicate rows count as repeats of each other, but a null or duplicate `doc_id` has no effect.
    Empty input gives empty output. Other columns are ignored.
    """
    results = _with_removal_result(
        docs.select("doc_id", "text"), "outcome", window, subtree_leaves
    )
    return results.select("doc_id", "outcome.*")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Remove the passages found by `find_repeats` from `text`, dropping rows that lose all their words.

    Texts without repeats (including nulls) and all other columns are unchanged.
    """
    name = unique_column_name(docs, "outcome")
    result = F.col(name)
    is_unchanged = result["n_removed"] == 0
    return (
        _with_removal_result(docs, name, window, subtree_leaves)
        .filter(is_unchanged | (result["n_removed"] < result["n_words"]))
        .withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(result["kept_text"])
        )
        .drop(name)
    )
