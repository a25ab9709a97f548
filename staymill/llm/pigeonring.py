"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into m = t + 1 segments arranged in a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments differs in at most l * t / m
bits. See Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018).

The first segment of that chain therefore matches exactly and serves as the bucket key. Within a bucket,
longer chains prune candidates before the full Hamming check. The same thresholds split oversized buckets
without losing matches: a chain that differs in at most b bits matches exactly on one of any b + 1 parts.
This keeps buckets small regardless of the number of fingerprints or how tightly they cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import rebatch_by_key
from staymill.llm.frames import find_hot_keys, stored
from staymill.operators.skew import lookup_join

BITS = 64
MAX_DISTANCE = 3
CHAIN_LENGTH = 3
BUCKET_SIZE = 1024


def _bit_mask(bits: list[int]) -> int:
    """Return a signed 64-bit mask with exactly the given bits set."""
    return sum(1 << bit for bit in bits) - ((BITS - 1 in bits) << BITS)


@dataclass(frozen=True)
class Ring:
    max_distance: int = MAX_DISTANCE

    @property
    def n_segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the Hamming distance threshold for a chain of `length` segments."""
        return min(length, self.n_segments) * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> list[int]:
        """Return the bit positions of `length` consecutive segments, beginning at segment `start`."""
        bit_to_segment = [bit * self.n_segments // BITS for bit in range(BITS)]
        return [
            bit
            for bit in range(BITS)
            if (bit_to_segment[bit] - start) % self.n_segments < length
        ]

    def chain_masks(self, length: int) -> np.ndarray:
        return np.array(
            [_bit_mask(self.chain(start, length)) for start in range(self.n_segments)],
            np.int64,
        )

    def refine(self, start: int, mask: int, length: int) -> list[int]:
        """Return wider masks such that any pair matching on `mask` and within its thresholds matches on one of them."""
        free_bits = [bit for bit in self.chain(start, length) if not mask >> bit & 1]
        n_parts = self.budget(length) + 1
        return sorted(
            {mask | _bit_mask(free_bits[part::n_parts]) for part in range(n_parts)}
        )

    def viable(
        self, diff_bits: np.ndarray, starts: np.ndarray, chain_masks: list[np.ndarray]
    ) -> np.ndarray:
        """Return the indices of `diff_bits` whose chains of 1, 2, ... segments are all within their thresholds."""
        candidates = np.arange(len(diff_bits))
        for length, masks in enumerate(chain_masks, 1):
            chain_diffs = diff_bits[candidates] & masks[starts[candidates]]
            candidates = candidates[
                np.bitwise_count(chain_diffs.view(np.uint64)) <= self.budget(length)
            ]
        return candidates


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's groups with union-find. `roots` maps each element to the smallest member of its group."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_buckets(
    entries: pa.RecordBatch, ring: Ring, chain_length: int
) -> pa.RecordBatch:
    """Return edges connecting the near duplicates in each bucket, as a spanning forest rather than all pairs."""
    buckets, starts, fingerprints = (
        entries[name].to_numpy() for name in ("bucket", "start", "fingerprint")
    )
    chain_masks = [
        ring.chain_masks(length)
        for length in range(1, min(chain_length, ring.n_segments) + 1)
    ]
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - left - 1
    for offset in range(1, remaining_in_bucket.max() + 1):
        left = left[remaining_in_bucket[left] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        candidates = ring.viable(diff_bits, starts[left], chain_masks)
        matches = candidates[
            np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= ring.max_distance
        ]
        roots = _union_groups(roots, left[matches], left[matches] + offset)
    return pa.record_batch({"left": fingerprints[roots], "right": fingerprints}).filter(
        fingerprints[roots] != fingerprints
    )


def _bucket_entries(fingerprints: DataFrame, ring: Ring, bucket_size: int) -> DataFrame:
    def split_buckets(entries: DataFrame, length: int) -> DataFrame:
        def refine_masks(starts: pa.Array, masks: pa.Array) -> pa.Array:
            unique_pairs, inverse_indices = np.unique(
                np.column_stack([starts, masks]), axis=0, return_inverse=True
            )
            refined_masks = [
                ring.refine(start, mask, length)
                for start, mask in unique_pairs.tolist()
            ]
            return pa.array(refined_masks, pa.list_(pa.int64())).take(inverse_indices)

        refined_mask = F.explode(
            F.arrow_udf(refine_masks, "array<bigint>")("start", "mask")
        )
        return stored(
            entries.select(
                "fingerprint", "start", refined_mask.alias("mask")
            ).distinct()
        )

    segment_masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in ring.chain_masks(1).tolist())
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(segment_masks).alias("start", "mask")
    )
    finalized_entries = []
    for length in count(2):
        entries = entries.withColumn(
            "bucket", F.expr("xxhash64(start, mask, fingerprint & mask)")
        )
        hot_buckets = find_hot_keys(entries, "bucket", bucket_size)
        if hot_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized_entries, entries).drop(
                "mask"
            )
        finalized_entries.append(
            lookup_join(entries, hot_buckets, "bucket", "left_anti")
        )
        entries = split_buckets(
            lookup_join(entries, hot_buckets, "bucket", "left_semi"), length
        )


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chain_length: int = CHAIN_LENGTH,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and deduplicated on `fingerprint`. `chain_length` and `bucket_size`
    affect only performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    ring = Ring(max_distance)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_buckets(entries, ring, chain_length)
            for entries in rebatch_by_key(batches, "bucket")
        )

    # Splitting cannot constrain the last `max_distance` bits, so a bucket must fit all their combinations.
    entries = _bucket_entries(fingerprints, ring, max(bucket_size, 1 << max_distance))
    return (
        entries.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(link_partition, "left long, right long")
    )
