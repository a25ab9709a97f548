"""Incrementally maintain the latest record per key.

Listings never expire and rows can be arbitrarily late, so a watermark cannot bound this state. It is
stored in a warehouse table instead, merged with each batch through regular joins, and committed
atomically with the results derived from it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymill.operators.merging import last_in_place, last_per_key
from staymill.operators.skew import lookup_join
from staymill.schema import Table
from staymill.sources.warehouse import Draft, PartitionIds, Version


@dataclass(frozen=True)
class LatestRecordTable:
    """A merge-on-read table whose current record for each value of `keys` is the last by `order`.

    Each batch only appends its own rows. Periodic compaction removes superseded records.
    """

    table: Table
    keys: tuple[str, ...]
    order: tuple[str, ...]
    batches_per_rewrite: int

    def add(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append and return the latest record per key in `df`."""
        batch_count = draft.marks[self.table.name] = (
            draft.marks.get(self.table.name, 0) + 1
        )
        if batch_count % self.batches_per_rewrite == 0:
            draft.replace(self.table, self._resolve(draft.read(self.table)))
        return draft.append(
            self.table, last_per_key(self.table.conform(df), self.keys, self.order)
        )

    def of_listings(
        self, version: Version, listings_df: DataFrame, buckets: PartitionIds = None
    ) -> DataFrame:
        """Return the latest records for the given listings within `buckets`, partitioned by listing."""
        ids_df = listings_df.select("listing_id")
        return self._resolve(
            lookup_join(
                version.read(self.table, buckets), ids_df, "listing_id", "left_semi"
            )
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        # There is no key skew here: each key has at most one row per batch since the last compaction.
        return last_in_place(df, self.keys, self.order)
