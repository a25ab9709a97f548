"""Multi-pattern search for word sequences.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), with words as the
alphabet. The scan is vectorised: many cursors advance together, each over its own range of the input.
"""

import numpy as np
import pyarrow as pa

from staymill.llm.batches import offsets_from_sizes, lists_by_row, records
from staymill.llm.words import LOWER_ALPHANUMERIC, Words, covered, sequence_hashes

BLOCK_WORDS = 2

_POSITIONS_PER_CURSOR = 128
_SHIFT_SLOTS_PER_BLOCK = 16


def _hashes_at(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    return sequence_hashes([words.hashes(starts + offset) for offset in range(size)])


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - offsets_from_sizes(sizes)[:-1])[range_indices],
    )


class PatternSet:
    """Wu-Manber tables for equal-length patterns: the windows of `size` words in `source` at `starts`."""

    def __init__(self, source: Words, starts: np.ndarray, size: int):
        self._source = source
        self.size = size
        self._block = min(BLOCK_WORDS, size)
        self._starts, self._texts, self._text_bounds = self._merge_equal(starts)

        # A block that ends d words before the end of any pattern allows a shift of at most d.
        self._slot_bits = int(
            _SHIFT_SLOTS_PER_BLOCK * min(len(starts) * size, len(source))
        ).bit_length()
        max_shift = size - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for distance in reversed(range(max_shift)):
            self._shifts[
                self._slots(self._suffix_hashes(source, self._starts - distance))
            ] = distance

        keys = self._bucket_keys(source, self._starts)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def _merge_equal(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate patterns to keep buckets small, tracking which source texts contain each pattern."""
        starts = starts[np.argsort(_hashes_at(self._source, starts, self.size))]
        is_new = np.append(
            True,
            ~self._source.windows_equal(
                starts[1:], self._source, starts[:-1], self.size
            ),
        )
        pattern_text_pairs = np.unique(
            (np.cumsum(is_new) - 1) << 32 | self._source.text_of[starts]
        )
        return (
            starts[is_new],
            pattern_text_pairs & 0xFFFFFFFF,
            offsets_from_sizes(np.bincount(pattern_text_pairs >> 32)),
        )

    def _suffix_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return _hashes_at(words, starts + self.size - self._block, self._block)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket patterns by suffix block hash and sort each bucket by prefix block hash."""
        hash_bits = np.uint64(32)
        return (
            self._suffix_hashes(words, starts) << hash_bits
            | _hashes_at(words, starts, self._block) >> hash_bits
        )

    def stops(self, words: Words) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        n_positions = len(words) - self.size + 1
        cursors = np.arange(0, n_positions, _POSITIONS_PER_CURSOR)
        limits = np.minimum(cursors + _POSITIONS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(self._suffix_hashes(words, cursors))]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match. Matches never cross text boundaries."""
        candidates = self.stops(words)
        candidates = candidates[
            words.text_of[candidates] == words.text_of[candidates + self.size - 1]
        ]
        keys = self._bucket_keys(words, candidates)
        indices, entries = _expand_ranges(
            np.searchsorted(self._buckets, keys),
            np.searchsorted(self._buckets, keys, "right"),
        )
        starts = candidates[indices]
        patterns = self._by_bucket[entries]
        is_match = words.windows_equal(
            starts, self._source, self._starts[patterns], self.size
        )
        return starts[is_match], patterns[is_match]

    def sources_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the source texts containing each pattern, as parallel arrays of `patterns` positions and text indices."""
        positions, entries = _expand_ranges(
            self._text_bounds[patterns], self._text_bounds[patterns + 1]
        )
        return positions, self._texts[entries]


class WindowMatcher:
    """Matches any n-gram of `window` words from the given items. Shorter items are matched in full.

    Each pattern length has its own tables, so the shortest item does not cap the shifts for all patterns.
    """

    def __init__(self, item_ids: pa.Array, item_texts: pa.Array, window: int):
        self._item_ids = item_ids
        items = Words(item_texts, LOWER_ALPHANUMERIC)
        starts_by_size = {
            size: items.bounds[:-1][items.counts == size] for size in range(1, window)
        }
        starts_by_size[window] = items.window_starts(window)
        self._pattern_sets = [
            PatternSet(items, starts, size)
            for size, starts in starts_by_size.items()
            if len(starts)
        ]

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_words`, the maximal `spans` of matched words, and the matching `item_ids` for each text."""
        words = Words(texts, LOWER_ALPHANUMERIC)
        is_matched = np.zeros(len(words), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for pattern_set in self._pattern_sets:
            starts, patterns = pattern_set.search(words)
            is_matched |= covered(starts, starts + pattern_set.size, len(words))
            text_pattern_pairs = np.unique(words.text_of[starts] << 32 | patterns)
            positions, item_indices = pattern_set.sources_of(
                text_pattern_pairs & 0xFFFFFFFF
            )
            text_item_pairs.append(
                text_pattern_pairs[positions] >> 32 << 32 | item_indices
            )

        pairs = np.unique(np.concatenate(text_item_pairs))
        item_ids = lists_by_row(
            self._item_ids.take(pairs & 0xFFFFFFFF), pairs >> 32, len(texts)
        )
        return records(
            {
                "n_words": words.counts,
                "spans": words.spans(is_matched),
                "item_ids": item_ids,
            }
        )
