"""Vectorised tokenisation of a batch of texts, with words stored as offsets into one byte array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staymill.llm.batches import (
    to_binary_array,
    lists_by_row,
    to_bytes_and_offsets,
    records,
)

SPACE = 0x20
# Half-open ranges of zero-based word indices within a text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Byte translation tables that map word delimiters to spaces.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE
    for byte in bytes(range(256)).lower()
)

_LANE_BYTES = 8
_MAX_LANE_HASH_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine each sequence of hashes into one hash. `columns[i]` holds element `i` of every sequence."""
    combined = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        combined *= _GOLDEN_RATIO
        combined += column
    return mix64(combined)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` hashes. The result is indexed by window start."""
    n_windows = max(len(hashes) - size + 1, 0)
    return sequence_hashes(
        [hashes[offset : offset + n_windows] for offset in range(size)]
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class Words:
    """A tokenised batch of texts, with words indexed from 0 across the whole batch.

    Text `i` contains the words from `bounds[i]` up to `bounds[i + 1]`. Word `j` is `data[starts[j]:ends[j]]`
    and belongs to text `text_of[j]`. `written` holds the original, untranslated bytes at the same offsets.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TO_SPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        self.written, self.text_starts = to_bytes_and_offsets(terminated_texts)
        self.data = np.frombuffer(
            self.written.tobytes().translate(translation_table) + b" " * _LANE_BYTES,
            np.uint8,
        )
        self._edges = np.flatnonzero(
            np.diff(self.data != SPACE, prepend=False, append=True)
        )
        self.starts, self.ends = self._edges[:-1:2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, indices: np.ndarray) -> pa.Array:
        words_and_delimiters = to_binary_array(self.data, self._edges)
        return words_and_delimiters.take(2 * indices)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, based only on its bytes."""
        starts = self.starts[indices]
        return self.hash_bytes(starts, self.ends[indices] - starts)

    def hash_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=1
        )
        first_lane = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        hashes = mix64(first_lane + sizes.astype(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_LANE_HASH_BYTES, _LANE_BYTES):
            remaining_bytes = sizes[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + sizes[index]]
            )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that does not cross a text boundary."""
        end_text_indices = self.text_of[size - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_indices)] == end_text_indices)

    def windows_equal(
        self, starts: np.ndarray, other: "Words", other_starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Compare each window of `size` words with the corresponding window in `other`, byte for byte."""
        is_equal = np.ones(len(starts), bool)
        for offset in range(size):
            word_matches = pc.equal(
                self.strings(starts + offset), other.strings(other_starts + offset)
            )
            is_equal &= word_matches.to_numpy(zero_copy_only=False)
        return is_equal

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of words selected by `mask`, split at text boundaries."""
        continues_run = mask[1:] & mask[:-1] & (self.text_of[1:] == self.text_of[:-1])
        starts = np.flatnonzero(mask & ~np.append(False, continues_run))
        return starts, np.flatnonzero(mask & ~np.append(continues_run, False)) + 1

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return the `runs` of each text as a `SPANS_TYPE` value."""
        starts, ends = self.runs(mask)
        text_indices = self.text_of[starts]
        spans = records(
            {
                "start": starts - self.bounds[text_indices],
                "end": ends - self.bounds[text_indices],
            }
        )
        return lists_by_row(spans, text_indices, len(self.counts))


class HashIndex:
    """A lookup index over a fixed set of hashes, with a prefilter that quickly rejects most misses."""

    _FILTER_BITS = 18

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._possible = np.zeros(1 << self._FILTER_BITS, bool)
        self._possible[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._FILTER_BITS)).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in `hashes` and its position in the indexed set."""
        candidates = np.flatnonzero(self._possible[self._slots(hashes)])
        positions = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
