"""A fixed-size cache of token ids for recently seen text pieces, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from staymill.llm.batches import to_binary_array

# About 50 MB with two-byte token ids.
SLOT_BITS = 20

PieceEncoder = Callable[[str], list[int]]

_KEY_BYTES = 24
_IDS_PER_SLOT = 12
# Row n pads a key after its first n bytes with 0xFF, which never occurs in UTF-8.
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_USED_ID_MASKS = np.tri(_IDS_PER_SLOT + 1, _IDS_PER_SLOT, -1, bool)
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class PieceCache:
    """Direct-mapped cache: each piece hashes to one slot, and a newly encoded piece evicts the previous entry.

    Slots store the piece's bytes rather than a hash, so collisions cannot cause false hits. Pieces with
    too many bytes or token ids to fit in a slot are not cached and are encoded once per call.
    """

    def __init__(
        self, encode: PieceEncoder, id_type: np.dtype, slot_bits: int = SLOT_BITS
    ):
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, len(_MULTIPLIERS)), np.uint64)
        self._ids = np.zeros((1 << slot_bits, _IDS_PER_SLOT), id_type)
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and token counts for the non-empty pieces of `data` delimited by `offsets`."""
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
        sliding_windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
        )
        lanes = (
            sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, len(_MULTIPLIERS))
        )
        # Invert the bits so that no key matches an empty (all-zero) slot.
        keys = ~(lanes | _KEY_PADDING_MASKS.take(sizes, axis=0))
        slots = (keys @ _MULTIPLIERS >> self._shift).view(np.int64)
        is_miss = (
            np.bitwise_or.reduce((self._keys.take(slots, axis=0) ^ keys).T.copy()) != 0
        )
        counts = np.where(is_miss, 0, self._counts[slots]).astype(np.int64)
        cached_ids = self._ids.take(slots, axis=0)[_USED_ID_MASKS.take(counts, axis=0)]

        misses = np.flatnonzero(is_miss)
        new_ids, counts[misses] = self._encode_distinct(
            to_binary_array(data, offsets).take(misses)
        )
        self._remember(
            slots[misses],
            keys[misses],
            sizes[misses] < _KEY_BYTES,
            new_ids,
            counts[misses],
        )

        is_new = np.repeat(is_miss, counts)
        ids = np.empty(len(is_new), np.int32)
        ids[is_new], ids[~is_new] = new_ids, cached_ids
        return ids, counts

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.view(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        id_lists = pa.array(map(self._encode, distinct), pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        return id_lists.values.to_numpy(), np.diff(id_lists.offsets)

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        key_fits: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        cacheable = np.flatnonzero(key_fits & (counts <= _IDS_PER_SLOT))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        id_indices = (np.cumsum(counts) - counts)[selected, None] + np.arange(
            _IDS_PER_SLOT
        )
        self._keys[target_slots], self._counts[target_slots] = (
            keys[selected],
            counts[selected],
        )
        self._ids[target_slots] = np.pad(ids, (0, _IDS_PER_SLOT))[id_indices]
