"""Task-local steps of substring deduplication: suffix selection and subtree construction.

The suffix tree is sparse. Each window of words has an *anchor*, its minimizer: the n-gram in the window
with the smallest hash. Identical windows have their anchor at the same offset, so only suffixes that
start at anchors need to be indexed. Adjacent windows usually share an anchor. A *leaf* is one such suffix
plus its *stretch*, the span of words its windows cover; `lead` is the number of those before the anchor.

An internal node at depth d represents a d-word prefix shared by all leaves under it. If two of them also
share the l words before their anchors, the node extends to a repeat of l + d words. Depths beyond
one window are not needed, because a longer repeat is the union of its windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staymill.llm.batches import lists_by_row, records
from staymill.llm.words import Words, window_hashes

_POSITION_BITS = np.uint64((1 << 32) - 1)
_NO_WORD = -1


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values, comparing high bits only."""
    minima = values & ~_POSITION_BITS | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_BITS).astype(np.int64)


def anchored_suffixes(texts: pa.Array, window: int, anchor_words: int) -> pa.ListArray:
    """Return the leaves of each text: the `anchor` hash and the `start`, `lead` and `length` of the stretch."""
    words = Words(texts)
    anchor_hashes = window_hashes(words.hashes(), anchor_words)
    window_starts = words.window_starts(window)
    window_anchors = _leftmost_minima(anchor_hashes, window - anchor_words + 1)[
        window_starts
    ]
    first_window = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    anchors = window_anchors[first_window]
    starts = window_starts[first_window]
    text_ids = words.text_of[starts]
    leaves = {
        "anchor": anchor_hashes[anchors].view(np.int64),
        "start": (starts - words.bounds[text_ids]).astype(np.int32),
        "lead": (anchors - starts).astype(np.int32),
        "length": (
            np.diff(first_window, append=len(window_starts)) + window - 1
        ).astype(np.int32),
    }
    return lists_by_row(records(leaves), text_ids, len(texts))


class Tree(NamedTuple):
    """A compact trie, stored as its sorted leaves and their longest common prefix (LCP) array.

    An internal node is a maximal run of leaves whose common prefix is at least its depth. See Abouelhoda,
    Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "Tree":
        """Build a tree from the rows of `paths`. Each row must end with at least one `_NO_WORD`."""
        leaves = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        paths = paths[leaves]
        diverges = (paths[1:] != paths[:-1]) | (paths[1:] == _NO_WORD)
        return cls(leaves, np.append(0, diverges.argmax(axis=1)))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the node id of each leaf's highest ancestor at `depth` or deeper, or of the leaf if it has none."""
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = np.cumsum(self.branch_depths < depth)
        return nodes


def _paths(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    steps = np.arange(lengths.max() + 1, dtype=np.int32)
    paths = symbols.take(
        starts.astype(np.int32)[:, None] + direction * steps, mode="clip"
    )
    paths[steps >= lengths[:, None]] = _NO_WORD
    return paths


def repeats_in_subtrees(
    stretches: pa.Array, leads: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of the repeated windows in each stretch; the end is 0 if there are none.

    The input must contain every leaf of one or more prefixes. Words are compared exactly, not by hash.
    """
    words = Words(stretches)
    symbols = (
        words.strings(np.arange(len(words))).dictionary_encode().indices.to_numpy()
    )
    anchors = words.bounds[:-1] + leads
    suffix_tree = Tree.of(_paths(symbols, anchors, words.counts - leads, 1))
    left_context_tree = Tree.of(_paths(symbols, anchors - 1, leads, -1))

    starts = np.zeros(len(leads), np.int32)
    ends = np.zeros(len(leads), np.int32)
    for extension in range(leads.max() + 1):
        extended_nodes = suffix_tree.nodes_at(
            window - extension
        ) << 32 | left_context_tree.nodes_at(extension)
        _, leaf_to_node, n_leaves = np.unique(
            extended_nodes, return_inverse=True, return_counts=True
        )
        is_repeated = n_leaves[leaf_to_node] > 1
        # All windows of a leaf contain its anchor, so the repeated ones merge into a single span.
        starts[is_repeated] = leads[is_repeated] - extension
        ends[is_repeated] = np.maximum(ends[is_repeated], starts[is_repeated] + window)
    return starts, ends
