"""Per-text word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa

from staymill.llm.batches import segment_sums
from staymill.llm.words import SPACE, Words, covered, sequence_hashes, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within a text, by sorting windows by hash and comparing adjacent ones."""
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    hashes = sequence_hashes([hashes, words.text_of[starts].astype(np.uint64)])
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = starts[order[hash_matches]]
    right = starts[order[hash_matches + 1]]
    is_match = (words.text_of[left] == words.text_of[right]) & words.windows_equal(
        left, words, right, REPEAT_WINDOW
    )
    repeat_starts = np.concatenate([left[is_match], right[is_match]])
    return covered(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute counts for each text, splitting words on ASCII whitespace.

    Returns `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in trigrams that occur more than once).
    """
    words = Words(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, words.text_starts[:-1], dtype=np.int64)

    return {
        "n_words": words.counts,
        "word_chars": count_per_text((words.data != SPACE) & (words.data >> 6 != 0b10)),
        "n_symbols": count_per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
    }
