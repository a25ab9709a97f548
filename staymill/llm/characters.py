"""Code point extraction and Unicode script detection for chunks of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymill.llm.batches import to_bytes_and_offsets

# Unicode script names. Letters of any other script count as OTHER_SCRIPT.
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
)
OTHER_SCRIPT = "Other"
NO_SCRIPT = "None"


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the row index of each code point."""
    codes = np.frombuffer(
        str(to_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return codes, np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )


def dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the most frequent script among each text's letters, or `NO_SCRIPT` if it has no letters.

    Ties are broken by the order of `SCRIPTS`.
    """
    names = (NO_SCRIPT, *SCRIPTS, OTHER_SCRIPT)
    codes, row_indices = code_points(texts)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    characters = pa.array(map(chr, distinct_codes), pa.string())

    def matches_class(unicode_class: str) -> np.ndarray:
        return pc.match_substring_regex(characters, rf"\p{{{unicode_class}}}").to_numpy(
            zero_copy_only=False
        )

    script_lookup = np.zeros(codes.max(initial=0) + 1, np.int32)
    script_lookup[distinct_codes] = np.select(
        [~matches_class("L"), *map(matches_class, SCRIPTS)],
        range(len(names) - 1),
        len(names) - 1,
    )
    counts = np.bincount(
        row_indices * len(names) + script_lookup[codes],
        minlength=len(texts) * len(names),
    )
    counts = counts.reshape(len(texts), len(names))
    counts[:, 0] = 0
    return pa.array(names).take(counts.argmax(axis=1))
