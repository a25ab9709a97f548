"""Sentence segmentation and feature extraction for sentence classifiers, applied to a chunk of texts."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from staymill.llm.batches import to_binary_array, to_bytes_and_offsets
from staymill.llm.noisy_or import Bags
from staymill.llm.words import LOWER_ALPHANUMERIC, HashIndex, Words, window_hashes

SENTENCE_ENDS = b".!?\n"
# Sentence terminators in Armenian, Arabic, Indic, Ethiopic and East Asian scripts, plus Unicode line breaks.
OTHER_SENTENCE_ENDS = "։؟۔।॥።。！？\u0085\u2028\u2029"
# Word prefixes approximate stems in any language without needing a stemmer.
STEM_BYTES = range(10, 2, -1)

_ENDS_SENTENCE = np.isin(np.arange(256), list(SENTENCE_ENDS))


def _normalise_character(character: str) -> bytes:
    """Lowercase a character, or map it to the equivalent ASCII sentence or word separator, preserving byte length."""
    original, lower = (
        form.encode(errors="surrogatepass") for form in (character, character.lower())
    )
    if character in OTHER_SENTENCE_ENDS:
        return b"." * len(original)
    if unicodedata.category(character)[0] in "PZ":
        return b" " * len(original)
    return lower if len(lower) == len(original) else original


# Lookup table with one row per character of up to three UTF-8 bytes.
_NORMALISED_CHARACTERS = (
    np.array(
        [_normalise_character(chr(code_point)) for code_point in range(1 << 16)], "S3"
    )
    .view(np.uint8)
    .reshape(-1, 3)
)


def _normalise_utf8(data: np.ndarray) -> np.ndarray:
    """Normalise all two- and three-byte UTF-8 characters, preserving byte offsets."""
    normalised = data.copy()
    starts = np.flatnonzero(data >= 0xC0)
    for size, min_lead, max_lead in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF)):
        positions = starts[
            (data[starts] >= min_lead) & (data[starts] <= max_lead), None
        ] + np.arange(size)
        payload_bits = data[positions] & [max_lead - min_lead, *[0x3F] * (size - 1)]
        normalised[positions] = _NORMALISED_CHARACTERS[
            payload_bits @ 64 ** np.arange(size)[::-1], :size
        ]
    return normalised


class Sentences:
    """Sentences split on the terminators of any script, indexed from 0 across all texts."""

    def __init__(self, texts: pa.Array):
        self._written, text_offsets = to_bytes_and_offsets(texts)
        self._words = words = Words(
            to_binary_array(_normalise_utf8(self._written), text_offsets),
            LOWER_ALPHANUMERIC,
        )
        ends = np.flatnonzero(_ENDS_SENTENCE[words.written])
        self._bounds = np.unique(np.append(0, np.searchsorted(words.starts, ends)))
        self._sentence_of_word = np.repeat(
            np.arange(len(self._bounds) - 1), np.diff(self._bounds)
        )
        self.text_of = words.text_of[self._bounds[:-1]]

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature hashes and their sentence indices for each feature type.

        The types are words, stems of decreasing length, word bigrams, and bigrams of three-byte
        characters, which approximate words in scripts written without spaces.
        """
        words = self._words
        sentence_ids = self._sentence_of_word
        hashes = words.hashes()
        yield hashes, sentence_ids

        sizes = words.ends - words.starts
        for size in STEM_BYTES:
            long_enough = np.flatnonzero(sizes >= size)
            stem_hashes = words.hash_bytes(
                words.starts[long_enough], np.full(len(long_enough), size)
            )
            yield ~stem_hashes, sentence_ids[long_enough]

        same_sentence = sentence_ids[1:] == sentence_ids[:-1]
        yield window_hashes(hashes, 2)[same_sentence], sentence_ids[1:][same_sentence]

        three_byte_starts = np.flatnonzero(words.data >> 4 == 0xE)
        bigrams = three_byte_starts[:-1][np.diff(three_byte_starts) == 3]
        yield -words.hash_bytes(bigrams, np.full(len(bigrams), 6)), sentence_ids[
            np.searchsorted(words.ends, bigrams)
        ]

    def bags(self, vocabulary: HashIndex) -> tuple[Bags, np.ndarray]:
        """Return the texts as bags of sentences with `vocabulary` features, and each instance's sentence index."""
        entries = []
        for hashes, sentence_ids in self.cues():
            positions, features = vocabulary.find(hashes)
            entries.append(sentence_ids[positions] << 32 | features)
        entries = np.unique(np.concatenate(entries))
        matched_sentences, instances = np.unique(entries >> 32, return_inverse=True)
        sizes = np.bincount(self.text_of, minlength=len(self._words.counts))
        return (
            Bags(
                sizes, self.text_of[matched_sentences], instances, entries & 0xFFFFFFFF
            ),
            matched_sentences,
        )

    def locate(self, sentence_ids: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Return each given sentence's `start` and `end` in its text, in code points, and the original `sentence`."""
        words = self._words
        text_ids = self.text_of[sentence_ids]
        first = self._bounds[sentence_ids]
        last = self._bounds[sentence_ids + 1] - 1
        # Adjust for the newline that `Words` appends to each text.
        offsets = (
            np.stack(
                [words.text_starts[text_ids], words.starts[first], words.ends[last]]
            )
            - text_ids
        )
        continuation_bytes = np.flatnonzero(self._written >> 6 == 0b10)
        text_start, start, end = offsets - np.searchsorted(continuation_bytes, offsets)
        sentences = pa.array(
            [self._written[low:high].tobytes() for _, low, high in offsets.T],
            pa.string(),
        )
        return {
            "start": start - text_start,
            "end": end - text_start,
            "sentence": sentences,
        }
