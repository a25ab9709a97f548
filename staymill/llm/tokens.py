"""Tokenization with public vocabularies, using a cache to avoid re-encoding frequent words.

Common tokenizers never produce a token that spans the single space between two words, or a letter and
the punctuation after it. Splitting texts at those boundaries, encoding only the pieces missing from the
worker's cache and concatenating the results gives the same ids at a fraction of the cost.
"""

import os
import re
import zlib
from itertools import pairwise
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymill.llm.batches import offsets_from_sizes, to_bytes_and_offsets
from staymill.llm.piece_cache import PieceCache, PieceEncoder
from staymill.llm.words import SPACE

END_ID = 2

_WORD_ENDS = '.,;:!?#$%&*()"\n'
# Byte class flags. `_MAY_BE_BLANK` marks bytes that can start a whitespace or control character in UTF-8.
_LETTER = 1
_LETTER_AFTER_C3 = 2
_ENDS_WORD = 4
_MAY_BE_BLANK = 8
_KIND_OF_BYTE = bytes(
    _LETTER * (byte in ascii_letters.encode())
    + _LETTER_AFTER_C3
    * (0x80 <= byte < 0xC0 and bytes([0xC3, byte]).decode().isalpha())
    + _ENDS_WORD * (byte in _WORD_ENDS.encode())
    + _MAY_BE_BLANK * (byte <= SPACE or byte in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)
# Matches tokens that span a word boundary. Vocabularies encode a space as itself, Ġ or ▁, and a newline as itself or Ċ.
_SPANS_WORDS = re.compile(
    f"[^ Ġ▁Ċĉč][ Ġ▁]+[A-Za-z]|[A-Za-z][{_WORD_ENDS}Ċ]|[\nĊ][A-Za-z]"
)
_PROBE = " It's a naïve test,  with 12 345 \n\n gaps\tand ΟΔΟΣ 's e \u0301 語 語 ! Yes.\nNo\nend?! (café), "
_SMALL_LETTERS = ascii_lowercase + "àáâãäåæçèéêëìíîïñòóôõöøùúûüß"
_PLAIN_WORD = re.compile(f" ?[{_SMALL_LETTERS.upper()}]?[{_SMALL_LETTERS}]+")


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_flags = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    is_letter = byte_flags == _LETTER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter[1:] |= (data[:-1] == 0xC3) & (byte_flags[1:] == _LETTER_AFTER_C3)
    is_boundary[1:-2] = (
        (data[1:-1] == SPACE)
        & (data[:-2] > SPACE)
        & (byte_flags[2:] & _MAY_BE_BLANK == 0)
    )
    is_boundary[1:-1] |= is_letter[:-1] & (byte_flags[1:] & _ENDS_WORD != 0)
    is_boundary[2:-1] |= (
        (data[:-2] > SPACE)
        & (data[:-2] < 0x7F)
        & (data[1:-1] == ord("\n"))
        & is_letter[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_texts(
    texts: pa.Array, cache: PieceCache, by_words: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and their per-text offsets, including the final end offset."""
    data, text_offsets = to_bytes_and_offsets(texts)
    if not len(data):
        return np.empty(0, np.int32), text_offsets
    boundaries = (
        _word_boundaries(data, text_offsets) if by_words else np.unique(text_offsets)
    )
    ids, counts = cache.encode(data, boundaries)
    return ids, offsets_from_sizes(counts)[np.searchsorted(boundaries, text_offsets)]


def _infer_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer a per-character table equivalent to normalising and pre-tokenizing a plain word, if one exists.

    Those two steps dominate tokenization time, and the table lets plain words go directly to the model.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or not all(token.special for token in added_tokens):
        return None

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    alphabet = f" {_SMALL_LETTERS}{_SMALL_LETTERS.upper()}"
    translation_table = {
        ord(char): "".join(pre_tokenize(f"{char}a"))[:-1] for char in alphabet
    }
    words = (
        f"{space}{char}{_SMALL_LETTERS}" for space in ("", " ") for char in alphabet[1:]
    )
    return (
        translation_table
        if all(
            pre_tokenize(word) == [word.translate(translation_table)] for word in words
        )
        else None
    )


def _piece_encoder(
    tokenizer: Tokenizer, translation_table: dict[int, str] | None
) -> PieceEncoder:
    # Treat special tokens in the input as plain text to prevent control token injection.
    tokenizer.encode_special_tokens = True
    tokenize = tokenizer.model.tokenize

    def encode(piece: str) -> list[int]:
        if translation_table and _PLAIN_WORD.fullmatch(piece):
            return [token.id for token in tokenize(piece.translate(translation_table))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return encode


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    piecewise_ids, _ = encode_texts(
        pa.array([_PROBE]), PieceCache(_piece_encoder(tokenizer, None), np.int32)
    )
    ids_match = (
        piecewise_ids.tolist() == tokenizer.encode(_PROBE, add_special_tokens=False).ids
    )
    return ids_match and not any(map(_SPANS_WORDS.search, tokenizer.get_vocab()))


class DocumentEncoder:
    """Encodes texts with a `tokenizers` file and appends `end_id` to each.

    The file is loaded on the driver and broadcast, so executors do not need a copy. If the tokenizer
    does not respect word boundaries, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int = END_ID):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self.by_words = _respects_word_boundaries(tokenizer)
        self.spelling = _infer_translation_table(tokenizer)
        # Workers reuse broadcast values across tasks, so a cache stored in this list is reused too.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts like `encode_texts`, appending the end id to each."""
        tokenizer, caches = self._shared.value
        if not caches:
            caches.append(
                PieceCache(_piece_encoder(tokenizer, self.spelling), self.id_type)
            )
        ids, offsets = encode_texts(texts, caches[0], self.by_words)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of ids, serialised as little-endian unsigned 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return F.arrow_udf(checksums, "bigint")(ids)
