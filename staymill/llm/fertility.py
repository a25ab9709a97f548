"""Tokenizer fertility metrics: how efficiently public vocabularies encode a text.

A vocabulary is a cheap model of ordinary text. Prose needs few tokens per character, whereas markup,
all-caps text, encoded data and mojibake split into many tokens or trigger byte fallback.
Repetitive text has low token entropy.
"""

from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from staymill.llm.piece_cache import PieceCache, PieceEncoder
from staymill.llm.tokens import encode_texts

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy")
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Rényi entropy of this order is sensitive to a few dominant tokens but barely affected by text length.
# See Zouhar et al., "Tokenization and the noiseless channel" (2023).
ENTROPY_ORDER = 2.5

# BPE merging is superlinear in the length of a run without spaces, so longer runs are encoded in chunks.
_MAX_RUN_LENGTH = 4096


def _joint_encoder(
    sp_model: SentencePieceProcessor, bpe_encoding: tiktoken.Encoding
) -> PieceEncoder:
    """Build an encoder that maps a word to its SentencePiece ids followed by its negated BPE token count."""
    # SentencePiece prepends a space to its input. A leading newline absorbs it without merging into the word.
    n_prefix_tokens = len(sp_model.encode("\n"))

    def count_bpe_tokens(word: str) -> int:
        if len(word) <= _MAX_RUN_LENGTH:
            return len(bpe_encoding.encode_ordinary(word))
        return sum(
            count_bpe_tokens(word[start : start + _MAX_RUN_LENGTH])
            for start in range(0, len(word), _MAX_RUN_LENGTH)
        )

    def encode(word: str) -> list[int]:
        return [
            *sp_model.encode(f"\n{word}")[n_prefix_tokens:],
            -count_bpe_tokens(word),
        ]

    return encode


class FertilityMeter:
    """Measures texts with a SentencePiece model that has byte fallback, and a byte-level BPE rank file.

    Both files are read where the job is submitted and broadcast.
    """

    def __init__(self, spark: SparkSession, sp_model_path: str, rank_file_path: str):
        entries = map(bytes.split, Path(rank_file_path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        bpe_encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        sp_model = SentencePieceProcessor(model_file=sp_model_path)
        self._is_byte = np.array(sp_model.is_byte(list(range(len(sp_model)))))
        self._vocabularies = spark.sparkContext.broadcast((sp_model, bpe_encoding, []))

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the metrics for each text. All metrics are 0 for an empty text.

        `chars_per_token` is averaged over both vocabularies to reduce the effect of coverage gaps in either.
        `byte_fallback_share` and `token_entropy` (in bits) use only the SentencePiece tokens.
        """
        sp_model, bpe_encoding, caches = self._vocabularies.value
        if not caches:
            caches.append(
                PieceCache(
                    _joint_encoder(sp_model, bpe_encoding),
                    np.min_scalar_type(-len(sp_model)),
                )
            )
        encoded, offsets = encode_texts(texts, caches[0])
        metrics = np.zeros((len(MEASURES), len(texts)))
        for row, n_chars in enumerate(pc.utf8_length(texts).to_numpy()):
            values = encoded[offsets[row] : offsets[row + 1]]
            ids, counts = np.unique(values[values >= 0], return_counts=True)
            if n_tokens := counts.sum():
                probs = counts / n_tokens
                n_bpe_tokens = -values[values < 0].sum()
                entropy = abs(np.log2(np.sum(probs**ENTROPY_ORDER))) / (
                    ENTROPY_ORDER - 1
                )
                metrics[:, row] = (
                    (n_chars / n_tokens + n_chars / n_bpe_tokens) / 2,
                    probs @ self._is_byte[ids],
                    entropy,
                )
        return dict(zip(MEASURES, metrics))
