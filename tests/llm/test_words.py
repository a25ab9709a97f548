from itertools import batched

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymill.llm.batches import chunks, chunked_text_udf, rebatch_by_key
from staymill.llm.words import WHITESPACE_TO_SPACE, LOWER_ALPHANUMERIC, HashIndex, Words
from tests.llm.support import plain_words, spaced_words

TEXTS = st.lists(
    st.text("aAz0_-. \t\n\x00\x1cé\u00a0語", max_size=60) | st.text("ab", min_size=28),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    for translation_table, tokenize in (
        (WHITESPACE_TO_SPACE, spaced_words),
        (LOWER_ALPHANUMERIC, plain_words),
    ):
        words = Words(pa.array(["before the slice", *texts])[1:], translation_table)
        tokens = words.strings(np.arange(len(words))).cast(pa.string()).to_pylist()
        assert tokens == [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45 - prefix_len)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_hash_index_finds_exactly_its_members():
    members = np.array([7, 2**63, 5], np.uint64)
    query_indices, member_indices = HashIndex(members).find(
        np.array([5, 6, 2**63, 2**63 + 1, 5], np.uint64)
    )
    assert (query_indices.tolist(), member_indices.tolist()) == ([0, 2, 4], [2, 1, 2])
    assert not len(HashIndex(members[:0]).find(members)[0])


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 100, "", "d"])
    assert [texts[rows].to_pylist() for rows in chunks(texts, 10)] == [
        ["aaaa", "bbbb"],
        ["c" * 100],
        ["", "d"],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 5))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    batches = (
        pa.record_batch({"key": batch_keys}) for batch_keys in batched(keys, batch_size)
    )
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_text_udf_sanitizes_nulls_and_invalid_utf8(spark):
    # The first value is intentionally invalid UTF-8.
    docs_df = spark.createDataFrame([(b"a\xffb",), (None,)], "text binary").select(
        F.col("text").cast("string")
    )
    sanitized_df = docs_df.select(
        chunked_text_udf(lambda texts: texts, "string")("text")
    )
    assert [text for (text,) in sanitized_df.collect()] == ["a\ufffdb", ""]
