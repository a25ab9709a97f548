from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymill.llm import repeats
from staymill.llm.repeats import find_repeats, remove_repeats
from staymill.llm.suffix_trees import anchored_suffixes, repeats_in_subtrees
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    spaced_words,
    sliding_windows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows


def removed_by_brute_force(texts, window) -> list[set[int]]:
    ngrams_per_text = [sliding_windows(spaced_words(text), window) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_per_text
    ]


def assert_matches_brute_force(result_df, documents, window=35):
    expected = []
    for (doc_id, text), removed in zip(
        documents, removed_by_brute_force([doc[1] for doc in documents], window)
    ):
        kept_words = [
            word
            for position, word in enumerate(spaced_words(text))
            if position not in removed
        ]
        expected.append(
            (
                doc_id,
                len(kept_words) + len(removed),
                len(removed),
                frozenset(removed),
                " ".join(kept_words),
            )
        )
    actual = [
        (
            *row[:3],
            frozenset().union(*(range(*span) for span in row.removed)),
            " ".join(spaced_words(row.kept_text)),
        )
        for row in result_df.collect()
    ]
    assert_same_rows(actual, expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "a\0"]), max_size=40).map(" ".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_independent_subtrees_find_every_repeated_window(
    texts, anchor_words, extra_words
):
    window, subtrees = anchor_words + extra_words, {}
    for text_index, leaves in enumerate(
        anchored_suffixes(pa.array(texts), window, anchor_words).to_pylist()
    ):
        for leaf in leaves:
            span_words = spaced_words(texts[text_index])[leaf["start"] :][
                : leaf["length"]
            ]
            prefix = tuple(span_words[leaf["lead"] :][:anchor_words])
            subtrees.setdefault(prefix, []).append(
                (text_index, leaf["start"], leaf["lead"], " ".join(span_words))
            )

    removed = [set() for _ in texts]
    for leaves in subtrees.values():
        text_indices, offsets, anchor_offsets, span_texts = zip(*leaves)
        starts, ends = repeats_in_subtrees(
            pa.array(span_texts), np.array(anchor_offsets), window
        )
        for text_index, offset, start, end in zip(text_indices, offsets, starts, ends):
            removed[text_index].update(range(offset + start, offset + end))
    assert removed == removed_by_brute_force(texts, window)


def test_handles_edge_case_documents_and_passages_near_window_length(spark):
    documents = make_edge_case_documents()
    longest_doc_words = spaced_words(documents[-1][1])
    documents += [
        (size, " ".join(["x", *longest_doc_words[1000 * size :][:size], "y"]))
        for size in (34, 35, 36, 90)
    ]
    documents += [
        (20, "\t\n".join(longest_doc_words[-35:])),
        (21, f"{generate_text(8, 40)} twice {generate_text(8, 40)}"),
        (22, "la " * 36),
    ]
    assert_matches_brute_force(
        find_repeats(add_clashing_columns(create_documents_df(spark, documents))),
        documents,
    )


def test_splits_frequent_prefixes_until_subtrees_fit_size_limit(spark, monkeypatch):
    footer = generate_text(0, 45)
    texts = [
        f"{generate_text(seed, 20)} {footer} {generate_text(seed + 500, seed % 7)}"
        for seed in range(1, 60)
    ]
    texts += [
        f"{generate_text(seed, 25)} {generate_text(99, 25)} {generate_text(seed // 2 + 900, 15)}"
        for seed in range(100, 160)
    ]
    documents = make_documents([*texts, *[generate_text(77, 80)] * 30, "la " * 500])
    max_subtree_sizes = []
    original_search = repeats._search_subtrees

    def search_spy(leaves, window):
        max_subtree_sizes.append(
            leaves.groupBy("prefix").count().agg({"count": "max"}).first()[0]
        )
        return original_search(leaves, window)

    monkeypatch.setattr(repeats, "_search_subtrees", search_spy)
    assert_matches_brute_force(
        find_repeats(create_documents_df(spark, documents), subtree_leaves=8), documents
    )
    assert 2 <= max_subtree_sizes[0] <= 8


def test_prefix_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_hash = repeats.F.xxhash64

    def weak_hash(*columns):
        return (
            original_hash(*columns) % 2
            if str(columns[0]) == "stretch"
            else original_hash(*columns)
        )

    monkeypatch.setattr(repeats.F, "xxhash64", weak_hash)
    documents = make_documents(
        f"{generate_text(seed, 20)} {generate_text(0, 45)} {generate_text(seed + 500, 20)}"
        for seed in range(1, 30)
    )
    assert_matches_brute_force(
        find_repeats(create_documents_df(spark, documents), subtree_leaves=8), documents
    )


def test_remove_repeats_preserves_remaining_text(spark):
    cases = [
        ("  Keep\tthis.\none two three\nAnd  this. ", "  Keep\tthis.\nAnd  this. "),
        ("one  two\nthree é", "é"),
        ("Ends with\none two three \n", "Ends with"),
        ("One two three", "One two three"),
        (None, None),
        (" ", " "),
    ]
    documents = make_documents([*(before for before, _ in cases), " one two three "])
    deduplicated_df = remove_repeats(
        add_clashing_columns(create_documents_df(spark, documents)), window=3
    )
    assert_same_rows(
        deduplicated_df,
        ((doc_id, after, *CLASHING_COLUMNS) for doc_id, (_, after) in enumerate(cases)),
    )


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_input_with_no_complete_window(spark, texts):
    assert_matches_brute_force(
        find_repeats(create_documents_df(spark, make_documents(texts))),
        make_documents(texts),
    )
