import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymill.llm.contamination import drop_contaminated, find_contamination
from staymill.llm.words import LOWER_ALPHANUMERIC, Words
from staymill.llm.wu_manber import PatternSet, WindowMatcher
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    plain_words,
    generate_text,
    sliding_windows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan

ITEM_COLUMNS = ("item_id", "text")
SHORT_TEXTS = st.lists(st.text("abB ,", max_size=40), max_size=5)


def brute_force_contamination(
    text, items, window=10
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the matched word positions and the IDs of the matching benchmark items."""
    item_ids_by_pattern = {}
    for item_id, item_text in items:
        words = plain_words(item_text)
        for pattern in sliding_windows(words, min(window, len(words))):
            item_ids_by_pattern.setdefault(pattern, set()).add(item_id)
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_pattern)):
        for start, candidate in enumerate(sliding_windows(words, size)):
            if candidate in item_ids_by_pattern:
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_pattern[candidate]
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def assert_matcher_is_exact(texts, items, window):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    results = WindowMatcher(item_ids, pa.array(items, pa.string()), window).match(
        pa.array(texts, pa.string())
    )
    for text, result in zip(texts, results.to_pylist(), strict=True):
        hit_positions = {
            position
            for span in result["spans"]
            for position in range(span["start"], span["end"])
        }
        assert (
            result["n_words"],
            hit_positions,
            sorted(result["item_ids"]),
        ) == brute_force_contamination(text, make_documents(items), window)


@settings(deadline=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 5))
def test_matcher_agrees_with_brute_force(texts, items, window):
    assert_matcher_is_exact(texts, items, window)


def test_finds_passage_at_every_offset_between_cursors():
    item = generate_text(0, 10)
    assert_matcher_is_exact(
        [f"{generate_text(size, size)} {item.upper()}" for size in range(1, 300)],
        [item],
        10,
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    original_hash_bytes = Words.hash_bytes
    monkeypatch.setattr(
        Words, "hash_bytes", lambda *args: original_hash_bytes(*args) % 2
    )
    assert_matcher_is_exact(
        [generate_text(1, 300), f"{generate_text(2, 50)} {generate_text(3, 12)}"],
        [generate_text(3, 40), generate_text(4, 40)],
        10,
    )


def test_shift_table_skips_most_words(monkeypatch):
    item_words, doc_words = (
        Words(pa.array([generate_text(seed, size)]), LOWER_ALPHANUMERIC)
        for seed, size in ((1, 60), (2, 9000))
    )
    patterns = PatternSet(item_words, item_words.window_starts(10), 10)
    hash_counts = []
    original_hashes = doc_words.hashes
    monkeypatch.setattr(
        doc_words,
        "hashes",
        lambda indices: hash_counts.append(len(indices)) or original_hashes(indices),
    )
    assert len(patterns.stops(doc_words)) < len(doc_words) / 100
    assert sum(hash_counts) < len(doc_words) / 3


@pytest.mark.parametrize("shard_bytes", [10**6, 250])
def test_handles_edge_case_documents_with_one_or_multiple_shards(spark, shard_bytes):
    documents = make_edge_case_documents()
    longest_doc_suffix = " ".join(plain_words(documents[-1][1])[-14:])
    items = [
        (9, generate_text(1, 30)),
        (10, generate_text(1, 14)),
        (10, generate_text(1, 14)),
        (3, "ONE!"),
        (4, longest_doc_suffix),
    ]
    items += [
        (5, None),
        (6, "..."),
        (None, generate_text(4, 10)),
        (7, f"{generate_text(2, 9)} different"),
    ]
    docs_df = add_clashing_columns(create_documents_df(spark, documents))
    benchmark_df = add_clashing_columns(create_documents_df(spark, items, ITEM_COLUMNS))
    expected = [brute_force_contamination(text, items) for _, text in documents]

    actual = find_contamination(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert_same_rows(
        (
            (row.doc_id, row.n_words, row.n_hit, row.contaminated, *row.item_ids)
            for row in actual
        ),
        (
            (doc[0], n_words, len(hits), bool(hits), *ids)
            for doc, (n_words, hits, ids) in zip(documents, expected)
        ),
    )
    clean_rows = [
        (*doc, *CLASHING_COLUMNS)
        for doc, (_, hits, _) in zip(documents, expected)
        if not hits
    ]
    assert len(clean_rows) == len(documents) - 5
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, shard_bytes=shard_bytes), clean_rows
    )


def test_handles_empty_inputs_and_does_not_shuffle(spark):
    rows = make_documents(["some words"])
    empty_rows = []
    assert (
        find_contamination(
            create_documents_df(spark, empty_rows),
            create_documents_df(spark, rows, ITEM_COLUMNS),
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, empty_rows, ITEM_COLUMNS),
    )
    assert result_df.collect() == [(0, 2, 0, [], [], False)]
    assert "Exchange" not in get_executed_plan(result_df)
