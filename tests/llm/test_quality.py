import base64
import math
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staymill.llm import queries
from staymill.llm.characters import dominant_scripts
from staymill.llm.fertility import SPLIT_PATTERN
from staymill.llm.quality import COUNTS, drop_low_quality, evaluate_quality
from staymill.llm.text_counts import count_texts
from staymill.llm.tokens import vocabulary_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    spaced_words,
    read_table_rows,
    sliding_windows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows

REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "é# ", "\n", "\r", "\x1c", "a\n"]), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def meter(spark):
    return queries.fertility_meter(spark)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_counts_agree_with_brute_force(texts):
    assert list(zip(*count_texts(pa.array(texts)).values())) == list(
        map(plain_counts, texts)
    )


def test_fertility_metrics_agree_with_full_text_tokenization(meter):
    sentencepiece_path, tiktoken_path = map(
        vocabulary_path, queries.FERTILITY_VOCABULARIES
    )
    sp_tokenizer = SentencePieceProcessor(model_file=sentencepiece_path)
    with open(tiktoken_path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    bpe_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    texts = [generate_text(1, 400), "Tabs\tand  gaps,\n\nሰላም 語 😀 and more ", "a"]
    *metrics, empty_text_metrics = zip(*meter.measure(pa.array([*texts, ""])).values())
    assert empty_text_metrics == (0, 0, 0)
    for text, actual in zip(texts, metrics):
        ids = sp_tokenizer.encode(f"\n{text}")[2:]
        chars_per_token = (
            len(text) / len(ids) + len(text) / len(bpe_tokenizer.encode_ordinary(text))
        ) / 2
        entropy = (
            math.log2(sum((count / len(ids)) ** 2.5 for count in Counter(ids).values()))
            / -1.5
        )
        assert actual == pytest.approx(
            (chars_per_token, sum(map(sp_tokenizer.is_byte, ids)) / len(ids), entropy)
        )


def test_dominant_script_is_chosen_by_letter_count():
    texts = ["abc где 12345678", "ab где", "語語a", "ሰላም", "1 + 2", ""]
    assert dominant_scripts(pa.array(texts)).to_pylist() == [
        "Latin",
        "Cyrillic",
        "Han",
        "Other",
        "None",
        "None",
    ]


def test_computes_thresholds_per_language(spark, meter):
    finnish_syllables = "kä ök yy hj tt uu ssä lle ko vi"
    baseline_docs = [("en", generate_text(seed, 200), None) for seed in range(40)]
    baseline_docs += [
        ("fi", generate_text(seed, 200, finnish_syllables), None) for seed in range(40)
    ]
    # All but the last two documents are deliberately low quality.
    edge_case_docs = [
        ("en", generate_text(50, 49), "too short"),
        ("en", generate_text(51, 30) * 4, "repeated words"),
        ("en", generate_text(52, 200).replace("on", "\ue000"), "byte fallback"),
        *[("en", generate_text(53, 200, finnish_syllables), "short tokens")] * 60,
        ("en", generate_text(54, 200).upper().replace(" ", "!! "), "low entropy"),
        (
            "en",
            " ".join(f"{word} the" for word in generate_text(55, 200).split()),
            "low entropy",
        ),
        ("en", generate_text(56, 50), None),
        (None, generate_text(57, 200, finnish_syllables), None),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(baseline_docs + edge_case_docs)]
    result_df = evaluate_quality(
        spark.createDataFrame(
            rows, "doc_id long, lang string, text string, reason string"
        ),
        meter,
    )
    assert_same_rows(
        result_df.select("doc_id", "reason", "kept"),
        ((row[0], row[3], not row[3]) for row in rows),
    )


def test_evaluates_and_filters_edge_case_documents(spark, meter):
    documents = make_edge_case_documents()
    docs_df = add_clashing_columns(create_documents_df(spark, documents))
    counts_per_doc = [plain_counts(text) for _, text in documents]
    expected = [
        (doc[0], *counts, counts[0] < 50, counts[0] >= 50)
        for doc, counts in zip(documents, counts_per_doc)
    ]
    assert_same_rows(
        evaluate_quality(docs_df, meter).select(
            "doc_id", *COUNTS, "base_failed", "kept"
        ),
        expected,
    )
    passing_rows = [
        (*doc, *CLASHING_COLUMNS) for doc, row in zip(documents, expected) if row[-1]
    ]
    assert_same_rows(drop_low_quality(docs_df, meter), passing_rows)


def test_applies_per_language_thresholds_to_otherwise_identical_rows(spark, meter):
    finnish_text = generate_text(50, 200, "kä ök yy hj tt uu ssä lle ko vi")
    passing_rows = [
        *((seed, "en", generate_text(seed, 200)) for seed in range(20)),
        (None, "fi", finnish_text),
        (None, None, finnish_text),
    ]
    docs_df = spark.createDataFrame(
        [*passing_rows, (None, "en", finnish_text)],
        "doc_id long, lang string, text string",
    )
    assert_same_rows(drop_low_quality(docs_df, meter), passing_rows)


def test_empty_input_returns_no_rows(spark, meter):
    assert evaluate_quality(create_documents_df(spark, []), meter).collect() == []


def test_thresholds_agree_with_unseen_quality_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_rules(spark, medium_dir).filter("not base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
