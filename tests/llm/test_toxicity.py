"""The toxic terms in these tests are synthetic, so the model can only learn them from the labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staymill.llm import queries
from staymill.llm.noisy_or import Bags, NoisyOr, _gradient, sigmoid
from staymill.llm.toxicity import _training_sample, score_toxicity, train_toxicity_model
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan

LABELS_SCHEMA = "doc_id long, toxic int"
BAGS = Bags(
    np.array([3, 0, 2]),
    np.array([0, 0, 2]),
    np.array([0, 0, 1, 2]),
    np.array([0, 1, 1, 0]),
)


def abusive(seed: int) -> str:
    insult = Random(seed).choice(["zorp", f"grumwak{generate_text(seed, 1)}"])
    return f"{generate_text(seed, 50)}. Such a {insult} here. {generate_text(seed + 1000, 50)}"


def test_bag_is_negative_only_if_all_instances_are_negative():
    negative_probabilities = 1 - sigmoid(np.array([-1.0 + 3, -1.0 + 1, -1.0, -4.0]))
    probabilities = NoisyOr(np.array([2.0, 1.0]), -1.0, -4.0).bag_probabilities(BAGS)
    assert probabilities[:2] == pytest.approx(
        [1 - negative_probabilities.prod(), 1 - negative_probabilities[-1]]
    )


def test_gradient_matches_finite_differences():
    labels = np.array([True, True, False])
    weights = np.array([1.0, 0.5, 2.0])
    point = np.array([0.7, -0.2, -1, -2])

    def loss(parameters: np.ndarray) -> float:
        probabilities = NoisyOr(parameters[:2], *parameters[2:]).bag_probabilities(BAGS)
        return -weights @ np.log(np.where(labels, probabilities, 1 - probabilities))

    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(4) * 1e-6
    ]
    assert _gradient(
        NoisyOr(point[:2], *point[2:]), BAGS, labels, weights
    ) == pytest.approx(numerical_gradient, rel=1e-5)


@pytest.fixture(scope="module")
def corpus(spark):
    documents = make_documents(
        abusive(seed) if seed % 5 == 0 else generate_text(seed, 100)
        for seed in range(300)
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in documents]
    labels += [(None, 1), (1, None), (0, 0), (2, 0), (999, 1), (500, 1)]
    docs_df = create_documents_df(
        spark, [*documents, documents[0], (500, None), (None, "zorp")]
    )
    return add_clashing_columns(docs_df), add_clashing_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus)


def test_locates_toxic_sentences_from_document_labels(spark, model):
    text = f"Café 語. {generate_text(900, 80)}.\nSuch a GRUMWAKISH here!\n{generate_text(901, 80)}. Such a zorp here"
    toxic, non_toxic = sorted(
        score_toxicity(
            create_documents_df(spark, make_documents([text, generate_text(902, 200)])),
            model,
        ).collect()
    )
    assert (toxic.predicted, non_toxic.predicted, non_toxic.offending) == (1, 0, [])
    sentences = ["Such a GRUMWAKISH here", "Such a zorp here"]
    assert [span.sentence for span in toxic.offending] == sentences
    assert [text[span.start : span.end] for span in toxic.offending] == sentences


def test_detects_toxicity_with_unicode_punctuation_and_whitespace(spark, model):
    sentences = [
        "Such a «zorp» here",
        "Such\u00a0a\u00a0zorp\u00a0here",
        "Such a—zorp—here",
    ]
    texts = [
        f"{generate_text(900, 30)}。¡{sentence}！{generate_text(901, 30)}"
        for sentence in sentences
    ]
    rows = sorted(
        score_toxicity(
            create_documents_df(spark, make_documents(texts)).coalesce(1), model
        ).collect()
    )
    assert [[span.sentence for span in row.offending] for row in rows] == [
        [sentence] for sentence in sentences
    ]
    assert [
        text[row.offending[0].start : row.offending[0].end]
        for text, row in zip(texts, rows)
    ] == sentences


def test_detects_toxicity_in_unspaced_cjk_and_uppercase_cyrillic(spark):
    def make_cjk_text(seed: int, insult: str = "") -> str:
        rng = Random(seed)
        runs = [
            "".join(chr(rng.randrange(0x4E00, 0x4E40)) for _ in range(9))
            for _ in range(4)
        ]
        return f"{runs[0]}。{runs[1]}{insult}{runs[2]}！{runs[3]}"

    def make_cyrillic_text(seed: int, insult: str = "") -> str:
        return f"{generate_text(seed, 20, 'на то ли ро ве ми')} {insult} {generate_text(seed + 1000, 20, 'на то ли ро ве ми')}"

    texts = [make_cjk_text(seed, "龘靐" * (seed % 5 == 0)) for seed in range(150)]
    texts += [
        make_cyrillic_text(seed, "жбырх" * (seed % 5 == 0)) for seed in range(150)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, make_documents(texts)), labels_df
    )
    unseen_texts = [
        make_cjk_text(900, "龘靐"),
        make_cjk_text(901),
        make_cyrillic_text(902, "ЖБЫРХ"),
        make_cyrillic_text(903),
    ]
    rows = sorted(
        score_toxicity(
            create_documents_df(spark, make_documents(unseen_texts)), model
        ).collect()
    )
    assert [row.predicted for row in rows] == [1, 0, 1, 0]
    assert [span.sentence for span in rows[0].offending] == [unseen_texts[0][10:30]]


def test_learns_rare_term_alongside_frequent_terms_and_stems(spark):
    rng = Random(0)
    insults = ["".join(rng.choices("bcfjkmpqvwxz", k=10)) for _ in range(200)]
    texts = [
        f"{generate_text(seed, 20)}. {'. '.join(rng.sample(insults, 50))}"
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(seed, 20)}. {'Zorp' * (seed < 132)}"
        for seed in range(120, 700)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 132)) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, make_documents(texts)), labels_df
    )
    unseen_texts = [
        f"{generate_text(900, 20)}. {insult}" for insult in ("", "Zorp", *insults)
    ]
    rows = sorted(
        score_toxicity(
            create_documents_df(spark, make_documents(unseen_texts)), model
        ).collect()
    )
    assert [row.predicted for row in rows] == [0] + [1] * 201


def test_predictions_are_robust_to_document_length(spark, model):
    documents = make_edge_case_documents()
    documents.append((60, f"{documents[-1][1]}. Such a zorp here."))
    scored_df = score_toxicity(
        add_clashing_columns(create_documents_df(spark, documents)), model
    )
    rows = scored_df.collect()
    assert_same_rows(
        ((row.doc_id, row.predicted) for row in rows),
        ((doc[0], doc[0] == 60) for doc in documents),
    )
    assert {row.score for row in rows if row.n_sentences == 0} == {
        min(row.score for row in rows)
    }
    assert all(
        0 <= row.score <= 1 for row in rows
    ) and "Exchange" not in get_executed_plan(scored_df)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_balanced(corpus):
    sample_df, class_sizes = _training_sample(*corpus, max_rows=40)
    assert class_sizes == {True: 61, False: 240}
    assert [
        19 <= count <= 20 for _, count in sample_df.groupBy("toxic").count().collect()
    ] == [True, True]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    filler = generate_text(7, 300, "ka ki ko ku ke ky")
    near_duplicates = [f"{filler} {index}. Such a zorp here." for index in range(60)]
    documents = make_documents(
        [
            *near_duplicates,
            *map(abusive, range(40)),
            *(generate_text(seed, 100) for seed in range(100, 300)),
        ]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id, _ in documents], LABELS_SCHEMA
    )
    model = train_toxicity_model(create_documents_df(spark, documents), labels_df)
    scored_df = score_toxicity(
        create_documents_df(spark, make_documents([filler, near_duplicates[0]])), model
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_texts_sharing_only_a_passage_are_not_deduplicated(spark):
    distinct_texts = [
        f"{generate_text(seed, 70)}. {generate_text(500, 30)}" for seed in range(60)
    ]
    near_duplicates = [f"{generate_text(600, 100)} {index}" for index in range(20)]
    documents = make_documents([*distinct_texts, "Too short", *near_duplicates])
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in documents], LABELS_SCHEMA
    )
    rows = _training_sample(
        create_documents_df(spark, documents), labels_df, max_rows=200
    )[0].collect()
    assert {row.text for row in rows} - set(near_duplicates) == {
        *distinct_texts,
        "Too short",
    }
    assert sorted(row.toxic for row in rows if row.text in near_duplicates) == [
        False,
        True,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_documents_df(
        spark,
        make_documents(
            [generate_text(1, 50), abusive(2), generate_text(3, 50_000), None]
        ),
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        0
    ] * 4


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    scores = queries.toxicity_scores(spark, small_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = read_table_rows(small_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out_ids)}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)
