import numpy as np
import pytest
from pyspark.sql import functions as F

from staymill.llm import queries
from staymill.llm.language import (
    _training_sample,
    _one_vs_one_vote,
    identify_languages,
    train_language_model,
)
from staymill.llm.svm import fit_svm
from staymill.llm.vectors import SparseRows
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan

# Synthetic languages with real language codes. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "en er og det af ske lig hed ej",
    "nb": "en er og det af ske lig hed øy",
    "sv": "en er og det af ske lig hed ck",
    "es": "la de que os ar mos ra do ñu",
    "pt-BR": "la de que os ar mos ra do ão",
    "xx": "ка ло ми ну ре ст жи цы",
}
LABELLED_SCHEMA = "lang string, text string"


def test_svm_minimises_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5)) / 2
    is_positive = features[:, 0] + rng.normal(size=80) / 4 > 0.3
    weights = fit_svm(
        SparseRows(80, *np.nonzero(features), features.ravel()), is_positive, 5
    )
    sample_weights = 0.5 / np.where(
        is_positive, is_positive.mean(), 1 - is_positive.mean()
    )

    def objective(candidate: np.ndarray) -> float:
        margins = np.where(is_positive, 1, -1) * (features @ candidate)
        return (
            candidate @ candidate / 2 + sample_weights @ np.maximum(1 - margins, 0) ** 2
        )

    assert all(
        objective(weights) < objective(weights + step)
        for step in np.vstack([np.eye(5), -np.eye(5)]) / 5
    )


def test_one_vs_one_counts_votes_and_breaks_ties_by_margin():
    # The columns are the decision values for class pairs (0, 1), (0, 2) and (1, 2).
    predictions, min_margins = _one_vs_one_vote(
        np.array([[0.1, 0.2, 9.0], [1.0, -3.0, 1.0], [0.0, 0.0, 0.0]]), 3
    )
    assert (predictions.tolist(), min_margins.tolist()) == ([0, 2, 0], [0.1, -1.0, 0.0])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (None, "no label"), ("fr", None), ("fr", "1 2 3")], LABELLED_SCHEMA
    )
    return train_language_model(add_clashing_columns(labelled_df))


def test_distinguishes_closely_related_languages(spark, model):
    assert model.languages == [["da", "nb", "sv"], ["es", "pt-BR"], ["xx"]]
    assert [len(pairs) for pairs in model.pair_weights] == [3, 1, 0]
    labels = list(SYLLABLES) * 30
    docs_df = create_documents_df(
        spark,
        make_documents(
            generate_text(1000 + seed, 40, SYLLABLES[lang])
            for seed, lang in enumerate(labels)
        ),
    )
    predictions_df = identify_languages(docs_df, model)
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions_df.collect()
    ) >= 0.98 * len(labels)
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_returns_prediction_for_every_edge_case_document(spark, model):
    mixed_language_text = f"{generate_text(1, 300, SYLLABLES['da'])} {generate_text(1, 50_000, SYLLABLES['xx'])}"
    documents = [
        *make_edge_case_documents(),
        (50, "12 345 !? 😀"),
        (51, mixed_language_text),
    ]
    rows = identify_languages(
        add_clashing_columns(create_documents_df(spark, documents)), model
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.lang_pred in SYLLABLES, 0 < row.score <= 1) for row in rows),
        (
            (doc_id, *[any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text in documents
        ),
    )
    assert {(50, "und"), (51, "xx")} <= {row[:2] for row in rows}
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], (0, "und", 0.0)), ([("en", "words")], (0, "en", 1.0))]
)
def test_supports_models_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert identify_languages(
        create_documents_df(spark, make_documents(["text"])), model
    ).collect() == [expected]


def test_training_sample_is_bounded_and_covers_every_language(spark):
    text_col = F.concat(F.lit("text "), F.greatest("id", F.lit(1000))).alias("text")
    labelled_df = spark.range(3000).select(
        F.when(F.col("id") < 2999, "en").otherwise("fo").alias("lang"), text_col
    )
    sample = _training_sample(labelled_df, 100, 10**6)
    assert 20 < len(sample) == len(sample["text"].unique()) <= 100
    assert set(sample["lang"].to_pylist()) == {"en", "fo"}


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, medium_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) >= 0.98
