from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from staymill.llm.frames import stored
from staymill.llm.queries import PACKING_VOCABULARY
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows

QUESTION = generate_text(500, 30)


def create_pipeline_input(spark, documents):
    columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return create_documents_df(spark, documents).withColumns(columns)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_documents_df(spark, [(1, QUESTION)], ("item_id", "text")).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_removes_low_quality_duplicate_and_contaminated_text(spark, folder):
    footer = generate_text(501, 60)
    clean_docs = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)} | {
        20: generate_text(20, 3000)
    }
    dirty_docs = {
        30: None,
        31: "Too short.",
        32: generate_text(32, 150).upper().replace(" ", "!! "),
        33: clean_docs[0],
        34: f"{clean_docs[20]} postscript",
        35: f"{generate_text(35, 150)}\n{footer}",
        36: f"{footer}\n{generate_text(36, 150)}",
        37: f"{generate_text(37, 150)} {QUESTION}",
    }
    create_pipeline_input(spark, (clean_docs | dirty_docs).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    token_ids_by_doc = {}
    for piece in run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    expected = clean_docs | {35: generate_text(35, 150), 36: generate_text(36, 150)}
    assert token_ids_by_doc == dict(
        zip(expected, reference_token_ids(PACKING_VOCABULARY, expected.values()))
    )


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 7),
        ("simhash_dedup", 10),
        ("substring_dedup", 12),
        ("decontamination", 14),
    ],
)
def test_filter_stage_handles_edge_case_documents_and_preserves_schema(
    spark, folder, name, n_rows
):
    docs_df = add_clashing_columns(
        create_pipeline_input(spark, make_edge_case_documents()[:-1])
    )
    result_df = dict(STAGES)[name](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.selectExpr("n_chars <=> length(text)"), [(True,)] * n_rows
    )


def test_packing_stage_handles_edge_case_documents(spark, folder):
    documents = make_edge_case_documents()[:-1]
    pieces_df = dict(STAGES)["packing"](
        spark, add_clashing_columns(create_pipeline_input(spark, documents)), folder
    )
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), (doc[:1] for doc in documents)
    )


def test_all_stages_handle_empty_corpus(spark, folder):
    create_pipeline_input(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, folder, monkeypatch
):
    calls, intermediate_files = [], []

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        intermediate_df = stored(docs_df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    def fail_once_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.filter(
            F.assert_true(
                F.isnull("doc_id") | F.lit(len(calls) > 2), "broke off"
            ).isNull()
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("first", first_stage), ("second", fail_once_stage)]
    )
    documents_path = f"{folder}/documents.parquet"
    run_dir = f"{folder}/run [1]"
    create_documents_df(spark, [(1, "one")]).write.parquet(documents_path)
    with pytest.raises(PySparkException, match="broke off"):
        run(spark, folder, run_dir)
    for _ in range(2):
        assert_same_rows(run(spark, folder, run_dir), [(1, "one")])
    assert calls == ["first", "second", "second"]
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )

    create_documents_df(spark, [(2, "two")]).write.parquet(
        documents_path, mode="append"
    )
    assert_same_rows(run(spark, folder, run_dir), [(1, "one"), (2, "two")])
