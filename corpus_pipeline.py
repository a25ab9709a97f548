"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including extra columns of any name. Every stage processes texts of any length without
truncation, accepts nulls in any column, and returns empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.llm.contamination import drop_contaminated
from staymill.llm.packing import pack_documents
from staymill.llm.quality import drop_low_quality
from staymill.llm.queries import PACKING_VOCABULARY, fertility_meter, read_corpus_table
from staymill.llm.repeats import remove_repeats
from staymill.llm.resuming import load_or_compute, fingerprint_input_files
from staymill.llm.simhash import drop_near_duplicates
from staymill.llm.tokens import ids_crc32, vocabulary_path
from staymill.sources.scratch import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's token fertility range.

    Null and empty texts count as too short. A null language has its own range. Duplicate rows are kept
    or dropped together.
    """
    return drop_low_quality(docs, fertility_meter(spark))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest id in each group of near duplicates.

    Null and empty texts form one group. Null ids sort last, and only one of any tied or duplicate rows is kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, drop documents left empty, and update `n_chars`.

    Null and empty texts pass through unchanged. Duplicate rows match each other, so their passages are
    removed from every copy.
    """
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    The whole document is dropped because its remaining text may leak the answer. Null and empty texts
    are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids and their checksum.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed, and ties are
    broken by `doc_id`.
    """
    return pack_documents(docs, vocabulary_path(PACKING_VOCABULARY)).withColumn(
        "ids_crc32", ids_crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written under `run_dir`, or by default to a new subdirectory of the checkpoint directory.
    Rerunning with the same `run_dir` skips completed stages unless a `documents` or `benchmark` file
    has changed. Use a new directory after changing a stage or a vocabulary.
    """
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    output_dir = (
        f"{run_dir}/input-{fingerprint_input_files(docs, benchmark)}"
        if run_dir
        else scratch_folder(spark)
    )
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        docs = load_or_compute(
            spark,
            f"{output_dir}/{stage_no}-{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs
