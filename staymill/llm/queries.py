"""Queries that run each corpus operator on a data directory and return compact results to audit or compare.

The directory contains `documents` (doc_id, text, lang), `benchmark` (item_id, text), `labels` (doc_id, toxic)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymill.llm.contamination import find_contamination
from staymill.llm.fertility import FertilityMeter
from staymill.llm.frames import stored
from staymill.llm.language import identify_languages, train_language_model
from staymill.llm.license_rules import CORE_RULES, RULES
from staymill.llm.licenses import distinct_labels, scan_licenses
from staymill.llm.packing import pack_documents
from staymill.llm.quality import evaluate_quality
from staymill.llm.repeats import find_repeats
from staymill.llm.simhash import find_near_duplicates
from staymill.llm.token_store import read_token_store, write_token_store
from staymill.llm.tokens import ids_crc32, vocabulary_path
from staymill.llm.toxicity import score_toxicity, train_toxicity_model
from staymill.llm.warc_reader import describe_payloads, read_archives
from staymill.llm.warc_writer import write_archives
from staymill.sources.scratch import scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
STORE_VOCABULARY = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fertility_meter(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> FertilityMeter:
    return FertilityMeter(
        spark,
        *(vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES),
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, using CRC32 so other tools can reproduce it. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return the position of each packed piece, replacing its token ids with their checksum."""
    checksum = ids_crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, then read back and summarize each payload."""
    archive_dir = archive_dir or scratch_folder(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return describe_payloads(read_archives(spark, archive_dir))


def hilbert_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, grouped by similarity, and return one row per piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_checksums(
        pack_documents(docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    The `base` columns count and locate plain-name matches for the four most common licenses, even when a
    more specific rule suppresses them. `labels` is the union of their labels and the unsuppressed labels.
    """
    core_matches = F.filter(
        "matches",
        lambda match: match["rule"].isin([RULES.index(rule) for rule in CORE_RULES]),
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "core", core_matches
    )
    base_labels = distinct_labels(F.col("core"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("core").cast("bigint").alias("n_base"),
        F.array_min("core.start").alias("first_word"),
        F.array_max("core.start").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of at least 35 words, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    repeats = find_repeats(read_corpus_table(spark, data_dir, "documents"))
    return repeats.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for the 20% marked `held_out` are excluded from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("offending").cast("bigint").alias("n_offending"),
        F.get("offending.sentence", 0).alias("first_offending"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word counts, tokenizer fertility, and whether it passes the quality filter."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fertility_meter(spark, tokenizer_dir),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def parquet_tokens(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a Parquet token store, then read it back and summarize each document."""
    store_dir = store_dir or scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(docs, store_dir, vocabulary_path(STORE_VOCABULARY, tokenizer_dir))
    tokens_df = read_token_store(spark, store_dir)
    return stored(
        tokens_df.select(
            "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
        )
    )
