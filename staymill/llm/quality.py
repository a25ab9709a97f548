"""Quality filtering with tokenizer fertility thresholds per language and script.

Typical fertility depends on how well the vocabularies cover a language: English averages one token per
four characters, Bengali more than one per character. Each script therefore has fixed outer limits. Within
them, each language gets an acceptance band from the medians and quartiles of its distinct texts in the corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import records, chunked_text_udf
from staymill.llm.characters import NO_SCRIPT, dominant_scripts
from staymill.llm.fertility import MEASURES, FertilityMeter
from staymill.llm.frames import document_key, stored
from staymill.llm.text_counts import count_texts
from staymill.operators.skew import lookup_join

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityThresholds(NamedTuple):
    least_chars_per_token: float = 0.3
    most_chars_per_token: float = 8.0
    most_byte_fallback_share: float = 1.0
    least_token_entropy: float = 1.5


# Set well outside the range of ordinary prose. Unlisted scripts may have no vocabulary coverage at all.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.5, 8.0, 0.3, 3.0),
    NO_SCRIPT: QualityThresholds(1.5, 8.0, 0.3, 3.0),
    "Cyrillic": QualityThresholds(1.2, 6.0, 0.3, 3.0),
    **dict.fromkeys(
        ["Greek", "Arabic", "Hebrew"], QualityThresholds(0.8, 4.0, 0.4, 2.5)
    ),
    **dict.fromkeys(
        ["Devanagari", "Bengali", "Tamil", "Thai"],
        QualityThresholds(0.4, 3.0, 0.7, 2.0),
    ),
    **dict.fromkeys(
        ["Han", "Hiragana", "Katakana", "Hangul"], QualityThresholds(0.5, 3.0, 0.6, 2.5)
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    A language's band extends from its median by `quartile_steps` times the median-to-quartile distance,
    or by the tolerance if that is larger. It uses the quartile on the high-quality side, so low-quality
    text cannot widen the band. Tolerances are fractions of the median, except for byte fallback, where
    the tolerance is absolute because the median is often 0.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    quartile_steps: float = 6.0
    fertility_tolerance: float = 0.18
    entropy_tolerance: float = 0.16
    byte_fallback_tolerance: float = 0.1
    script_limits: Mapping[str, QualityThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )


def _language(docs: DataFrame) -> Column:
    return (docs["lang"] if "lang" in docs.columns else F.lit(None)).cast("string")


def _compute_metrics(docs: DataFrame, meter: FertilityMeter) -> DataFrame:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return records(
            {
                **count_texts(texts),
                "script": dominant_scripts(texts),
                **meter.measure(texts),
            }
        )

    fields = [
        *(f"{name} bigint" for name in COUNTS),
        "script string",
        *(f"{name} double" for name in MEASURES),
    ]
    metrics = chunked_text_udf(compute_batch_metrics, ", ".join(fields))("text")
    metrics_df = docs.select(
        document_key(docs).alias("key"),
        _language(docs).alias("lang"),
        metrics.alias("measures"),
    )
    return stored(
        metrics_df.select(
            "key",
            "lang",
            F.xxhash64("measures.script", "lang").alias("band"),
            "measures.*",
        )
    )


def _compute_band_thresholds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_threshold(
        metric: str, reference_quartile: float, min_distance
    ) -> Column:
        # Rounding bounds the number of distinct values that the exact percentile has to count.
        quantiles = F.percentile(F.round(metric, 3), [0.5, reference_quartile])
        median = quantiles[0]
        distance = F.greatest(
            rules.quartile_steps * F.abs(quantiles[1] - median), min_distance(median)
        )
        return (
            median - distance if reference_quartile > 0.5 else median + distance
        ).alias(f"{metric}_limit")

    distinct_texts = metrics_df.select("band", "key.text_hash", *MEASURES).distinct()
    return distinct_texts.groupBy("band").agg(
        compute_threshold(
            "chars_per_token", 0.75, lambda median: median * rules.fertility_tolerance
        ),
        compute_threshold(
            "byte_fallback_share",
            0.25,
            lambda median: F.lit(rules.byte_fallback_tolerance),
        ),
        compute_threshold(
            "token_entropy", 0.75, lambda median: median * rules.entropy_tolerance
        ),
    )


def _apply_quality_rules(
    docs: DataFrame, meter: FertilityMeter, rules: QualityRules
) -> DataFrame:
    too_short = F.col("n_words") < rules.least_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = _compute_metrics(docs, meter).withColumn(
        "base_failed", too_short | too_repetitive
    )
    bands = stored(
        _compute_band_thresholds(metrics_df.filter("not base_failed"), rules)
    )

    limits_map = F.create_map(
        *(
            F.lit(x)
            for name, row in rules.script_limits.items()
            for x in (name, list(row))
        )
    )
    limits_array = F.coalesce(
        F.try_element_at(limits_map, "script"), F.lit(list(QualityThresholds()))
    )
    script_limits = QualityThresholds(
        *(limits_array[i] for i in range(len(QualityThresholds._fields)))
    )
    fertility, fallback, entropy = map(F.col, MEASURES)
    reason = (
        F.when(too_short, "too short")
        .when(too_repetitive, "repeated words")
        .when(
            fallback
            > F.least(
                "byte_fallback_share_limit", script_limits.most_byte_fallback_share
            ),
            "byte fallback",
        )
        .when(
            fertility
            < F.greatest("chars_per_token_limit", script_limits.least_chars_per_token),
            "short tokens",
        )
        .when(fertility > script_limits.most_chars_per_token, "long tokens")
        .when(
            entropy
            < F.greatest("token_entropy_limit", script_limits.least_token_entropy),
            "low entropy",
        )
    )
    return lookup_join(metrics_df, bands, "band").withColumns(
        {"reason": reason, "kept": F.isnull(reason)}
    )


def evaluate_quality(
    docs: DataFrame, meter: FertilityMeter, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics over each document's full `text` and flag whether to keep it.

    Returns one row per input row: `doc_id`, the `COUNTS`, `base_failed` (too short or too repetitive),
    `kept`, `reason` (the first failed rule), `script` and the `MEASURES`. Texts are deduplicated when
    computing band thresholds. Rows with a null or missing `lang` share one band per script.

    A null or empty text has all-zero metrics and is rejected as too short. Values equal to a threshold
    pass, and a language with a single text is subject only to its script's limits. Duplicate rows are
    preserved, and empty input yields empty output. Other columns are ignored.
    """
    evaluated = _apply_quality_rules(docs, meter, rules)
    return evaluated.select(
        "key.doc_id", *COUNTS, "base_failed", "kept", "reason", "script", *MEASURES
    )


def drop_low_quality(
    docs: DataFrame, meter: FertilityMeter, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    rejected = stored(
        _apply_quality_rules(docs, meter, rules)
        .filter("not kept")
        .select("key", "lang")
    )
    join_condition = (document_key(docs) == rejected["key"]) & _language(
        docs
    ).eqNullSafe(rejected["lang"])
    return docs.join(rejected, join_condition, "left_anti")
