"""Two-stage language identification: predict the family, then the language within it.

Families differ enough for a one-vs-rest linear support vector machine (SVM) to separate them. Related
languages share most character n-grams, so a single model of all languages misses their differences.
Each family therefore uses one-vs-one SVMs with voting. See Goutte, Léger
and Carpuat, "The NRC system for discriminating similar languages" (2014).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import chunks, records, chunked_text_udf, sanitise_text
from staymill.llm.characters import code_points
from staymill.llm.frames import deterministic_random, stored
from staymill.llm.svm import fit_svm
from staymill.llm.vectors import SparseRows, unit_vectors
from staymill.operators.skew import lookup_join

UNDETERMINED = "und"
TRAINING_ROWS = 2_000
TRAINING_BYTES = 16 << 20
FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3

# ISO 639-1 codes of languages that are easily mistaken for each other. Any other label is its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca co es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "iranian": "fa ku ps tg",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "austronesian": "id jv mg ms su tl",
    "bantu": "ny rw sn st sw xh zu",
}

# The SVMs are trained with a target margin of 1; this slope maps that margin to 98% confidence.
_MARGIN_SLOPE = 4.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"


def _char_ngram_vectors(texts: pa.Array) -> SparseRows:
    """Vectorise lower-cased, space-padded texts as hashed n-grams of up to `MAX_NGRAM_LENGTH` characters."""
    chars, text_indices = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    rows = []
    features = []
    hashes = np.ones(len(chars), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = hashes[: len(chars) - offset]
        hashes = ((hashes ^ hashes >> 15) + chars[offset:]) * _HASH_MULTIPLIER
        in_same_text = text_indices[offset:] == text_indices[: len(hashes)]
        rows.append(text_indices[offset:][in_same_text])
        features.append(hashes[in_same_text] >> (32 - FEATURE_BITS))
    return unit_vectors(
        np.concatenate(rows), np.concatenate(features), len(texts), FEATURE_BITS
    )


def _confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_MARGIN_SLOPE * margins / 2)


def _one_vs_one_vote(
    margins: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted language index and its smallest margin. Summed margins break ties."""
    pair_margins = np.zeros((len(margins), n_languages, n_languages))
    pair_margins[:, *np.triu_indices(n_languages, 1)] = margins
    pair_margins = pair_margins - pair_margins.transpose(0, 2, 1)
    winners = (
        (pair_margins > 0).sum(axis=2) + np.arctan(pair_margins.sum(axis=2)) / np.pi
    ).argmax(axis=1)
    pair_margins[:, *np.diag_indices(n_languages)] = np.inf
    return winners, pair_margins[np.arange(len(winners)), winners].min(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage classifier holding each family's languages, one-vs-rest weights and one-vs-one weights."""

    languages: list[list[str]]
    family_weights: list[np.ndarray]
    pair_weights: list[list[np.ndarray]]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = _char_ngram_vectors(texts)
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            margins = np.pad(
                vectors.dot(self.family_weights),
                [(0, 0), (0, 1)],
                constant_values=-np.inf,
            )
            second_best, best = np.sort(margins, axis=1)[:, -2:].T
            for family, (languages, weights) in enumerate(
                zip(self.languages, self.pair_weights)
            ):
                in_family = has_letter & (margins.argmax(axis=1) == family)
                winners, min_margins = _one_vs_one_vote(
                    vectors.only(in_family).dot(weights), len(languages)
                )
                labels[in_family] = np.array(languages, object)[winners]
                scores[in_family] = _confidence(
                    (best - second_best)[in_family] / 2
                ) * _confidence(min_margins)
        return records({"lang_pred": pa.array(labels, pa.string()), "score": scores})


def _training_sample(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    rand = deterministic_random("text")
    lang_stats = docs.groupBy("lang").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.octet_length("text")).alias("n_bytes"),
        F.min(rand).alias("least"),
    )
    lang_stats = stored(lang_stats)
    sample_fraction = F.least(
        max_rows / F.col("n_rows"), max_bytes / F.col("n_bytes")
    ) / max(lang_stats.count(), 1)
    # Subtract the per-language minimum so that even the rarest language has a sampled text that sorts first.
    sort_key = ((rand - F.col("least")) / sample_fraction).alias("place")
    sampled = (
        lookup_join(docs, lang_stats, "lang", "inner")
        .select(sort_key, "lang", "text")
        .filter("place < 1")
        .distinct()
    )
    return stored(sampled).orderBy("place", "lang", "text").limit(max_rows).toArrow()


def train_language_model(
    labelled_docs: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a bounded, deterministic sample of `labelled_docs`.

    The sample is capped at `max_rows` distinct, untruncated texts and roughly `max_bytes`, split equally
    across languages; allow a few hundred rows per language. Rows with a null language or no letters
    are dropped. Region subtags, as in `pt-BR`, are ignored when looking up the family.
    """
    sample = _training_sample(labelled_docs, max_rows, max_bytes)
    if not len(sample):
        return LanguageModel([], [], [])
    texts = sample["text"].combine_chunks()
    labels = np.array(sample["lang"].to_pylist(), object)
    vectors = SparseRows.stack(
        [_char_ngram_vectors(texts[chunk]) for chunk in chunks(texts)]
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    labels_by_family: dict[str, list[str]] = {}
    for label in sorted(set(labels)):
        code = label.lower().replace("_", "-").partition("-")[0]
        labels_by_family.setdefault(family_by_code.get(code, code), []).append(label)

    def fit_binary_svm(positive_labels: list[str], row_mask: np.ndarray) -> np.ndarray:
        return fit_svm(
            vectors.only(row_mask),
            np.isin(labels[row_mask], positive_labels),
            1 << FEATURE_BITS,
        )

    groups = list(labels_by_family.values())
    all_rows = np.ones(len(labels), bool)
    return LanguageModel(
        groups,
        [fit_binary_svm(group, all_rows) for group in groups],
        [
            [
                fit_binary_svm([pair[0]], np.isin(labels, pair))
                for pair in combinations(group, 2)
            ]
            for group in groups
        ],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full `text` alone, without a shuffle.

    Returns one row per input row: `doc_id`, `lang_pred`, and a `score` from 0 to 1 that increases with the
    margins of both stages. The model is broadcast; it takes 256 kB per family and per pair of related languages.

    Texts that are null, empty or contain no letters get `und` with score 0, as do all texts if the model
    had no training data. Exact ties go to the first label in alphabetical order. Duplicate rows are
    preserved, and empty input produces empty output. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    result_schema = "lang_pred string, score double"
    predict_udf = chunked_text_udf(
        lambda texts: LanguageModel(**broadcast_model.value).predict(texts),
        result_schema,
    )
    return docs.select("doc_id", predict_udf("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )
