"""Toxicity classification with multiple-instance learning: document labels train a sentence-level scorer.

A single abusive sentence makes a long document toxic, but averaging would dilute its signal. Sentences
are therefore scored independently and aggregated with noisy-OR. Training needs only document labels,
and the sentence scores locate the abusive content. There is no built-in word list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import (
    chunks,
    lists_by_row,
    records,
    chunked_text_udf,
    sanitise_text,
)
from staymill.llm.frames import stored
from staymill.llm.noisy_or import Bags, NoisyOr, fit_noisy_or, sigmoid
from staymill.llm.sentences import Sentences
from staymill.llm.words import (
    LOWER_ALPHANUMERIC,
    HashIndex,
    Words,
    mix64,
    window_hashes,
)

TRAINING_ROWS = 8_000
CANDIDATE_CUES = 1_000
THRESHOLD = 0.5
PENALTY = 0.1
# A trusted cue needs this toxic document fraction and more evidence than the best of a million cues gets by chance.
TRUSTED_SHARE = 0.9
TRUSTED_EVIDENCE = 14.0

_SKETCH_HASHES, _SHINGLE_WORDS = 128, 3
_SCREENING_CHUNK_BYTES = 4 << 20
_RESULT_TYPE = """
    score double, n_sentences bigint,
    offending array<struct<start: bigint, end: bigint, sentence: string, score: double>>
"""


class ToxicityModel(NamedTuple):
    """A fitted model: the selected feature hashes (`cues`), aligned with the weights of `scorer`."""

    cues: np.ndarray
    scorer: NoisyOr


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a MinHash sketch per text. The fraction of matching hashes estimates shingle Jaccard similarity."""
    words = Words(texts, LOWER_ALPHANUMERIC)
    starts = words.window_starts(_SHINGLE_WORDS)
    shingles = window_hashes(words.hashes(), _SHINGLE_WORDS)[starts]
    text_indices, offsets = np.unique(words.text_of[starts], return_index=True)
    odd_multipliers = mix64(np.arange(_SKETCH_HASHES, dtype=np.uint64)) | np.uint64(1)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, offsets)
        for multiplier in odd_multipliers
    ]
    hashes = pa.array(np.column_stack(min_hashes).ravel().view(np.int64))
    return lists_by_row(hashes, np.repeat(text_indices, _SKETCH_HASHES), len(texts))


def _near_duplicate_mask(sketches: np.ndarray) -> np.ndarray:
    """Flag sketches that match an earlier non-duplicate sketch in more than half of their positions."""
    _, inverse, hash_counts = np.unique(
        sketches, return_inverse=True, return_counts=True
    )
    is_candidate = (hash_counts[inverse] > 1).sum(axis=1) > _SKETCH_HASHES / 2
    is_duplicate = np.zeros(len(sketches), bool)
    retained_rows = []
    for row in np.flatnonzero(is_candidate):
        is_duplicate[row] = (
            (sketches[retained_rows] == sketches[row]).sum(axis=1) > _SKETCH_HASHES / 2
        ).any()
        if not is_duplicate[row]:
            retained_rows.append(row)
    return is_duplicate


def _drop_near_duplicate_samples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each class, so rare words in a repeated toxic text are not learned as toxic."""
    digest = F.sha1("text").alias("digest")
    sketched = sample.select(
        digest,
        "toxic",
        chunked_text_udf(_minhash_sketches, "array<bigint>")("text").alias("sketch"),
    )
    table = sketched.filter("size(sketch) > 0").toArrow().sort_by("digest")
    sketches = pc.list_flatten(table["sketch"]).to_numpy().reshape(-1, _SKETCH_HASHES)
    is_toxic = table["toxic"].to_numpy().astype(bool)
    is_duplicate = np.zeros(len(table), bool)
    for class_mask in (is_toxic, ~is_toxic):
        is_duplicate[class_mask] = _near_duplicate_mask(sketches[class_mask])
    digests = table["digest"].combine_chunks().filter(is_duplicate)
    duplicates = sample.sparkSession.createDataFrame(pa.table({"digest": digests}))
    return stored(
        sample.select("*", digest).join(F.broadcast(duplicates), "digest", "left_anti")
    )


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[bool, int]]:
    """Return a stratified sample with `text` and `toxic`, and the total labelled document count per class."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    doc_labels = stored(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    toxic, harmless = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows // 2)
        for label in (True, False)
    )
    labelled = docs.select("doc_id", sanitise_text("text").alias("text")).join(
        F.broadcast(toxic.union(harmless)), "doc_id"
    )
    sample = (
        labelled.filter("text <> ''").groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    return _drop_near_duplicate_samples(stored(sample)), dict(
        doc_labels.groupBy("toxic").count().collect()
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the toxic and non-toxic documents containing each cue."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunks(batch["text"], _SCREENING_CHUNK_BYTES)
    ):
        sentences = Sentences(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for kind, (hashes, sentence_indices) in enumerate(sentences.cues()):
            cues = pa.array(hashes.view(np.int64)).dictionary_encode()
            pairs = np.sort(
                sentences.text_of[sentence_indices] << 32 | cues.indices.to_numpy()
            )
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            counts = np.bincount(
                2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32],
                minlength=2 * len(cues.dictionary),
            )
            cue_columns = {
                "cue": cues.dictionary,
                "kind": np.full(len(cues.dictionary), kind, np.int8),
            }
            yield pa.record_batch(
                {**cue_columns, "toxic": counts[1::2], "harmless": counts[0::2]}
            )


def _candidate_cues(sample: DataFrame, max_untrusted: int) -> pa.Table:
    """Select all `trusted` cues, plus the `max_untrusted` others most strongly associated with toxicity.

    More specific cue kinds sort first. The `evidence` column holds the log-likelihood ratio.
    """
    n_rows, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
    base_rate = (n_toxic + 0.5) / (n_rows + 1)
    counts = sample.mapInArrow(
        _count_cues, "cue long, kind byte, toxic long, harmless long"
    ).groupBy("cue", "kind")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    evidence = sum(
        F.when(
            count > 0, count * F.log(count / ((toxic + harmless) * expected_rate))
        ).otherwise(0)
        for count, expected_rate in ((toxic, base_rate), (harmless, 1 - base_rate))
    )
    candidates = counts.filter(
        (toxic > 1) & (toxic > base_rate * (toxic + harmless))
    ).withColumn("evidence", evidence)
    is_trusted = (F.col("evidence") >= TRUSTED_EVIDENCE) & (
        toxic >= TRUSTED_SHARE * (toxic + harmless)
    )
    candidates = stored(
        candidates.select("cue", "kind", "evidence", is_trusted.alias("trusted"))
    )
    top_untrusted = (
        candidates.filter("not trusted")
        .orderBy(F.desc("evidence"), "kind", "cue")
        .limit(max_untrusted)
    )
    selected = candidates.filter("trusted").union(top_untrusted).toArrow()
    return selected.sort_by([("kind", "ascending"), ("cue", "ascending")])


def _training_bags(sample: DataFrame, cues: np.ndarray) -> tuple[Bags, np.ndarray]:
    """Convert the sample to bags and labels. The driver collects candidate cue positions, never the text."""
    index = HashIndex(cues)

    def extract_features(texts: pa.Array) -> pa.Array:
        bags, _ = Sentences(texts).bags(index)
        features = lists_by_row(
            pa.array(bags.features, pa.int32()),
            bags.instances,
            len(bags.bag_of_instance),
        )
        return records(
            {
                "size": bags.sizes,
                "instances": lists_by_row(features, bags.bag_of_instance, len(texts)),
            }
        )

    bag = chunked_text_udf(
        extract_features, "size bigint, instances array<array<int>>"
    )("text")
    bags_df = sample.select("digest", "toxic", bag.alias("bag"))
    table = bags_df.select("digest", "toxic", "bag.*").toArrow().sort_by("digest")
    instances = table["instances"].combine_chunks()
    features = instances.flatten()
    arrays = (
        table["size"],
        pc.list_parent_indices(instances),
        pc.list_parent_indices(features),
        features.flatten(),
    )
    return Bags(*(array.to_numpy() for array in arrays)), table[
        "toxic"
    ].to_numpy().astype(bool)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    n_cues: int = CANDIDATE_CUES,
) -> ToxicityModel:
    """Train on the full text of a bounded, deterministic sample of the labelled documents.

    The sample has at most `max_rows` ids, up to half from each class, and is reweighted to the original
    class distribution. Spark counts all unigrams, bigrams and stems in the sample. Every trusted cue
    becomes a feature, with no limit, along with the top `n_cues` remaining cues by evidence.

    Rows with a null id, label or text are ignored, exact and near-duplicates count once, and conflicting
    labels resolve to toxic. With no toxic examples, the model classifies everything as non-toxic.
    """
    sample, class_sizes = _training_sample(docs, labels, max_rows)
    cues, _, evidence, is_trusted = (
        column.to_numpy() for column in _candidate_cues(sample, n_cues).columns
    )
    cues = cues.view(np.uint64)
    bags, is_toxic = _training_bags(sample, cues)
    bag_weights = np.zeros(len(is_toxic))
    for label, size in class_sizes.items():
        class_mask = is_toxic == label
        bag_weights[class_mask] = (
            size
            / sum(class_sizes.values())
            * len(class_mask)
            / max(class_mask.sum(), 1)
        )

    # With this many cues, some correlate with the label by chance, so regularise those with weak evidence more.
    penalties = np.where(is_trusted, 0, PENALTY * (1 + 2 * TRUSTED_EVIDENCE / evidence))
    scorer = fit_noisy_or(bags.without_twins(), is_toxic, bag_weights, penalties)
    is_nonzero = scorer.weights != 0
    return ToxicityModel(
        cues[is_nonzero], scorer._replace(weights=scorer.weights[is_nonzero])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every sentence in each `text`. Documents are scored independently, without a shuffle.

    Returns one row per input row: `doc_id`; `score`, the probability that any sentence is toxic; `predicted`,
    1 if the score is at least 0.5; `n_sentences`; and the `offending` sentences, each with its score and half-open
    span in code points. These are the sentences scoring at least 0.5, plus a toxic document's top-scoring one.

    Null or empty text has no sentences and gets the minimum score. All sentences tied for the top score are
    listed. Duplicate rows are preserved, and empty input gives empty output. Other columns are ignored.
    """
    index = HashIndex(model.cues)
    scorer = model.scorer

    def score_texts(texts: pa.Array) -> pa.Array:
        sentences = Sentences(texts)
        bags, sentence_indices = sentences.bags(index)
        text_scores = scorer.bag_probabilities(bags)
        sentence_scores = sigmoid(scorer.instance_logits(bags))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, bags.bag_of_instance, sentence_scores)
        thresholds = np.where(
            text_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), np.inf
        )
        is_offending = sentence_scores >= thresholds[bags.bag_of_instance]
        spans = records(
            {
                **sentences.locate(sentence_indices[is_offending]),
                "score": sentence_scores[is_offending],
            }
        )
        offending = lists_by_row(spans, bags.bag_of_instance[is_offending], len(texts))
        return records(
            {"score": text_scores, "n_sentences": bags.sizes, "offending": offending}
        )

    scored = docs.select(
        "doc_id", chunked_text_udf(score_texts, _RESULT_TYPE)("text").alias("result")
    )
    predicted = (F.col("result.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "result.score", predicted, "result.n_sentences", "result.offending"
    )
