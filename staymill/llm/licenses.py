"""Licence detection using ordered pattern rules.

A single-pass keyword prefilter selects the candidate rules for each text, and only those are run.
Matches can overlap: `CC BY-NC` also matches `CC BY`, and the three-clause BSD text contains the
two-clause one. Overlaps are resolved by containment and priority.
"""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymill.llm.batches import records, chunked_text_udf
from staymill.llm.license_rules import RULES, Rule
from staymill.llm.words import LOWER_ALPHANUMERIC, HashIndex, Words

_MATCH_TYPE = "struct<rule: int, label: string, priority: int, start: bigint, end: bigint, suppressed: boolean>"
_MATCH_FIELDS = (
    pa.int32(),
    pa.string(),
    pa.int32(),
    pa.int64(),
    pa.int64(),
    pa.bool_(),
)


class Match(NamedTuple):
    """A match of the rule at index `rule`, spanning word offsets `start` (inclusive) to `end` (exclusive)."""

    rule: int
    label: str | None
    priority: int
    start: int
    end: int
    suppressed: bool = False


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Return all matches in text order, marking those overridden by another match as suppressed.

    A match contained in a longer one is less specific and is suppressed regardless of priority. The rest
    are accepted greedily by descending priority, then descending length, then rule order, skipping any
    that overlap an accepted match.
    """
    sorted_matches = sorted(
        matches,
        key=lambda match: (match.start, -match.end, -match.priority, match.rule),
    )
    outermost: list[Match] = []
    for match in sorted_matches:
        if not outermost or match.end > outermost[-1].end:
            outermost.append(match)

    accepted = set()
    covered = bytearray(outermost[-1].end if outermost else 0)
    for match in sorted(
        outermost,
        key=lambda match: (-match.priority, match.start - match.end, match.rule),
    ):
        if covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            accepted.add(match)
    return [
        match._replace(suppressed=match not in accepted) for match in sorted_matches
    ]


class LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        rules_by_keyword: dict[str, list[int]] = {}
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.split():
                rules_by_keyword.setdefault(keyword, []).append(rule_index)
        keywords = Words(
            pa.array(list(rules_by_keyword), pa.string()), LOWER_ALPHANUMERIC
        )
        if (keywords.counts != 1).any():
            raise ValueError("every keyword must be a single word")
        self._keywords = HashIndex(keywords.hashes())
        self._rules_of_keyword = list(rules_by_keyword.values())

    def gated_rules(self, words: Words) -> dict[int, set[int]]:
        """Return the candidate rule indices for each text that contains a keyword."""
        positions, keyword_indices = self._keywords.find(words.hashes())
        candidate_rules: dict[int, set[int]] = {}
        for text_index, keyword_index in set(
            zip(words.text_of[positions].tolist(), keyword_indices.tolist())
        ):
            candidate_rules.setdefault(text_index, set()).update(
                self._rules_of_keyword[keyword_index]
            )
        return candidate_rules

    def matches(
        self, normalised_text: bytes, rule_indices: Iterable[int]
    ) -> list[Match]:
        """Apply the given rules to a text of space-separated words and resolve overlapping matches."""
        text = b" %b " % b" ".join(normalised_text.split())
        raw_matches = []
        for rule_index in rule_indices:
            label, _, pattern, priority = self._rules[rule_index]
            byte_offset = word_offset = 0
            for hit in re.finditer(f" (?:{pattern})(?= )".encode(), text):
                byte_offset, word_offset = hit.start(), word_offset + text.count(
                    b" ", byte_offset, hit.start()
                )
                raw_matches.append(
                    Match(
                        rule_index,
                        label,
                        priority,
                        word_offset,
                        word_offset + hit[0].count(b" "),
                    )
                )
        return resolve_overlaps(raw_matches)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, LOWER_ALPHANUMERIC)
        matches_by_text: list[list[Match]] = [[] for _ in range(len(texts))]
        for text_index, rule_indices in self.gated_rules(words).items():
            normalised_text = words.data[
                words.text_starts[text_index] : words.text_starts[text_index + 1]
            ]
            matches_by_text[text_index] = self.matches(
                normalised_text.tobytes(), rule_indices
            )
        match_type = pa.struct(list(zip(Match._fields, _MATCH_FIELDS)))
        return records(
            {
                "n_words": words.counts,
                "matches": pa.array(matches_by_text, pa.list_(match_type)),
            }
        )


def distinct_labels(matches: Column) -> Column:
    return F.sort_array(F.array_distinct(matches["label"]))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licence statements in each document's full `text`, without a shuffle.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
    Returns one row per input row: `doc_id`; `n_words`; all `matches`, including suppressed ones, with the
    fields of `Match`; the distinct, sorted `labels` of the unsuppressed, labelled matches; and a `score`
    from 0 to 1, the highest priority among those matches divided by 100.

    Null or empty text has no words, no labels and score 0. See `resolve_overlaps` for tie-breaking.
    Duplicate rows are preserved, and empty input produces empty output. Other columns are ignored.
    """
    scan_udf = chunked_text_udf(
        LicenseScanner(rules).scan, f"n_words bigint, matches array<{_MATCH_TYPE}>"
    )
    accepted = F.filter(
        "scan.matches", lambda match: ~match["suppressed"] & match["label"].isNotNull()
    )
    return docs.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id",
        "scan.*",
        distinct_labels(accepted).alias("labels"),
        (F.zeroifnull(F.array_max(accepted["priority"])) / 100).alias("score"),
    )
