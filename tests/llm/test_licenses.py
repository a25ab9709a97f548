"""The license notices in this file are synthetic test data and do not license anything."""

import re
from re import _parser

import pyarrow as pa
import pytest

from staymill.llm.license_rules import RULES, Rule
from staymill.llm.licenses import Match, LicenseScanner, resolve_overlaps, scan_licenses
from staymill.llm.words import LOWER_ALPHANUMERIC, Words
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    plain_words,
    generate_text,
    add_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_executed_plan

SCANNER = LicenseScanner(RULES)
BSD_TWO_CLAUSE_TEXT = f"""
 * Redistribution and use in source and binary forms, {generate_text(1, 35)}
 * 2. Redistributions in binary form must reproduce {generate_text(2, 25)}
"""


def get_unsuppressed_labels(text: str) -> list[str]:
    (result,) = SCANNER.scan(pa.array([text])).to_pylist()
    return [
        match["label"]
        for match in result["matches"]
        if match["label"] and not match["suppressed"]
    ]


def generate_pattern_examples(parsed_pattern) -> list[str]:
    """Return an example string for every combination of alternatives and optional parts in a parsed regex."""
    examples = [""]
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                suffixes = [chr(value)]
            case "NOT_LITERAL":
                suffixes = ["x"]
            case "IN":
                suffixes = [
                    chr(item if isinstance(item, int) else item[0]) for _, item in value
                ]
            case "BRANCH":
                suffixes = [
                    suffix
                    for branch in value[1]
                    for suffix in generate_pattern_examples(branch)
                ]
            case "MAX_REPEAT" | "MIN_REPEAT":
                suffixes = [""] * (value[0] == 0) + generate_pattern_examples(value[2])
            case "ASSERT_NOT":
                suffixes = [""]
        examples = [prefix + suffix for prefix in examples for suffix in suffixes]
    return examples


def test_every_rule_matches_all_variants_after_prefiltering():
    assert len(set(RULES)) == len(RULES) >= 250
    for rule_index, rule in enumerate(RULES):
        texts = generate_pattern_examples(_parser.parse(rule.pattern))
        for text, result in zip(texts, SCANNER.scan(pa.array(texts)).to_pylist()):
            assert re.fullmatch(rule.pattern, text)
            assert rule_index in [
                match["rule"] for match in result["matches"]
            ], f"{rule} misses {text!r}"


def test_prefilter_skips_rules_for_unrelated_text():
    candidate_rules = SCANNER.gated_rules(
        Words(
            pa.array([generate_text(1, 5000), "An Apache helicopter"]),
            LOWER_ALPHANUMERIC,
        )
    )
    assert list(candidate_rules) == [1] and len(candidate_rules[1]) < 15


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("Text: CC BY. Pictures: CC-BY-ND", ["cc-by", "cc-by-nd"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("the GNU Lesser General Public License, version 3", ["lgpl-3.0"]),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation, version 3",
            ["lgpl"],
        ),
        ("# under the GNU General\n# Public License v2", ["gpl-2.0"]),
        (
            "Either the MIT License or https://www.apache.org/licenses/LICENSE-2.0",
            ["mit", "apache-2.0"],
        ),
        (
            "It is not licensed under the GPL v3. All rights reserved.",
            ["all-rights-reserved"],
        ),
        (BSD_TWO_CLAUSE_TEXT, ["bsd-2-clause"]),
        (
            f"{BSD_TWO_CLAUSE_TEXT} * 3. No name may be used to endorse or promote products",
            ["bsd-3-clause"],
        ),
        ("Please submit license plates. Kaffee mit Milch. Send a cc by email.", []),
    ],
)
def test_keeps_most_specific_match(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_resolves_overlaps_by_containment_then_priority_then_length_then_rule_order():
    overlapping_pairs = [
        (Match(1, "contains", 10, 0, 5), Match(0, "inside", 99, 1, 5)),
        (Match(1, "stronger", 50, 12, 14), Match(0, "overlaps", 40, 8, 13)),
        (Match(1, "longer", 50, 21, 25), Match(0, "shorter", 50, 20, 22)),
        (Match(0, "earlier rule", 50, 25, 27), Match(1, "later rule", 50, 25, 27)),
    ]
    resolved = resolve_overlaps(
        match for winner, loser in overlapping_pairs for match in (loser, winner)
    )
    assert [match for match in resolved if not match.suppressed] == [
        winner for winner, _ in overlapping_pairs
    ]


def test_detects_license_at_end_of_edge_case_documents(spark):
    documents = [
        (doc_id, text and f"{text} MIT License")
        for doc_id, text in make_edge_case_documents()
    ]
    result_df = scan_licenses(
        add_clashing_columns(create_documents_df(spark, documents))
    )
    actual = [
        (*row[:2], row.score, *row.labels, *(match.start for match in row.matches))
        for row in result_df.collect()
    ]
    word_counts = [(doc_id, len(plain_words(text))) for doc_id, text in documents]
    assert_same_rows(
        actual,
        (
            (doc_id, n, 0.6, "mit", n - 2) if n else (doc_id, 0, 0.0)
            for doc_id, n in word_counts
        ),
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_supports_custom_rules(spark):
    rules = [Rule("house", "staff", "for (?:our )?staff only", 80)]
    assert scan_licenses(
        create_documents_df(spark, [(1, "For STAFF only! MIT License")]), rules
    ).first()[3:] == (["house"], 0.8)
    with pytest.raises(ValueError, match="single word"):
        LicenseScanner([Rule("house", "in-house", "in house", 80)])
