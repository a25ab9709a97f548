import csv
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from staymill.sources.csv_files import write_single_files
from staymill.sources.literals import literal_rows
from tests.support.compare import assert_same_rows

SPECIAL_CHARS = ['"', ",", "\n", "\r", "\\", " ", "#", "\x00", "﻿", "a"]


def assert_round_trip(spark, output_dir, texts) -> None:
    rows = [
        {"first": text, "number": index, "last": text}
        for index, text in enumerate(texts)
    ]
    written_df = write_single_files(
        {"texts": literal_rows(spark, rows)}, str(output_dir)
    )["texts"]
    assert_same_rows(written_df, (row.values() for row in rows))

    with open(output_dir / "texts.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["first", "number", "last"]
    assert_same_rows(
        records,
        ((text or "", str(index), text or "") for index, text in enumerate(texts)),
    )


def test_special_character_combinations_round_trip(spark, tmp_path):
    combinations = (
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    )
    assert_round_trip(
        spark, tmp_path, [None, "NULL", "null", "x" * 100_000, *combinations]
    )


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(), min_size=100))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, texts):
    assert_round_trip(spark, tmp_path_factory.mktemp("csv"), texts)
