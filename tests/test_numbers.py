from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staymill.analysis import measures, stays
from staymill.functions.numbers import exact_ratio, parse_id, parse_number
from staymill.sources.literals import literal_rows


def rounded(value: Fraction) -> Decimal:
    unscaled = floor(abs(value) * 10**5 + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-5)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**15)), min_size=100
    )
)
def test_ratio_is_rounded_once_half_away_from_zero(spark, fractions):
    fractions += [(1, 200_000), (-1, 200_000), (10**13 - 1, 2 * 10**18), (0, 3)]
    df = literal_rows(
        spark,
        (
            {"top": numerator, "bottom": denominator}
            for numerator, denominator in fractions
        ),
    )
    for numerator, denominator, ratio in df.select(
        "*", exact_ratio(F.col("top"), F.col("bottom"))
    ).collect():
        assert ratio == rounded(Fraction(numerator, denominator))


@pytest.mark.parametrize(
    ("listings", "hosts", "mean", "weighted"),
    [
        # The first four cases catch double rounding: rounding to six places first would add one to the last digit.
        (76, 65, "1.16923", "0.00442"),
        (114, 86, "1.32558", "0.00752"),
        (39, 30, "1.30000", "0.00252"),
        (290, 224, "1.29464", "0.01869"),
        (1254, 523, "2.39771", "0.14972"),
    ],
)
@pytest.mark.parametrize("scale", [1, 10**10])
def test_weighted_listings_per_host(spark, listings, hosts, mean, weighted, scale):
    counts = (
        {
            measures.LISTINGS: n * scale,
            measures.HOSTS: h * scale,
            measures.RATING_SUM: 4 * n * scale,
        }
        for n, h in ((listings, hosts), (20_083 - listings, 10_000))
    )
    row = (
        measures.with_weighted_measures(literal_rows(spark, counts))
        .orderBy(measures.LISTINGS)
        .first()
    )
    assert (str(row[measures.MEAN_LISTINGS]), str(row[measures.WEIGHTED_LISTINGS])) == (
        mean,
        weighted,
    )


def test_weighted_ratings_and_proportions_have_five_decimal_places(spark):
    counts = (
        {
            measures.LISTINGS: listings,
            measures.HOSTS: 1,
            measures.RATING_SUM: Decimal(rating_sum),
        }
        for listings, rating_sum in (
            (1, "5.00"),
            (3, "14.73"),
            (12, "58.86"),
            (23, "111.17"),
            (20_044, "0"),
        )
    )
    rows = (
        measures.with_weighted_measures(literal_rows(spark, counts))
        .orderBy(measures.LISTINGS)
        .take(4)
    )
    assert [str(row[measures.MEAN_RATING]) for row in rows] == [
        "5.00000",
        "4.91000",
        "4.90500",
        "4.83348",
    ]
    weighted_ratings = [str(row[measures.WEIGHTED_RATING]) for row in rows]
    assert weighted_ratings == ["0.00025", "0.00073", "0.00293", "0.00554"]

    periods_df = literal_rows(
        spark,
        ({"place": 1, "room_type": "", stays.COUNT: count} for count in (12, 690)),
    )
    proportions = stays.with_proportions(periods_df, "place").collect()
    assert sorted(str(row[stays.PROPORTION]) for row in proportions) == [
        "1.70940",
        "98.29060",
    ]


def evaluate(spark, parser, texts) -> dict:
    df = literal_rows(spark, ({"text": text} for text in texts))
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    valid = [" +7 ", "-0", "04.60", "9" * 19 + "." + "9" * 18]
    invalid = [
        "",
        " ",
        "3.",
        ".5",
        "1e2",
        "4,7",
        "3\n",
        "\t3",
        "٣",
        "9" * 20,
        "0." + "1" * 19,
        None,
    ]
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, parse_number, expected) == expected


def test_parse_id_preserves_64_bit_precision(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), " +12.00 ": 12}
    expected |= dict.fromkeys([str(2**63), "12.5", "1e3", "", None])
    assert evaluate(spark, parse_id, expected) == expected
