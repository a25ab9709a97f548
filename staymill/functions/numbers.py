"""Exact numeric helpers: strict string parsing and ratios that avoid double rounding."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign, ASCII digits and an optional fraction, allowing leading and trailing spaces.
NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,19}(?:\.[0-9]{1,18})? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,19}(?:\.0{1,18})? *\z"
DECIMAL_TYPE = "decimal(37,18)"

REPORT_DECIMAL_PLACES = 5


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse `text` as a decimal without rounding; return null if it is not a number."""
    return F.when(is_number(text), text.cast(DECIMAL_TYPE))


def parse_id(text: Column) -> Column:
    """Parse `text` as a bigint; return null if it is not an integer or is out of range."""
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def round_to_int(value: Column) -> Column:
    """Round half away from zero to an int; return null on overflow."""
    return F.round(value, 0).try_cast("int")


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows that match `condition`; return 0 if there are none."""
    return F.zeroifnull(
        F.sum(F.when(condition, F.col(amount) if isinstance(amount, str) else amount))
    )


def exact_ratio(
    numerator: Column, denominator: Column, places: int = REPORT_DECIMAL_PLACES
) -> Column:
    """Return the quotient as a decimal, rounded once, half away from zero.

    Spark's decimal division rounds to as few as six places, and rounding that again is off by
    one in the last place for about one value in twenty. Integer division avoids this double rounding.
    The numerator may have up to five decimal places. Returns null if the denominator is zero or negative.
    """
    # Truncating the quotient to a multiple of half a unit in the last place does not affect rounding.
    scaled = numerator.cast("decimal(38,5)") * (2 * 10**places)
    half_units = F.call_function(
        "div", scaled, F.when(denominator > 0, to_wide_decimal(denominator))
    )
    return F.round(half_units * Decimal("0.5").scaleb(-places), places)


def exact_percent(part: Column, total: Column) -> Column:
    return exact_ratio(to_wide_decimal(part) * 100, total)


def percent(part: Column, total: Column) -> Column:
    """Return an unrounded percentage, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for results returned to callers. Stored tables and reports keep decimals."""
    return df.selectExpr(
        *(
            (
                f"cast({name} as double) as {name}"
                if data_type.startswith("decimal")
                else name
            )
            for name, data_type in df.dtypes
        )
    )
