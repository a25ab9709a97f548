"""String helpers for missing value detection and normalisation."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(text: Column, missing_tokens: Sequence[str]) -> Column:
    return text.isNull() | text.isin(*missing_tokens)


def collapse_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces into one."""
    return F.regexp_replace(F.trim(text), " {2,}", " ")


def normalise_name(name: Column) -> Column:
    """Normalise a name's Unicode form (NFC), case and spacing, preserving accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names to limit the cost.
    """

    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return collapse_spaces(to_nfc_lowercase(name))
