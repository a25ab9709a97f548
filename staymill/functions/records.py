"""Build structs and explode them into rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(
    df: DataFrame, records: Iterable[Column], keep: Iterable[str] = ()
) -> DataFrame:
    """Explode each row into one row per non-null struct, with the `keep` columns followed by its fields."""
    keep = tuple(keep)
    exploded = df.select(*keep, F.explode(F.array(*records)).alias("record"))
    return exploded.filter("record is not null").select(*keep, "record.*")
