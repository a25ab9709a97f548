"""Host pseudonyms: 32 lowercase hex characters, either random or derived from a secret."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PSEUDONYM_LENGTH = 32
PSEUDONYM_PATTERN = rf"\A[0-9a-f]{{{PSEUDONYM_LENGTH}}}\z"


def _digest(*parts: Column) -> Column:
    return F.substring(F.sha2(F.concat(*parts), 256), 1, PSEUDONYM_LENGTH)


def random_pseudonym(secret: Column) -> Column:
    """Generate an unpredictable 128-bit pseudonym per row. Non-deterministic: materialise it before use.

    Spark's `uuid()` is derived from a seed in the query plan, so it only provides uniqueness.
    Unpredictability comes from `secret`, which must come from a secure RNG and be discarded afterwards.
    Calling the JVM's secure RNG for every row would cause contention between an executor's cores.
    """
    return _digest(secret, F.uuid())


def keyed_pseudonym(host_id: Column, secret: Column) -> Column:
    """Derive a deterministic pseudonym from the host id and secret; return null if the host id is null."""
    return _digest(secret, host_id.cast("string"))
