"""Hash keys that are deterministic across runs, machines and engines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.columns import HASH_KEYS
from cratewise.functions.text import strip

KEY_LENGTH = 32
KEY_SEPARATOR = "|"

# Number of salt buckets used to spread the rows of a skewed key.
NUM_SALT_BUCKETS = 1024


def hash_key(*parts: Column | str) -> Column:
    """Return a case-insensitive, truncated SHA-256 hex key. Inputs must already be trimmed and non-null."""
    key = F.substring(
        F.sha2(F.upper(F.concat_ws(KEY_SEPARATOR, *parts)), 256), 1, KEY_LENGTH
    )
    # The key is never null. Mark it non-nullable so Spark does not recompute the hash for a null check before a join.
    return F.coalesce(key, F.lit(""))


def normalized_hash_key(*values: Column) -> Column:
    """Compute ``hash_key`` from raw values for lookups, trimming whitespace and treating nulls as empty strings."""
    return hash_key(
        *(F.coalesce(strip(value.cast("string")), F.lit("")) for value in values)
    )


def key_to_hex(binary_column: str) -> Column:
    """Convert a binary hash key to a lowercase hex string."""
    return F.lower(F.hex(binary_column))


def pack_keys(df: DataFrame) -> DataFrame:
    """Convert hash key columns from hex to binary to halve their shuffle size."""
    return df.withColumns(
        {name: F.unhex(name) for name in HASH_KEYS if name in df.columns}
    )


def unpack_keys(df: DataFrame) -> DataFrame:
    """Convert binary hash key columns back to hex, reversing ``pack_keys``."""
    return df.withColumns(
        {name: key_to_hex(name) for name in HASH_KEYS if name in df.columns}
    )


def deterministic_salt(
    *columns: Column | str, pieces: int = NUM_SALT_BUCKETS
) -> Column:
    """Return a uniformly distributed salt in ``[0, pieces)``. Unlike a random salt, it is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(pieces))
