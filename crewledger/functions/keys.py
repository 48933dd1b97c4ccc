"""Deterministic keys, hash buckets and weighted choices, reproducible across runs and engines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_key(first_part: Column | str, *other_parts: Column | str) -> Column:
    """Return the MD5 hash of the parts concatenated with ``-``, or null if any part is null."""
    return F.md5(
        F.concat(first_part, *(F.concat(F.lit("-"), part) for part in other_parts))
    )


def surrogate_key(natural_key: Column | str, start_date: Column | str) -> Column:
    """Build the surrogate key for a dimension version. Null parts become empty strings, so the key is never null."""
    return event_key(F.concat_ws("", natural_key), F.concat_ws("", start_date))


def hash_bucket(key: Column | str, num_buckets: int, salt: str | None = None) -> Column:
    """Hash keys uniformly into ``0 .. num_buckets - 1``. Different salts give independent bucket assignments."""
    salted_key = F.concat(key, F.lit(f":{salt}" if salt else ""))
    return (
        F.conv(F.substring(F.md5(salted_key), 1, 15), 16, 10).cast("bigint")
        % num_buckets
    )


def weighted_choice(
    key: Column | str, choices: Sequence, salt: str | None = None
) -> Column:
    """Select one of ``choices`` by hashing the key. Repeat a choice to increase its weight."""
    return F.get(F.lit(list(choices)), hash_bucket(key, len(choices), salt).cast("int"))


def zero_padded_label(prefix: str, number: Column | str, min_digits: int = 4) -> Column:
    """Append the zero-padded number to the prefix. Longer numbers are never truncated, so labels cannot collide."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{min_digits}d", number))
