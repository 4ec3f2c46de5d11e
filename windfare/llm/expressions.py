"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utf8_bytes(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived only from ``seeds``, so it is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def hash_bucket(num_buckets: Column | int, *seeds: Column | str) -> Column:
    """Deterministically hash ``seeds`` to one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*seeds), F.lit(num_buckets).cast("long"))
