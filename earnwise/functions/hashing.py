"""Deterministic pseudo-random numbers derived from a row key.

A split must not depend on row order, partitioning or reruns, so it cannot use ``rand`` or
``randomSplit``. Instead each key is hashed with a seed: the first 32 bits of
``md5(seed || ':' || key)`` read as a number in [0, 1). Every row of one key lands on the same
side, and the same rule is easy to state in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str | Column, seed: int | str) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def bucket_of(key: str | Column, seed: int | str, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a key, uniform over keys."""
    return (F.floor(unit_hash(key, seed) * F.lit(buckets)) + F.lit(1)).cast("int")


def unit_hash_sql(key: str, seed: int | str) -> str:
    """The same number as :func:`unit_hash`, as DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
