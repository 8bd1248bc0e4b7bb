"""Size-checked lookup joins.

A lookup (category value to statistic) is small for most columns but grows with the data for
long-tailed ones such as profession. It is broadcast only when its measured size is under a bound;
above the bound the join is a shuffle join, and adaptive execution splits the partitions of a hot
key on the large side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in estimated bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead added to the measured text bytes when estimating a lookup's in-memory size.
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class LookupSize:
    rows: int
    bytes: int

    def broadcastable(self, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
        return self.bytes <= limit


def measure_lookups(lookup: DataFrame, group_col: str, text_col: str) -> dict[str, LookupSize]:
    """Rows and estimated bytes per lookup group, in one small aggregate (one row per group)."""
    rows = (
        lookup.groupBy(group_col)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.coalesce(F.octet_length(text_col), F.lit(0))).alias("text_bytes"),
        )
        .collect()
    )
    return {
        r[group_col]: LookupSize(int(r["rows"]), int(r["text_bytes"] or 0) + ROW_OVERHEAD_BYTES * int(r["rows"]))
        for r in rows
    }


def within_budget(sizes: dict[str, LookupSize], limit: int = DEFAULT_BROADCAST_BYTES) -> set[str]:
    """The lookups, smallest first, that can all be broadcast within ``limit`` bytes together."""
    chosen, held = set(), 0
    for name, size in sorted(sizes.items(), key=lambda x: (x[1].bytes, x[0])):
        held += size.bytes
        if held > limit:
            break
        chosen.add(name)
    return chosen


def maybe_broadcast(df: DataFrame, size: LookupSize | None, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only for a side whose measured size is within ``limit``."""
    if size is not None and size.broadcastable(limit):
        return F.broadcast(df)
    return df


def key_match(left: Column, right: Column, null_matches: bool) -> Column:
    """Equality for a lookup key; with ``null_matches`` a null key finds the null group."""
    return left.eqNullSafe(right) if null_matches else left == right
