"""Repeat removal for the train table.

Two rules are used:

* ``drop_repeated_keys`` removes every row of an instance that occurs more than once.
* ``distinct_rows`` keeps one row per group of copies. Copies are compared on the fifteen source
  columns other than instance and wears_glasses, and the smallest instance survives.

Both rest on one aggregation, of the keys or of the rows. Partial aggregation before the shuffle collapses
a hot key or a large group of copies to one row per task, so no task receives a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwise.operators.joins import maybe_broadcast, measure_lookups
from earnwise.schema import KEY, SURVEY_COLUMNS
from earnwise.session import cut_lineage

# Columns that decide whether two train rows are copies (instance, glasses and load time excluded).
COPY_COLUMNS = [c for c in SURVEY_COLUMNS if c not in (KEY, "wears_glasses", "received_at")]


def drop_repeated_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of keys that occur exactly once, columns unchanged; no row of a repeated key survives.

    Only the keys are counted and shuffled. The repeated ones are few, so the rows usually meet them in a
    broadcast join and stay where they are.
    """
    return without_keys(df, repeated_keys(df, key), key)


def repeated_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Every key that occurs more than once, with its number of ``rows``, materialised."""
    return cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1), "repeated-keys")


def repeated_rows(repeated: DataFrame) -> int:
    """Rows of repeated keys, from :func:`repeated_keys` output."""
    return int(repeated.agg(F.sum("rows")).first()[0] or 0)


def without_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key (null equal to null) is not in ``keys``, which is broadcast if small enough."""
    size = measure_lookups(keys.select(F.lit("all").alias("g"), F.col(key).cast("string").alias("t")), "g", "t")
    listed = maybe_broadcast(keys.select(F.col(key).alias("__key")), size.get("all"))
    return df.join(listed, df[key].eqNullSafe(listed["__key"]), "left_anti")


def copy_groups(df: DataFrame, columns: list[str] = COPY_COLUMNS, key: str = KEY) -> DataFrame:
    """One row per group of copies: the smallest key, the compared columns and ``__copies``."""
    return df.groupBy(*columns).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("__copies")).select(
        key, *columns, "__copies"
    )


def distinct_rows(df: DataFrame, columns: list[str] = COPY_COLUMNS, key: str = KEY) -> DataFrame:
    """One row per group of copies (null equal to null): the smallest key and the compared columns."""
    return copy_groups(df, columns, key).drop("__copies")


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """128-bit digest of the given columns: equal for rows that are equal in all of them, null to null.

    Every value is written with its length, and null differently from any text, so no two different rows
    are written alike.
    """
    kinds = dict(df.dtypes)
    parts = []
    for c in columns:
        # Adding 0 turns the negative zero into the positive one, which it equals.
        text = (F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c)).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))


def duplicate_report(df: DataFrame, columns: list[str] = COPY_COLUMNS) -> DataFrame:
    """rows_before, duplicates (surplus copies) and rows_after, as one row.

    Only a digest of each row is shuffled.
    """
    groups = df.groupBy(row_digest(df, columns).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    ).select(
        F.coalesce(F.col("rows_before"), F.lit(0).cast("long")).alias("rows_before"),
        (F.coalesce(F.col("rows_before"), F.lit(0).cast("long")) - F.col("rows_after")).alias("duplicates"),
        "rows_after",
    )


DROP_REPEATED_KEYS_SQL = """
SELECT * FROM income_train
WHERE instance IN (SELECT instance FROM income_train GROUP BY instance HAVING count(*) = 1)
"""

_COPY_LIST = ", ".join(COPY_COLUMNS)

DISTINCT_ROWS_SQL = f"""
SELECT min(instance) AS instance, {_COPY_LIST}
FROM income_train GROUP BY {_COPY_LIST}
"""

DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM income_train GROUP BY {_COPY_LIST})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicates,
       count(*) AS rows_after
FROM g
"""
