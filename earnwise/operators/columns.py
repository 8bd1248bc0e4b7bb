"""Column selection with name checks.

Spark's ``drop`` silently ignores a name that is not there, which hides a misspelt column; these
helpers fail instead, naming what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _check(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such column(s): {', '.join(missing)}; have {', '.join(df.columns)}")


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    _check(df, columns)
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove the named columns; every name must exist."""
    _check(df, columns)
    return df.drop(*columns)
