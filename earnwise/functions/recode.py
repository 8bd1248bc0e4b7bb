"""Whole-value recoding of junk tokens and alternative spellings in text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnwise.schema import ALIASES, SENTINELS


def collapse_tokens(c: str, tokens: list[str], marker: str) -> Column:
    """Any of ``tokens`` (whole value, case-sensitive, untrimmed) becomes ``marker``."""
    return F.when(F.col(c).isin(tokens), F.lit(marker)).otherwise(F.col(c)).alias(c)


def collapse_sentinels(df: DataFrame, rules: dict[str, tuple[list[str], str]] = SENTINELS) -> DataFrame:
    """Replace each column's junk tokens by its marker; nulls and other values are untouched."""
    return df.withColumns({c: collapse_tokens(c, toks, marker) for c, (toks, marker) in rules.items()})


def recode_aliases(df: DataFrame, aliases: dict[str, dict[str, str]] = ALIASES) -> DataFrame:
    """Merge alternative spellings into one value, whole value and case-sensitive."""
    out = {}
    for c, mapping in aliases.items():
        e = F.col(c)
        for old, new in mapping.items():
            e = F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(e)
        out[c] = e
    return df.withColumns(out)
