"""Shared helpers for the tests: building survey-shaped frames and comparing row sets."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb

from earnwise.schema import SURVEY_COLUMNS, SURVEY_SCHEMA


def people(spark, rows: list[dict]):
    """A survey-shaped frame from partial rows; absent columns are null."""
    base = {c: None for c in SURVEY_COLUMNS}
    full = []
    for i, r in enumerate(rows):
        row = dict(base)
        row["instance"] = i + 1
        row["received_at"] = datetime(2019, 9, 2)
        row.update(r)
        full.append(tuple(row[c] for c in SURVEY_COLUMNS))
    return spark.createDataFrame(full, SURVEY_SCHEMA)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(pdf):
    pdf = pdf.astype(object).where(pdf.notnull(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def _key(r):
    return tuple((0, "") if v is None else (1, round(float(v), 6) if isinstance(v, int | float) else str(v)) for v in r)


def same_rows(spark_pdf, other_pdf, rel=1e-9) -> str | None:
    """None when both frames hold the same rows (any order, floats within ``rel``), else why not."""
    if list(spark_pdf.columns) != list(other_pdf.columns):
        return f"columns {list(spark_pdf.columns)} vs {list(other_pdf.columns)}"
    a, b = sorted(_rows(spark_pdf), key=_key), sorted(_rows(other_pdf), key=_key)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u is None or v is None:
                if not (u is None and v is None):
                    return f"{x} vs {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None
