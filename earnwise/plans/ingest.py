"""Batch ingest of raw survey files held as lines: header report, quarantine and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.functions.parsing import NUMBER, WHOLE
from earnwise.plans.models import PATIENCE, TreeSettings, holdout_predict
from earnwise.schema import KEY, MISSING_TOKENS, SOURCE_COLUMNS, SOURCE_HEADER
from earnwise.session import cut_lineage, scratch_folder
from earnwise.sources import csv_sink
from earnwise.sources.csv_lines import (
    DECIMAL_FIELDS,
    WHOLE_FIELDS,
    header_check,
    ingest_lines,
    read_accepted,
    write_ingested,
)
from earnwise.sources.survey import read_lines


def csv_header_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether the header is valid, missing and unexpected names, and data lines."""
    return header_check(read_lines(spark, folder))


def csv_bad_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected at ingest with the first reason that applies and their original text."""
    return ingest_lines(read_lines(spark, folder)).rejected


def csv_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse every line, write typed train and score rows and the quarantine, return the rows."""
    result = ingest_lines(read_lines(spark, folder))
    output = output or scratch_folder(spark, "ingest")
    write_ingested(result, output)
    return read_accepted(spark, output)


def csv_to_predictions_job(
    spark: SparkSession, folder: str, output: str | None = None, settings: TreeSettings = TreeSettings(),
    patience: int = PATIENCE,
) -> DataFrame:
    """From raw survey lines to a predicted income for every readable line of the score files.

    ``output`` receives the typed and the quarantined lines (``lines``) and the answer file (``answers``).
    Lines are told apart by file and line number, so repeated persons and lines without an instance are
    each predicted.
    """
    output = output or scratch_folder(spark, "line-predictions")
    lines = csv_ingest_job(spark, folder, f"{output}/lines")
    train, score = (lines.where(F.col("kind") == kind) for kind in ("train", "score"))
    place = ["file_name", "line_no"]
    predicted = cut_lineage(holdout_predict(train, score, settings, patience, place), "line-predictions")
    csv_sink.write_answers(predicted, KEY, "prediction", f"{output}/answers")
    return predicted.select(*place, KEY, F.col("prediction").alias("income"))


def _header_check_sql() -> str:
    expected = "[" + ", ".join("'" + h.replace("'", "''") + "'" for h in SOURCE_HEADER) + "]"
    return f"""
WITH f AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN line END) AS header,
         count(CASE WHEN line_no > 1 THEN 1 END) AS data_lines
  FROM income_lines GROUP BY file_name
),
h AS (
  SELECT file_name, header, data_lines,
         CASE WHEN header IS NULL THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(regexp_replace(header, '^\ufeff', ''), '\r$', ''), ',') END AS names
  FROM f
)
SELECT file_name,
       CASE WHEN ends_with(file_name, '_train.csv') THEN 'train'
            WHEN ends_with(file_name, '_score.csv') THEN 'score' END AS kind,
       header IS NOT NULL AND names = {expected} AS valid,
       list_sort(list_distinct(list_filter({expected}, lambda x: NOT list_contains(names, x)))) AS missing_names,
       list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains({expected}, x)))) AS extra_names,
       data_lines
FROM h
"""


CSV_HEADER_CHECK_SQL = _header_check_sql()


def _ingest_sql(rejected: bool) -> str:
    tokens = "(" + ", ".join("'" + t + "'" for t in MISSING_TOKENS) + ")"
    whole, number = WHOLE, NUMBER

    def field(i: int) -> str:
        return f"f[{i + 1}]"

    checks = []
    typed = []
    for i, c in enumerate(SOURCE_COLUMNS):
        x = field(i)
        if c in WHOLE_FIELDS:
            checks.append(f"({x} IN {tokens} OR (regexp_full_match({x}, '{whole}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL))")
            typed.append(f"CASE WHEN {x} IN {tokens} THEN NULL ELSE TRY_CAST({x} AS BIGINT) END AS {c}")
        elif c in DECIMAL_FIELDS:
            checks.append(f"({x} IN {tokens} OR (regexp_full_match({x}, '{number}') AND TRY_CAST({x} AS DOUBLE) IS NOT NULL))")
            typed.append(f"CASE WHEN {x} IN {tokens} THEN NULL ELSE TRY_CAST({x} AS DOUBLE) END AS {c}")
        else:
            typed.append(f"CASE WHEN {x} IN {tokens} THEN NULL ELSE {x} END AS {c}")
    select = (
        "SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL"
        if rejected
        else f"SELECT file_name, line_no, kind, {', '.join(typed)} FROM r "
        "WHERE reason IS NULL AND NOT (line_no = 1 AND coalesce(valid, false))"
    )
    return f"""
WITH hc AS ({CSV_HEADER_CHECK_SQL}),
l AS (
  SELECT l.file_name, l.line_no, l.line, hc.valid, hc.kind, regexp_replace(l.line, '\\r$', '') AS text
  FROM income_lines l LEFT JOIN hc ON l.file_name = hc.file_name
),
s AS (
  SELECT *, list_transform(
      regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM l
),
r AS (
  SELECT *, CASE WHEN NOT coalesce(valid, false) THEN 'bad_header'
                 WHEN line_no = 1 THEN NULL
                 WHEN text = '' THEN 'blank'
                 WHEN len(f) <> {len(SOURCE_COLUMNS)} THEN 'field_count'
                 WHEN NOT ({' AND '.join(checks)}) THEN 'bad_number' END AS reason
  FROM s
)
{select}
"""


# Fields are taken with a pattern that allows quotes only around whole fields (DuckDB's regular
# expressions have no look-ahead); the survey files quote only whole fields.
CSV_INGEST_SQL = _ingest_sql(rejected=False)
CSV_BAD_LINES_SQL = _ingest_sql(rejected=True)
