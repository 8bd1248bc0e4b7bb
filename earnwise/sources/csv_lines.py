"""Ingest of raw survey files held as lines: header checks, field splitting, typing and quarantine.

A survey file arrives as rows ``(file_name, line_no, line)``. Line 1 is the header; a file whose
header is not exactly the expected 17 names is quarantined whole. Data lines lose a trailing
carriage return and are split on commas outside double quotes; a quoted field loses its quotes and
a doubled quote inside it becomes one. Every step is a built-in expression, so parsing runs in
generated code on the executors; files are grouped by one aggregation and their verdict is joined
back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnwise.functions.parsing import NUMBER_PATTERN, WHOLE_PATTERN
from earnwise.schema import MISSING_TOKENS, SOURCE_COLUMNS, SOURCE_HEADER, SURVEY_FIELDS
from earnwise.session import cut_lineage

# Stands for a comma outside quotes while a line is split; texts that hold it themselves are split by pattern.
SEPARATOR = "\ufdd0"
# A comma followed by an even number of quotes up to the end of the line is outside quotes.
SPLIT_PATTERN = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
BYTE_ORDER_MARK = "\ufeff"

_TYPES = dict(SURVEY_FIELDS)
WHOLE_FIELDS = [c for c in SOURCE_COLUMNS if isinstance(_TYPES[c], T.LongType)]
DECIMAL_FIELDS = [c for c in SOURCE_COLUMNS if isinstance(_TYPES[c], T.DoubleType)]

INGEST_COLUMNS = ["file_name", "line_no", "kind", *SOURCE_COLUMNS]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field without its surrounding double quotes; a doubled quote inside becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= F.lit(2))
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split on commas outside quotes, then unquoted, content verbatim.

    The line is cut at its quotes first. Every second piece, counted from the end, is outside quotes, and only
    the commas there separate fields; so each line is read once, however many commas it has.
    """
    pieces = F.split(text, '"', -1)
    outside = F.transform(
        pieces, lambda s, i: F.when((F.size(pieces) - i) % 2 == 1, F.replace(s, F.lit(","), F.lit(SEPARATOR))).otherwise(s)
    )
    quoted = F.transform(F.split(F.array_join(outside, '"'), SEPARATOR, -1), unquote)
    return (
        F.when(~text.contains('"'), F.split(text, ",", -1))
        .when(text.contains(SEPARATOR), F.transform(F.split(text, SPLIT_PATTERN, -1), unquote))
        .otherwise(quoted)
    )


def file_kind(file_name: Column) -> Column:
    """``train`` or ``score`` from the file name ending, else null."""
    return F.when(file_name.endswith("_train.csv"), F.lit("train")).when(
        file_name.endswith("_score.csv"), F.lit("score")
    )


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: kind, valid, missing_names, extra_names (sorted by code point), data_lines.

    The header is line 1 without a leading byte order mark or trailing carriage return.
    """
    per_file = lines.groupBy("file_name").agg(
        F.first(F.when(F.col("line_no") == 1, F.col("line")), ignorenulls=True).alias("header"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
    )
    expected = F.array(*[F.lit(h) for h in SOURCE_HEADER])
    text = strip_cr(F.regexp_replace(F.col("header"), f"^{BYTE_ORDER_MARK}", ""))
    names = F.when(F.col("header").isNotNull(), split_fields(text)).otherwise(F.array().cast("array<string>"))
    return per_file.select(
        "file_name",
        file_kind(F.col("file_name")).alias("kind"),
        (F.col("header").isNotNull() & (names == expected)).alias("valid"),
        F.array_sort(F.array_except(expected, names)).alias("missing_names"),
        F.array_sort(F.array_except(names, expected)).alias("extra_names"),
        F.col("data_lines").cast("long").alias("data_lines"),
    )


def is_missing(f: Column) -> Column:
    return f.isin(MISSING_TOKENS)


def field_ok(f: Column, column: str) -> Column:
    """True when a text field is a missing token or a number of its column's kind."""
    if column in WHOLE_FIELDS:
        return is_missing(f) | (f.rlike(WHOLE_PATTERN) & f.try_cast("bigint").isNotNull())
    if column in DECIMAL_FIELDS:
        return is_missing(f) | (f.rlike(NUMBER_PATTERN) & f.try_cast("double").isNotNull())
    return F.lit(True)


def typed_field(f: Column, column: str) -> Column:
    """A text field as its column's type; missing tokens become null."""
    value = F.when(~is_missing(f), f)
    return value.try_cast(_TYPES[column]).alias(column) if column in WHOLE_FIELDS + DECIMAL_FIELDS else value.alias(column)


@dataclass
class Ingested:
    """Accepted rows, quarantined lines and the per-file header verdicts.

    ``outcomes`` holds both in one frame, tagged by ``outcome`` (``train``, ``score`` or
    ``quarantine``), so a sink can write them in one pass over the parsed lines.
    """

    accepted: DataFrame
    rejected: DataFrame
    headers: DataFrame
    outcomes: DataFrame


# Files whose verdict table is broadcast to the lines; beyond this it is a shuffle join.
FILE_TABLE_BROADCAST_ROWS = 2_000_000


def ingest_lines(lines: DataFrame, broadcast_rows: int = FILE_TABLE_BROADCAST_ROWS) -> Ingested:
    """Check headers, split and type data lines, and quarantine the rest with a reason.

    Reasons, first that applies: ``bad_header`` for every line of a file whose header is not
    valid, ``blank``, ``field_count`` (not 17 fields), ``bad_number``. Valid header lines are in
    neither output.
    """
    headers = header_check(lines)
    # The verdicts need the header lines only, which are written once; other lines are read in one pass, below.
    verdict = cut_lineage(header_check(lines.where(F.col("line_no") == 1)).select("file_name", "valid"), "headers")
    if verdict.count() <= broadcast_rows:
        verdict = F.broadcast(verdict)
    joined = lines.join(verdict, "file_name", "left").withColumn("kind", file_kind(F.col("file_name")))
    text = strip_cr(F.col("line"))
    fields = split_fields(text)
    field_at = {c: F.col("__fields")[i] for i, c in enumerate(SOURCE_COLUMNS)}
    numbers_ok = F.lit(True)
    for c in WHOLE_FIELDS + DECIMAL_FIELDS:
        numbers_ok = numbers_ok & field_ok(field_at[c], c)
    staged = joined.withColumn("__fields", fields).withColumn(
        "reason",
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(text == F.lit(""), F.lit("blank"))
        .when(F.size("__fields") != F.lit(len(SOURCE_COLUMNS)), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number")),
    )
    data = staged.where(~((F.col("line_no") == 1) & F.coalesce(F.col("valid"), F.lit(False))))
    accepted = data.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "kind", *[typed_field(field_at[c], c) for c in SOURCE_COLUMNS]
    )
    rejected = data.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    typed = [F.when(F.col("reason").isNull(), typed_field(field_at[c], c)).alias(c) for c in SOURCE_COLUMNS]
    outcomes = data.select(
        F.when(F.col("reason").isNull(), F.coalesce(F.col("kind"), F.lit("unknown")))
        .otherwise(F.lit("quarantine"))
        .alias("outcome"),
        "file_name",
        "line_no",
        "kind",
        *typed,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    return Ingested(accepted, rejected, headers, outcomes)


def write_ingested(result: Ingested, folder: str, mode: str = "errorifexists") -> None:
    """Typed rows and rejected lines in one pass, as ``<folder>`` partitioned by ``outcome``."""
    result.outcomes.write.mode(mode).partitionBy("outcome").parquet(folder)


def read_accepted(spark, folder: str) -> DataFrame:
    """Typed rows written by :func:`write_ingested` (train and score files)."""
    return spark.read.parquet(folder).where(F.col("outcome") != F.lit("quarantine")).select(*INGEST_COLUMNS)


def read_quarantine(spark, folder: str) -> DataFrame:
    """Rejected lines written by :func:`write_ingested`."""
    return spark.read.parquet(folder).where(F.col("outcome") == F.lit("quarantine")).select(
        "file_name", "line_no", "reason", "line"
    )
