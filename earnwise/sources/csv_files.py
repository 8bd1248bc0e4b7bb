"""Reading survey CSV files directly with Spark's CSV reader.

The schema names the 17 columns by their source header spellings and ``enforceSchema`` is off, so
Spark checks every file's header against them and fails on a file whose header differs. Fields are
read as text, verbatim (no trimming), then typed by the same rules as the line ingest: missing
tokens become null, numeric fields must be whole or decimal numbers. Lines the reader cannot split
into 17 fields and lines with a bad number are returned apart, not dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnwise.schema import SOURCE_COLUMNS, SOURCE_HEADER
from earnwise.sources.csv_lines import DECIMAL_FIELDS, WHOLE_FIELDS, field_ok, file_kind, typed_field

CORRUPT = "_corrupt_record"

RAW_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType()) for h in SOURCE_HEADER] + [T.StructField(CORRUPT, T.StringType())]
)


@dataclass
class CsvRead:
    rows: DataFrame
    rejected: DataFrame


def read_survey_csv(spark: SparkSession, paths: str | list[str]) -> CsvRead:
    """Typed survey rows (with ``kind`` from the file name) and rejected lines with a reason."""
    raw = (
        spark.read.schema(RAW_SCHEMA)
        .options(
            header="true",
            enforceSchema="false",
            quote='"',
            escape='"',
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            nullValue="\u0000",
            emptyValue="",
        )
        .csv(paths)
        .withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    )
    fields = {c: F.coalesce(F.col(f"`{h}`"), F.lit("")) for c, h in zip(SOURCE_COLUMNS, SOURCE_HEADER)}
    numbers_ok = F.lit(True)
    for c in WHOLE_FIELDS + DECIMAL_FIELDS:
        numbers_ok = numbers_ok & field_ok(fields[c], c)
    staged = raw.withColumn(
        "reason",
        F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count")).when(~numbers_ok, F.lit("bad_number")),
    )
    rows = staged.where(F.col("reason").isNull()).select(
        "file_name", file_kind(F.col("file_name")).alias("kind"), *[typed_field(fields[c], c) for c in SOURCE_COLUMNS]
    )
    rejected = staged.where(F.col("reason").isNotNull()).select(
        "file_name",
        "reason",
        F.coalesce(F.col(CORRUPT), F.concat_ws(",", *[F.col(f"`{h}`") for h in SOURCE_HEADER])).alias("line"),
    )
    return CsvRead(rows, rejected)
