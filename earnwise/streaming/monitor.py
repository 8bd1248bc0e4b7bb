"""Flagging arriving score rows whose categories were never seen in training.

The seen values are read once from the train table and saved beside the checkpoint, where every later
run finds them. Each of the eight columns is checked with a left join of the stream to that column's
seen values (broadcast when its measured size allows). Flags go to a Parquet file sink, exactly-once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.operators.joins import maybe_broadcast, measure_lookups
from earnwise.operators.encoding import unpivot_values
from earnwise.schema import ENCODED_COLUMNS, KEY, SURVEY_SCHEMA
from earnwise.streaming.common import file_stream, is_written, run_available


def unseen_flags(rows: DataFrame, seen: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> DataFrame:
    """instance, received_at, n_unseen and unseen_columns (in column order) for each row."""
    sizes = measure_lookups(seen, "column_name", "value")
    out = rows.select(KEY, "received_at", *columns)
    for c in columns:
        part = seen.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"__seen_{c}"), F.lit(True).alias(f"__hit_{c}")
        )
        part = maybe_broadcast(part, sizes.get(c))
        out = out.join(part, out[c].cast("string") == part[f"__seen_{c}"], "left").drop(f"__seen_{c}")
    flags = [F.col(c).isNotNull() & F.col(f"__hit_{c}").isNull() for c in columns]
    names = F.filter(F.array(*[F.when(f, F.lit(c)) for f, c in zip(flags, columns)]), lambda x: x.isNotNull())
    return out.select(
        KEY,
        "received_at",
        sum((f.cast("int") for f in flags), F.lit(0)).cast("int").alias("n_unseen"),
        names.alias("unseen_columns"),
    )


def saved_seen_values(spark: SparkSession, train: DataFrame, folder: str) -> DataFrame:
    """The values seen in ``train`` at the first call; later ones read what that call saved in ``folder``."""
    if not is_written(spark, folder):
        seen = unpivot_values(train, ENCODED_COLUMNS, []).where(F.col("value").isNotNull()).distinct()
        seen.write.mode("append").parquet(folder)
    # A first run that was stopped while it wrote may have left some values, which then occur twice.
    return spark.read.parquet(folder).distinct()


def run_unseen_flags(
    spark: SparkSession, train: DataFrame, source: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Flag every score file that has arrived against the values that ``train`` held at the first run."""
    seen = saved_seen_values(spark, train, f"{checkpoint.rstrip('/')}-seen-values")
    flags = unseen_flags(file_stream(spark, source, SURVEY_SCHEMA, files_per_batch), seen)
    run_available(flags.writeStream.format("parquet").option("path", output), checkpoint)


def flagged_rows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(KEY, "received_at", "n_unseen", "unseen_columns")


def _unseen_flags_sql() -> str:
    seen = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM income_train WHERE {c} IS NOT NULL"
        for c in ENCODED_COLUMNS
    )
    flags = [
        f"(s.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seen WHERE column_name = '{c}' "
        f"AND value = CAST(s.{c} AS VARCHAR)))"
        for c in ENCODED_COLUMNS
    ]
    names = ", ".join(f"CASE WHEN {f} THEN '{c}' END" for f, c in zip(flags, ENCODED_COLUMNS))
    count = " + ".join(f"CAST({f} AS INTEGER)" for f in flags)
    return f"""
WITH seen AS ({seen})
SELECT s.instance, s.received_at, CAST({count} AS INTEGER) AS n_unseen,
       list_filter([{names}], lambda x: x IS NOT NULL) AS unseen_columns
FROM income_score s
"""


UNSEEN_FLAGS_SQL = _unseen_flags_sql()
