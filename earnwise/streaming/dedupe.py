"""Dropping every row of a repeated instance while train rows arrive, copies days late included.

The state store keeps, per instance, how many rows have arrived and one of them. After each
micro-batch the instances whose state changed are appended to a change log. An instance is
released while it has exactly one row and withdrawn when a copy arrives; the current table is the
newest change per instance with a count of one. The state grows with the number of distinct
instances; no watermark bounds it, because a copy may arrive at any later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.schema import KEY, SURVEY_COLUMNS, SURVEY_SCHEMA
from earnwise.streaming.common import file_stream, per_batch_writer, run_available

_OTHERS = [c for c in SURVEY_COLUMNS if c != KEY]


def key_state(stream: DataFrame) -> DataFrame:
    return stream.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.any_value(F.struct(*_OTHERS)).alias("row"))


def run_drop_repeated_keys(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold every arrived train file into the per-instance state and log the changed instances."""
    state = key_state(file_stream(spark, source, SURVEY_SCHEMA, files_per_batch))
    run_available(state.writeStream.outputMode("update").foreachBatch(per_batch_writer(f"{output}/changes")), checkpoint)


def current_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows of instances seen exactly once so far, all 18 columns."""
    changes = spark.read.parquet(f"{output}/changes")
    newest = changes.groupBy(KEY).agg(F.max_by(F.struct("n", "row"), "batch").alias("s"))
    return newest.where(F.col("s.n") == 1).select(KEY, *[F.col(f"s.row.{c}").alias(c) for c in _OTHERS])
