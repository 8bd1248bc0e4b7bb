"""Streaming ingest of survey files: each arriving file is checked, split, typed and appended.

Files arrive whole (a file's lines are never split across micro-batches), so the header check of
the batch job applies per micro-batch. Each micro-batch appends its typed train and score rows and
its rejected lines under ``batch=<id>``, partitioned by outcome; a replayed batch replaces its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwise.sources.csv_lines import ingest_lines, read_accepted, read_quarantine, write_ingested
from earnwise.sources.survey import LINES_SCHEMA
from earnwise.streaming.common import file_stream, run_available


def run_csv_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Ingest every file that has arrived in ``source`` since the last run."""

    def each_batch(lines: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces the folder this job wrote for it before.
        write_ingested(ingest_lines(lines), f"{output}/batch={batch_id}", mode="overwrite")

    stream = file_stream(spark, source, LINES_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(each_batch), checkpoint)


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """All rows accepted so far."""
    return read_accepted(spark, output)


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """All lines rejected so far."""
    return read_quarantine(spark, output)
