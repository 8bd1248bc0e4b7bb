"""Running mean income per category value, kept current while train rows arrive.

A streaming aggregation keeps the sum and count of income per ``(column_name, value)`` in the
state store. After each micro-batch the whole updated lookup is published under
``lookup/batch=<id>``; readers take the newest one. Every arriving row counts, repeats included,
so the final lookup equals the batch group means over the same rows, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.operators.encoding import unpivot_values
from earnwise.schema import ENCODED_COLUMNS, LABEL, SURVEY_SCHEMA
from earnwise.streaming.common import file_stream, per_batch_writer, run_available


def running_sums(stream: DataFrame, columns: list[str] = ENCODED_COLUMNS, label: str = LABEL) -> DataFrame:
    long = unpivot_values(stream.where(F.col(label).isNotNull()), columns, [label]).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.sum(label).alias("income_sum"), F.count(F.lit(1)).alias("n")
    )


def run_group_means(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold every train file that has arrived into the running sums and publish the lookup."""
    sums = running_sums(file_stream(spark, source, SURVEY_SCHEMA, files_per_batch))
    run_available(sums.writeStream.outputMode("complete").foreachBatch(per_batch_writer(f"{output}/lookup")), checkpoint)


def current_lookup(spark: SparkSession, output: str) -> DataFrame:
    """The lookup as last published: column_name, value, mean_income, n."""
    published = spark.read.parquet(f"{output}/lookup")
    newest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == newest).select("column_name", "value", (F.col("income_sum") / F.col("n")).alias("mean_income"), "n")
