"""Alerts for interviews whose record has not been loaded in time, completed when the record comes.

Interviews and records arrive as two streams. The state store keeps, per instance, when the interview ended
and when its first and latest records were loaded; after each micro-batch the instances that it touched are
appended to a change log. The latest load time in the log is the clock: an alert is raised once the clock
reaches an interview's deadline with no record loaded by then, so nothing depends on the order of arrival or
on restarts. The state has an entry for each instance and no watermark, since a record may come at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.schema import KEY, SURVEY_SCHEMA
from earnwise.sources.survey import INTERVIEWS_SCHEMA
from earnwise.streaming.common import file_stream, per_batch_writer, run_available

HOURS_ALLOWED = 168


def run_overdue_records(
    spark: SparkSession, interviews: str, records: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Fold the interview and record files that have arrived into the state and log the changed instances."""
    asked = file_stream(spark, interviews, INTERVIEWS_SCHEMA, files_per_batch)
    loaded = file_stream(spark, records, SURVEY_SCHEMA, files_per_batch).select(KEY, "received_at")
    state = asked.unionByName(loaded, allowMissingColumns=True).groupBy(KEY).agg(
        F.min("interviewed_at").alias("interviewed_at"),
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    run_available(state.writeStream.outputMode("update").foreachBatch(per_batch_writer(f"{output}/changes")), checkpoint)


def overdue_records(spark: SparkSession, output: str, hours_allowed: int = HOURS_ALLOWED) -> DataFrame:
    """The alerts raised so far: instance, interviewed_at, deadline, and received_at once the record has come."""
    changes = spark.read.parquet(f"{output}/changes")
    clock = changes.agg(F.max("last_received_at")).first()[0]
    newest = changes.groupBy(KEY).agg(F.max_by(F.struct("interviewed_at", "received_at"), "batch").alias("s")).select(KEY, "s.*")
    deadline = F.col("interviewed_at") + F.make_dt_interval(hours=F.lit(hours_allowed))
    alerts = newest.withColumn("deadline", deadline).where(F.col("deadline") <= F.lit(clock).cast("timestamp"))
    late = F.col("received_at").isNull() | (F.col("received_at") > F.col("deadline"))
    return alerts.where(late).select(KEY, "interviewed_at", "deadline", "received_at")


OVERDUE_RECORDS_SQL = f"""
WITH loaded AS (SELECT instance, min(received_at) AS received_at FROM income_train GROUP BY instance),
asked AS (
    SELECT instance, min(interviewed_at) AS interviewed_at, min(interviewed_at) + INTERVAL {HOURS_ALLOWED} HOUR AS deadline
    FROM interviews GROUP BY instance
)
SELECT instance, interviewed_at, deadline, received_at
FROM asked LEFT JOIN loaded USING (instance)
WHERE deadline <= (SELECT max(received_at) FROM income_train) AND (received_at IS NULL OR received_at > deadline)
"""
