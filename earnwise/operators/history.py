"""The history of every person's deliveries, with the time span in which each one was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.schema import KEY, SURVEY_COLUMNS
from earnwise.session import scratch_folder
from earnwise.sources.survey import read_train

ARRIVED = "received_at"
RECORD = [c for c in SURVEY_COLUMNS if c != ARRIVED]


def record_history(deliveries: DataFrame) -> DataFrame:
    """One row for each distinct delivery: the record, ``copies``, ``valid_from``, ``valid_to`` and ``conflict``.

    A delivery is valid from its load time until the next later one of the same instance, or without end (null).
    ``conflict`` marks different records of one instance with the same load time. ``deliveries`` has the survey
    columns, and may count rows in ``copies``.
    """
    copies = F.sum("copies") if "copies" in deliveries.columns else F.count(F.lit(1))
    rows = deliveries.groupBy(*RECORD, ARRIVED).agg(copies.alias("copies"))
    # An instance with very many deliveries is ordered day by day; only its first ones of each day are ordered as a whole.
    day = F.to_date(ARRIVED).alias("day")
    times = deliveries.groupBy(KEY, ARRIVED, day).agg(F.lit(1).alias("one")).drop("one")
    next_day = F.lead("first").over(Window.partitionBy(KEY).orderBy("day"))
    days = times.groupBy(KEY, "day").agg(F.min(ARRIVED).alias("first")).withColumn("next_day", next_day)
    later = F.lead(ARRIVED).over(Window.partitionBy(KEY, "day").orderBy(ARRIVED))
    spans = times.withColumn("later", later).join(days, [KEY, "day"]).select(KEY, ARRIVED, F.coalesce("later", "next_day").alias("valid_to"))
    # The join has already brought the rows of one instance and load time together, so counting them moves nothing.
    conflict = F.count(F.lit(1)).over(Window.partitionBy(KEY, ARRIVED)) > 1
    return rows.join(spans, [KEY, ARRIVED]).select(
        *RECORD, "copies", F.col(ARRIVED).alias("valid_from"), "valid_to", conflict.alias("conflict")
    )


def extend_history(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``history`` with more deliveries added, in any order: the same rows as if it were built anew.

    Only instances that the deliveries name are worked out again.
    """
    named = deliveries.select(KEY).distinct()
    known = history.join(named, KEY, "left_semi").withColumnRenamed("valid_from", ARRIVED).select(*RECORD, ARRIVED, "copies")
    again = record_history(known.unionByName(deliveries.select(*RECORD, ARRIVED, F.lit(1).cast("long").alias("copies"))))
    return history.join(named, KEY, "left_anti").select(*again.columns).unionByName(again)


def record_history_job(spark: SparkSession, folder: str, stored: str | None = None, output: str | None = None) -> DataFrame:
    """The train table's history, written to ``output``; with ``stored`` its rows are added to that history."""
    train = read_train(spark, folder)
    history = extend_history(spark.read.parquet(stored), train) if stored else record_history(train)
    output = output or scratch_folder(spark, "history")
    history.write.parquet(output)
    return spark.read.parquet(output)


_RECORD_LIST = ", ".join(RECORD)

RECORD_HISTORY_SQL = f"""
WITH rows AS (SELECT {_RECORD_LIST}, received_at, count(*) AS copies FROM income_train GROUP BY ALL)
SELECT {_RECORD_LIST}, copies, received_at AS valid_from,
       (SELECT min(t.received_at) FROM income_train t WHERE t.instance = r.instance AND t.received_at > r.received_at) AS valid_to,
       count(*) OVER (PARTITION BY instance, received_at) > 1 AS conflict
FROM rows r
"""
