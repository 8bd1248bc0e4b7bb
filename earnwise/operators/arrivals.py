"""How late records arrive after their interview, for choosing how long a stream must wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnwise.functions.times import utc_day
from earnwise.schema import KEY
from earnwise.session import cut_lineage

LATE_AFTER_SECONDS = 3600
MICROS = 1_000_000


def late_arrival_report(
    train: DataFrame, interviews: DataFrame, late_after: int = LATE_AFTER_SECONDS, percent: int = 95
) -> DataFrame:
    """Per UTC day of loading: rows, rows without a known interview time, late rows, and over the late
    ones the delay that ``percent`` percent of them do not exceed and the longest delay, in seconds.

    Rows are first counted by day and delay. The percentile is then found exactly in two steps, by whole
    second and within the second that holds it, so no task sorts more than a day's distinct seconds or a
    second's distinct microseconds.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("interviewed_at")
    counts = cut_lineage(
        train.select(KEY, "received_at")
        .join(interviews.select(KEY, "interviewed_at"), KEY, "left")
        .select(
            utc_day("received_at").alias("day"),
            F.col("interviewed_at").isNull().alias("unknown"),
            F.when(delay > F.lit(late_after * MICROS), delay).alias("delay"),
        )
        .groupBy("day", "unknown", "delay")
        .agg(F.count(F.lit(1)).alias("n")),
        "delays",
    )
    days = counts.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("unknown"), F.col("n")).otherwise(0)).alias("unknown_rows"),
        F.sum(F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)).alias("late_rows"),
        (F.max("delay") / F.lit(float(MICROS))).alias("max_delay"),
    )
    late = counts.where(F.col("delay").isNotNull()).withColumn("second", F.floor(F.col("delay") / F.lit(MICROS)))
    by_second = late.groupBy("day", "second").agg(F.sum("n").alias("n"))
    # The first second at which enough of the day's late rows have arrived, and how many came before it.
    up_to = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = by_second.withColumn("upto", F.sum("n").over(up_to)).join(days.select("day", "late_rows"), "day")
    wanted = F.col("late_rows") * F.lit(percent)
    holding = reached.where(
        (F.col("upto") * 100 >= wanted) & ((F.col("upto") - F.col("n")) * 100 < wanted)
    ).select("day", "second", "late_rows", (F.col("upto") - F.col("n")).alias("before"))
    within = Window.partitionBy("day", "second").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        late.join(holding, ["day", "second"])
        .withColumn("upto", F.col("before") + F.sum("n").over(within))
        .where(F.col("upto") * 100 >= wanted)
        .groupBy("day")
        .agg((F.min("delay") / F.lit(float(MICROS))).alias(f"p{percent}_delay"))
    )
    return days.join(cut, "day", "left").select(
        "day", "rows", "unknown_rows", "late_rows", f"p{percent}_delay", "max_delay"
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (
  SELECT CAST(t.received_at AS DATE) AS day, i.interviewed_at IS NULL AS unknown,
         epoch_us(t.received_at) - epoch_us(i.interviewed_at) AS delay
  FROM income_train t LEFT JOIN interviews i ON t.instance = i.instance
),
late AS (
  SELECT day, delay, count(*) OVER (PARTITION BY day) AS n,
         count(*) OVER (PARTITION BY day ORDER BY delay) AS upto
  FROM d WHERE delay > {LATE_AFTER_SECONDS * MICROS}
),
p AS (SELECT day, min(delay) / 1e6 AS p95_delay FROM late WHERE upto * 100 >= 95 * n GROUP BY day)
SELECT d.day, count(*) AS rows, count(*) FILTER (unknown) AS unknown_rows,
       count(*) FILTER (delay > {LATE_AFTER_SECONDS * MICROS}) AS late_rows,
       any_value(p.p95_delay) AS p95_delay,
       max(delay) FILTER (delay > {LATE_AFTER_SECONDS * MICROS}) / 1e6 AS max_delay
FROM d LEFT JOIN p ON d.day = p.day GROUP BY d.day
"""
