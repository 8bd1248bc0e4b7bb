"""Stream jobs stopped and restarted between arrivals end with the batch jobs' results."""

import math
import os

from pyspark.sql import functions as F

from earnwise.operators import dedupe, encoding
from earnwise.sources.csv_lines import ingest_lines
from earnwise.sources.survey import read_interviews, read_lines, read_pair, read_train
from earnwise.streaming import dedupe as sdedupe
from earnwise.streaming import ingest as singest
from earnwise.streaming import lookups as slookups
from earnwise.streaming import monitor as smonitor
from earnwise.streaming import overdue as soverdue
from tests.helpers import duck, same_rows


def _arrive_in_two_legs(df, order_col, folder, run):
    """Append the earlier half, run, append the rest, run twice (the last run finds nothing new)."""
    cut = df.agg(F.percentile_approx(F.col(order_col).cast("double"), 0.5)).first()[0]
    early = F.col(order_col).cast("double") <= F.lit(cut)
    source = os.path.join(folder, "source")
    checkpoint = os.path.join(folder, "checkpoint")
    df.where(early).repartition(2).write.mode("append").parquet(source)
    run(source, checkpoint)
    df.where(~early).repartition(2).write.mode("append").parquet(source)
    run(source, checkpoint)
    run(source, checkpoint)


def test_stream_group_means_equal_batch(spark, small, tmp_path):
    train = read_train(spark, small)
    out = str(tmp_path / "out")
    _arrive_in_two_legs(train, "received_at", str(tmp_path), lambda s, c: slookups.run_group_means(spark, s, out, c))
    got = slookups.current_lookup(spark, out).toPandas()
    want = encoding.group_mean(train).toPandas()
    assert same_rows(got, want) is None


def test_stream_drops_late_repeats(spark, small, tmp_path):
    train = read_train(spark, small)
    out = str(tmp_path / "out")
    _arrive_in_two_legs(train, "received_at", str(tmp_path), lambda s, c: sdedupe.run_drop_repeated_keys(spark, s, out, c))
    got = sdedupe.current_rows(spark, out).toPandas()
    want = dedupe.drop_repeated_keys(train).toPandas()
    assert same_rows(got, want) is None


def test_stream_ingest_equals_batch(spark, small, tmp_path):
    lines = read_lines(spark, small)
    out = str(tmp_path / "out")
    # Files must arrive whole, so the legs are cut by file name.
    src = str(tmp_path / "files")
    cp = str(tmp_path / "cp")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = names[: len(names) // 2]
    lines.where(F.col("file_name").isin(half)).repartition(1).write.mode("append").parquet(src)
    singest.run_csv_ingest(spark, src, out, cp)
    lines.where(~F.col("file_name").isin(half)).repartition(1).write.mode("append").parquet(src)
    singest.run_csv_ingest(spark, src, out, cp)
    singest.run_csv_ingest(spark, src, out, cp)
    batch = ingest_lines(lines)
    assert same_rows(singest.ingested_rows(spark, out).toPandas(), batch.accepted.toPandas()) is None
    assert same_rows(singest.quarantined_lines(spark, out).toPandas(), batch.rejected.toPandas()) is None


def test_overdue_alerts_are_raised_and_completed(spark, small, tmp_path):
    records, interviews = read_train(spark, small), read_interviews(spark, small)
    asked, loaded, out, cp = (str(tmp_path / x) for x in ("interviews", "records", "out", "cp"))
    want = duck(small).execute(soverdue.OVERDUE_RECORDS_SQL).df()
    # All interviews arrive at once; the first run ends just before the last overdue record comes.
    early = F.coalesce(F.col("received_at") < F.lit(want["received_at"].max().to_pydatetime()), F.lit(True))
    interviews.write.parquet(asked)
    records.where(early).write.mode("append").parquet(loaded)
    soverdue.run_overdue_records(spark, asked, loaded, out, cp)
    first = {r.instance: r for r in soverdue.overdue_records(spark, out).collect()}
    assert first and all(r.received_at is None or r.received_at > r.deadline for r in first.values())
    records.where(~early).repartition(2).write.mode("append").parquet(loaded)
    for _ in range(2):
        soverdue.run_overdue_records(spark, asked, loaded, out, cp)
    got = soverdue.overdue_records(spark, out)
    assert same_rows(got.toPandas(), want) is None
    completed = {r.instance for r in got.collect() if r.received_at is not None}
    assert first.keys() <= {r.instance for r in got.collect()}
    assert any(r.received_at is None and k in completed for k, r in first.items())


def test_seen_values_are_read_once(spark, small, tmp_path):
    train, score = read_pair(spark, small)
    source, out, cp = (str(tmp_path / x) for x in ("source", "out", "cp"))
    score.write.parquet(source)
    smonitor.run_unseen_flags(spark, train, source, out, cp)
    score.withColumn("instance", -F.col("instance")).write.mode("append").parquet(source)
    # Values that the train table lost since then still count as seen.
    smonitor.run_unseen_flags(spark, train.limit(0), source, out, cp)
    flags = smonitor.flagged_rows(spark, out).groupBy(F.abs("instance").alias("i"), "received_at").agg(F.count_distinct("n_unseen").alias("n"))
    assert flags.where("n > 1").isEmpty()


def test_whole_lookup_is_published_after_each_batch(spark, small, tmp_path):
    train = read_train(spark, small)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    train.repartition(3).write.parquet(source)
    slookups.run_group_means(spark, source, out, str(tmp_path / "cp"))
    sizes = [r["count"] for r in spark.read.parquet(f"{out}/lookup").groupBy("batch").count().orderBy("batch").collect()]
    assert len(sizes) >= 3 and sizes == sorted(sizes) and sizes[-1] == encoding.group_mean(train).count()
