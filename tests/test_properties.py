"""Laws of the jobs that have no SQL statement, checked against brute force on small tables."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from earnwise.plans import batch, ingest, models
from earnwise.sources.survey import read_pair, read_train
from tests.helpers import duck, same_rows


def test_quantile_ranks_within_one_percent(spark, small):
    got = batch.approx_label_quantiles_job(spark, small).toPandas()
    train = read_train(spark, small).toPandas()
    for col, group in got.groupby("column_name"):
        values = train[col].dropna().astype(float).sort_values().to_numpy()
        n = len(values)
        assert list(group.sort_values("q")["value"]) == sorted(group["value"])
        for q, v in zip(group["q"], group["value"]):
            lo, hi = (values < v).sum(), (values <= v).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (col, q, v)


def test_column_profile_counts(spark, small):
    got = batch.column_profile_job(spark, small).toPandas()
    con = duck(small)
    for r in got.itertuples():
        non_null, rows = con.execute(f"SELECT count({r.column_name}), count(*) FROM {r.table_name}").fetchone()
        assert (r.non_null, r.row_count) == (non_null, rows)
    assert set(got["data_type"]) == {"bigint", "double", "string", "timestamp"}
    assert list(got[got.table_name == "income_train"]["position"]) == list(range(1, 19))


def test_select_by_type(spark, small):
    got = batch.select_by_type_job(spark, small).toPandas()
    assert len(got) == 15 and list(got["position"]) == list(range(1, 16))
    kinds = dict(zip(got["column_name"], got["kind"]))
    assert kinds["work_experience"] == "numeric" and kinds["extra_income"] == "numeric" and kinds["gender"] == "text"


def test_ingest_partitions_every_line(spark, small):
    from earnwise.sources.survey import read_lines

    lines = read_lines(spark, small)
    accepted = ingest.csv_ingest_job(spark, small).count()
    rejected = ingest.csv_bad_lines_job(spark, small).count()
    headers = ingest.csv_header_check_job(spark, small).where("valid").count()
    assert accepted + rejected + headers == lines.count()


def test_grid_search_chooses_one_lowest(spark, small):
    from earnwise.sources.survey import read_grid

    parts = models.holdout_parts(spark, small)
    got = models.depth_grid_search(parts, read_grid(spark, small), rounds=2).toPandas()
    assert got["chosen"].sum() == 1
    best = got.sort_values(["validation_mae", "candidate"]).iloc[0]
    assert bool(best["chosen"]) and pd.notna(best["cv_mae_mean"])
    assert got[~got["chosen"]]["cv_mae_mean"].isna().all()


def test_cross_validation_covers_fit_part(spark, small):
    parts = models.holdout_parts(spark, small)
    got = models.cross_validate(parts, models.TreeSettings(rounds=3, depth=3)).toPandas()
    n = parts.fit.count()
    assert all(got["n_fit"] + got["n_eval"] == n)
    assert math.isclose(got["mae_mean"].iloc[0], got["mae"].mean(), rel_tol=1e-12)


def test_train_income_drives_encoding_not_score_income(spark, small):
    train, score = read_pair(spark, small)
    noisy = score.withColumn("income", F.lit(123.0))
    from earnwise.operators import encoding

    a = encoding.target_encode_apply(train, score).toPandas()
    b = encoding.target_encode_apply(train, noisy).toPandas()
    assert same_rows(a, b) is None


def test_command_line_writes_a_job_result(spark, small, tmp_path):
    from earnwise.__main__ import main

    out = str(tmp_path / "group_mean")
    assert main(["group_mean", small, out]) == 0
    assert spark.read.parquet(out).count() == batch.group_mean_job(spark, small).count()


def test_suffix_cast_fails_before_any_row_is_returned(spark, small):
    with pytest.raises(ValueError, match="extra_income"):
        batch.drop_suffix_cast_job(spark, small)
