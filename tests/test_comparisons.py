"""Comparisons of models, and approximate profiles against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from earnwise.operators import stats
from earnwise.plans import models
from earnwise.sources.survey import read_train

QUICK = models.TreeSettings(rounds=6, depth=4)


@pytest.fixture(scope="module")
def parts(spark, small):
    found = models.holdout_parts(spark, small, ["profession"])
    yield found
    found.release()


def test_compared_models_share_rows_and_beat_the_mean(parts):
    rows = {r.predictor: r for r in models.model_compare(parts, QUICK).collect()}
    assert rows.keys() == {"mean", "profession_mean", "boosted", "forest"}
    assert {r.n for r in rows.values()} == {parts.validation.count()}
    assert all(r.rmse >= r.mae > 0 for r in rows.values())
    assert max(rows["boosted"].mae, rows["forest"].mae) < rows["mean"].mae
    mean = parts.fit.agg(F.avg("income")).first()[0]
    errors = [abs(r.income - mean) for r in parts.validation.select("income").collect()]
    assert math.isclose(rows["mean"].mae, sum(errors) / len(errors), rel_tol=1e-9)


def test_raw_and_log_labels_score_the_same_rows(parts):
    rows = {r.variant: r for r in models.log_vs_raw_label(parts, QUICK).collect()}
    assert rows.keys() == {"raw", "log"} and rows["raw"].n == rows["log"].n == parts.validation.count()
    # An exponential is never negative.
    assert rows["log"].negative_predictions == 0
    direct = models.gbt_validation_predict(parts, QUICK).agg(F.avg(F.abs(F.col("income") - F.col("prediction")))).first()[0]
    assert math.isclose(rows["raw"].mae, direct, rel_tol=1e-9)


def test_leaked_labels_flatter_the_validation_error(spark, small):
    rows = {r.variant: r for r in models.leakage_check(spark, small, QUICK).collect()}
    assert rows.keys() == {"before_split", "after_split"}
    assert rows["before_split"].n_validation == rows["after_split"].n_validation > 0
    assert rows["before_split"].mae < rows["after_split"].mae


def test_approximate_profile_is_near_the_exact_counts(spark, small):
    train = read_train(spark, small)
    exact = train.agg(*[F.count_distinct(c).alias(c) for c in train.columns]).first()
    rows = stats.approx_column_profile({"income_train": train}).collect()
    assert sorted(r.column_name for r in rows) == sorted(train.columns)
    for r in rows:
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.1 * exact[r.column_name]
