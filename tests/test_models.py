"""Properties of the fitted models on the smallest survey tables."""

import math
import os

from pyspark.sql import functions as F

from earnwise.plans import models
from earnwise.session import training_partitions
from earnwise.sources.survey import read_pair

SMALL = models.TreeSettings(rounds=8, depth=4)


def test_boosted_trees_beat_the_mean(spark, small):
    parts = models.holdout_parts(spark, small)
    scored = models.gbt_validation_predict(parts, SMALL)
    fit_mean = parts.fit.agg(F.avg("income")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("income") - F.col("prediction")))).first()[0]
    base = parts.validation.agg(F.avg(F.abs(F.col("income") - F.lit(fit_mean)))).first()[0]
    assert mae < base
    again = models.gbt_validation_predict(parts, SMALL)
    assert {r.instance: r.prediction for r in scored.collect()} == {r.instance: r.prediction for r in again.collect()}


def test_early_stopping_keeps_best_round(spark, small):
    parts = models.holdout_parts(spark, small)
    es = models.fit_with_early_stopping(parts, models.TreeSettings(rounds=15, depth=3), patience=3)
    assert es.best_round < es.rounds_grown <= 15
    assert es.model.getNumTrees == es.best_round + 1
    curve = es.model.evaluateEachIteration(parts.validation, "absolute")
    assert math.isclose(curve[-1], es.best_validation_mae, rel_tol=1e-9)


def test_learning_curve_laws(spark, small):
    parts = models.holdout_parts(spark, small)
    curve = models.learning_curve(parts, models.TreeSettings(rounds=6, depth=3), period=2).collect()
    by_split = {}
    for r in curve:
        assert r.rmse >= r.mae >= 0
        by_split.setdefault(r.split, []).append(r.iteration)
    assert by_split["learn"] == by_split["test"] == [0, 2, 4, 5]
    learn = {r.iteration: r.mae for r in curve if r.split == "learn"}
    assert learn[5] < learn[0]


def test_subsampled_boosting_repeats_with_the_same_seed(spark, small):
    parts = models.holdout_parts(spark, small)
    settings = models.TreeSettings(rounds=4, depth=3, seed=11, subsample=0.8)
    a = {r.instance: r.prediction for r in models.subsampled_boosting(parts, settings).collect()}
    b = {r.instance: r.prediction for r in models.subsampled_boosting(parts, settings).collect()}
    assert a == b


def test_predictions_do_not_depend_on_row_order(spark, data_dir):
    train, score = read_pair(spark, os.path.join(data_dir, "sf0.01"))
    split = models.split_labelled(models.feature_table_holdout(models.clean_holdout(train, score).rows)).persist()
    found = []
    for rows in (split, split.repartition(5).orderBy(F.rand(3))):
        parts = models.make_parts(rows)
        assert parts.fit.count() > 10_000
        found.append({(r.instance, r.income): r.prediction for r in models.gbt_validation_predict(parts, models.TreeSettings(rounds=3, depth=4)).collect()})
    assert found[0] == found[1]


def test_training_partitions_grow_only_once_they_are_large():
    assert [training_partitions(n) for n in (0, 1, 25_000, 25_001, 187_500)] == [1, 1, 1, 2, 8]
    assert training_partitions(1_900_000) == training_partitions(19_000_000) == 24
    assert training_partitions(120_000_000) == 120
