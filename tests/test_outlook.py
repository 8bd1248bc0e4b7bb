"""Audits, blends and ranges on the survey tables, the history of deliveries, and models cut to their first trees."""

import math
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from earnwise.operators import history
from earnwise.plans import models, presets
from earnwise.sources.survey import read_pair, read_train
from tests.helpers import duck, people, same_rows

QUICK = models.TreeSettings(rounds=4, depth=3)


@pytest.fixture(scope="module")
def clean_train(spark, small):
    train, score = read_pair(spark, small)
    return presets.clean_holdout(train, score).rows.where("origin = 'train'").persist()


def test_a_cut_model_is_the_fit_of_fewer_rounds(spark, small, tmp_path):
    parts = models.holdout_parts(spark, small)
    whole, few = (models.gbt(models.replace(QUICK, rounds=n)).fit(parts.fit) for n in (7, 3))
    cut = models.first_trees(whole, 3)
    cut.write().save(str(tmp_path / "cut"))
    expected = [r.prediction for r in few.transform(parts.validation).collect()]
    for model in (cut, GBTRegressionModel.load(str(tmp_path / "cut"))):
        assert model.getNumTrees == 3
        assert [r.prediction for r in model.transform(parts.validation).collect()] == expected


def test_forest_predicts_within_the_labels_and_beats_the_mean(spark, small):
    parts = models.holdout_parts(spark, small)
    low, high, mean = parts.fit.agg(F.min("income"), F.max("income"), F.avg("income")).first()
    rows = models.forest_validation_predict(parts, QUICK, trees=10).toPandas()
    assert rows.prediction.between(low, high).all()
    assert (rows.income - rows.prediction).abs().mean() < (rows.income - mean).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_sql_and_can_be_extended(spark, data_dir, tmp_path, folder):
    folder = os.path.join(data_dir, folder)
    whole = history.record_history_job(spark, folder, output=str(tmp_path / "whole")).toPandas()
    assert same_rows(whole, duck(folder).execute(history.RECORD_HISTORY_SQL).df()) is None
    train = read_train(spark, folder)
    some = F.pmod(F.xxhash64(*train.columns), F.lit(3)) == 0
    built = history.extend_history(history.record_history(train.where(~some)), train.where(some))
    assert same_rows(built.toPandas(), whole) is None


def test_history_of_one_person(spark):
    days = [1, 1, 4, 9, 9]
    rows = people(spark, [{"instance": 1, "income": float(i // 2), "received_at": datetime(2019, 9, d)} for i, d in enumerate(days)])
    found = {(r.valid_from.day, r.income): (r.copies, r.valid_to and r.valid_to.day, r.conflict) for r in history.record_history(rows).collect()}
    assert found == {(1, 0.0): (2, 4, False), (4, 1.0): (1, 9, False), (9, 1.0): (1, None, True), (9, 2.0): (1, None, True)}
