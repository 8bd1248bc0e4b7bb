"""Laws of the model diagnostics, of early stopping in growing blocks and of predictions for raw lines."""

import math

import pytest
from pyspark.sql import functions as F

from earnwise.plans import ingest, models
from earnwise.schema import ENCODED_COLUMNS
from earnwise.sources.survey import read_lines
from tests.helpers import people

QUICK = models.TreeSettings(rounds=4, depth=3)


@pytest.fixture(scope="module")
def parts(spark, small):
    return models.holdout_parts(spark, small, ENCODED_COLUMNS)


def test_early_stopping_grows_few_trees_and_matches_a_full_fit(parts):
    settings = models.TreeSettings(rounds=3000, depth=3, rate=0.5)
    es = models.fit_with_early_stopping(parts, settings, patience=3)
    assert es.stopped_early and es.last_limit < 100
    full = models.gbt(models.replace(settings, rounds=es.last_limit + 5)).fit(parts.fit)
    curve = full.evaluateEachIteration(parts.validation, "absolute")
    assert models.patience_stop(list(curve), 3) == (es.rounds_grown, es.best_round, True)


def test_every_readable_score_line_is_predicted_once(spark, small, tmp_path):
    got = ingest.csv_to_predictions_job(spark, small, str(tmp_path / "out"), QUICK, patience=2)
    lines = ingest.ingest_lines(read_lines(spark, small)).accepted.where(F.col("kind") == "score")
    place = ["file_name", "line_no"]
    assert sorted(got.select(*place).collect()) == sorted(lines.select(*place).collect())
    assert got.where(F.col("income").isNull() | F.isnan("income")).isEmpty()


def test_fitting_without_any_income_fails(spark):
    rows = people(spark, [{"age": 30}, {"age": 40}])
    with pytest.raises(ValueError, match="no train row has an income"):
        models.holdout_predict(rows, rows, QUICK, patience=2)
