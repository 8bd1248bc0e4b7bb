"""Jobs that report on a folder of survey tables: category spellings, steadiness, drift, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnwise.operators import arrivals, categories
from earnwise.sources.survey import read_interviews, read_pair, read_train


def category_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category values of both tables that differ only in case or outer blanks, with one suggestion."""
    return categories.category_spellings(*read_pair(spark, folder))


def encoding_stability_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much each category value's mean income varies between three folds of the train table."""
    return categories.encoding_stability(read_train(spark, folder))


def feature_drift_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category shares per month of loading in train against score."""
    return categories.feature_drift_by_month(*read_pair(spark, folder))


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of loading, how many train rows came late after their interview, and how late."""
    return arrivals.late_arrival_report(read_train(spark, folder), read_interviews(spark, folder))
