"""Readers for the survey tables stored as Parquet.

Tables are read with an explicit schema, so a file with a drifted type fails at the scan instead of
deep inside a job, and Spark prunes columns and pushes filters into the Parquet reader. Tables are
read as they are stored, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earnwise.schema import (
    GRID_TABLE,
    INTERVIEWS_TABLE,
    LINES_TABLE,
    ORIGIN,
    SCORE_TABLE,
    SURVEY_SCHEMA,
    TRAIN_TABLE,
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

INTERVIEWS_SCHEMA = T.StructType(
    [T.StructField("instance", T.LongType()), T.StructField("interviewed_at", T.TimestampType())]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("candidate", T.LongType()),
        T.StructField("depth", T.LongType()),
        T.StructField("learning_rate", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled survey rows."""
    return spark.read.schema(SURVEY_SCHEMA).parquet(table_path(folder, TRAIN_TABLE))


def read_score(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows whose income is to be predicted."""
    return spark.read.schema(SURVEY_SCHEMA).parquet(table_path(folder, SCORE_TABLE))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey file lines: (file_name, line_no, line)."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(folder, LINES_TABLE))


def read_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """When each person was interviewed: (instance, interviewed_at), one row per instance."""
    return spark.read.schema(INTERVIEWS_SCHEMA).parquet(table_path(folder, INTERVIEWS_TABLE))


def read_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Tuning candidates: (candidate, depth, learning_rate)."""
    return spark.read.schema(GRID_SCHEMA).parquet(table_path(folder, GRID_TABLE))


def read_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_train(spark, folder), read_score(spark, folder)


def tag(df: DataFrame, origin: str) -> DataFrame:
    """Prefix a frame with a constant ``origin`` column."""
    return df.select(F.lit(origin).alias(ORIGIN), *df.columns)


def tagged_union(train: DataFrame, score: DataFrame) -> DataFrame:
    """Stack train and score rows, keeping repeats, with ``origin`` telling them apart."""
    return tag(train, "train").unionByName(tag(score, "score"))
