"""Row-level operators: splits, stacking, label filters and gap-free numbering."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnwise.functions.hashing import bucket_of, unit_hash
from earnwise.schema import KEY, LABEL
from earnwise.session import cut_lineage, release
from earnwise.sources.survey import tagged_union


def train_validation_split(df: DataFrame, seed: int = 42, fraction: float = 0.25, key: str = KEY) -> DataFrame:
    """Add ``part``: ``validation`` for about ``fraction`` of the keys, ``fit`` for the rest.

    The side depends only on the seed and the key, so rows of one key stay together and reruns,
    row order and partitioning never change the split.
    """
    return df.withColumn(
        "part", F.when(unit_hash(key, seed) < F.lit(fraction), F.lit("validation")).otherwise(F.lit("fit"))
    )


def assign_folds(df: DataFrame, folds: int = 3, seed: int | str = "folds-42", key: str = KEY) -> DataFrame:
    """Add ``fold`` 1..``folds`` by a hash of the key; rows of one key share a fold."""
    return df.withColumn("fold", bucket_of(key, seed, folds))


def union_train_score(train: DataFrame, score: DataFrame) -> DataFrame:
    """Both tables stacked, repeats kept, with ``origin`` train or score."""
    return tagged_union(train, score)


def filter_positive_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is above 0; null, zero and negative labels are dropped."""
    return df.where(F.col(label) > F.lit(0))


def sort_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows in ascending key order, missing keys last (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).asc_nulls_last())


# Rows that one task sorts and numbers.
ROWS_PER_BUCKET = 250_000
# Bits in which monotonically_increasing_id counts the rows of a partition.
PLACE_BITS = 33


def number_rows(df: DataFrame, key: str = KEY, out: str = "row_id", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 1..N in ascending ``key`` order (null last), without gaps, over the whole table.

    A single ordered window would number the whole table in one task. Instead the rows are written once,
    range-partitioned, sorted within their partition and written with their place in it; the rows of the
    partitions before are then added to each place. Rows are told apart by where they stood in the input, so a
    hot key, or a row repeated any number of times, is spread over several partitions. Rows with equal keys
    may take any order among themselves.
    """
    staged = cut_lineage(df.withColumn("__stood", F.monotonically_increasing_id()), "unnumbered")
    order = [F.col(key).asc_nulls_last(), F.col("__stood")]
    ranges = staged.repartitionByRange(max(1, math.ceil(staged.count() / rows_per_bucket)), *order)
    # The upper bits of a place are the number of the partition.
    placed = ranges.sortWithinPartitions(*order).drop("__stood").withColumn("__place", F.monotonically_increasing_id())
    placed = cut_lineage(placed, "in-order")
    release(staged)
    part = F.shiftright("__place", PLACE_BITS)
    before, table = 0, []
    for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        table.append((r["part"], before + 1))
        before += r["n"]
    # One row for each partition.
    starts = F.broadcast(df.sparkSession.createDataFrame(table, "__part long, __start long"))
    within = F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(starts, part == F.col("__part")).select(*df.columns, (F.col("__start") + within).alias(out))


TRAIN_VALIDATION_SPLIT_SQL = """
SELECT instance, received_at,
       CASE WHEN (('0x' || substr(md5('42:' || CAST(instance AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.25
            THEN 'validation' ELSE 'fit' END AS part
FROM income_train
"""

NUMBER_ROWS_SQL = """
SELECT instance, row_number() OVER (ORDER BY instance) AS row_id FROM income_score
"""

FILTER_POSITIVE_LABEL_SQL = "SELECT * FROM income_train WHERE income > 0"

UNION_TRAIN_SCORE_SQL = """
SELECT 'train' AS origin, * FROM income_train
UNION ALL
SELECT 'score' AS origin, * FROM income_score
"""
