"""A uniform random shuffle of a table into shards of exact size.

How many rows go from each partition to each shard is drawn first: the table of these numbers follows the
multivariate hypergeometric distribution, as for cards that are shuffled as a whole and then dealt out. Every
partition then deals its rows by a random order of its own, the rows are exchanged, and each shard is put in
random order. No task has to know the rows of another one.

The numbers are drawn along a binary tree over the partitions: each node divides its share of every shard
between its two halves. A node's draw depends on the seed and the node alone, so any task can repeat the
draws on the way to its partition, and no task or driver holds the whole table of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.session import cut_lineage

SHARDS, SEED = 40, 17
# Bytes of text that are sorted together; larger shards are split.
BLOCK_BYTES = 32 << 20
# Sizes up to which numpy draws hypergeometric numbers.
NUMPY_LIMIT = 10**9


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good, where ``good`` of all ``good + bad`` rows are."""
    if good + bad < NUMPY_LIMIT:
        return int(random.hypergeometric(good, bad, drawn))
    # Inversion over twelve deviations around the most likely number; what lies outside is below double precision.
    total = good + bad
    deviation = np.sqrt(drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1)))
    mode = (drawn + 1) * (good + 1) // (total + 2)
    reach = int(12 * deviation) + 12
    k = np.arange(max(0, drawn - bad, mode - reach), min(good, drawn, mode + reach) + 1)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[:-1] + 1) - np.log(bad - drawn + k[:-1] + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(sums, random.random() * sums[-1], side="right").clip(0, len(k) - 1)])


def rows_to_shards(counts: np.ndarray, sizes: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows of ``partition`` go to each shard; over all partitions, shard i gets ``sizes[i]`` rows."""
    before = np.concatenate(([0], np.cumsum(counts)))
    low, high, left = 0, len(counts), np.array(sizes, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng((seed, low, high))
        first, rest = int(before[middle] - before[low]), int(before[high] - before[low])
        part = np.zeros_like(left)
        for i, size in enumerate(left.tolist()):
            part[i] = hypergeometric(random, size, rest - size, first)
            first, rest = first - int(part[i]), rest - size
        low, high, left = (low, middle, part) if partition < middle else (middle, high, left - part)
    return left


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Every order of the rows is equally likely, and the shards' row counts differ by one at most. Columns of
    ``docs`` named shard or slot are replaced. Null, empty and repeated rows are rows like any other. The
    result is the same however often a task is repeated, but another run over the same table may number its
    partitions otherwise. An empty table stays empty. ``text`` names the column by whose length large shards are
    split for sorting.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # Partitions and places are written with the rows, so that a task that runs again sees the same ones.
    row = F.struct(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    staged = cut_lineage(docs.select(F.struct(*columns).alias("row"), row.alias("at"), F.octet_length(text).alias("bytes")), "unshuffled")
    parts = staged.groupBy("at.part").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).orderBy("part").collect()
    counts, number = np.array([p["n"] for p in parts], np.int64), {p["part"]: i for i, p in enumerate(parts)}
    total = int(counts.sum())
    sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    blocks = sum(p["bytes"] or 0 for p in parts) // (shards * BLOCK_BYTES) + 1

    @F.pandas_udf("int")
    def shard_of(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        dealt: dict[int, np.ndarray] = {}
        for part, place in rows:
            out = np.empty(len(part), np.int32)
            for p in part.unique():
                if p not in dealt:
                    # The rows of a partition come together, so one partition is kept at a time.
                    to = np.repeat(np.arange(shards, dtype=np.int32), rows_to_shards(counts, sizes, number[p], seed))
                    dealt = {p: np.random.default_rng((seed, number[p])).permutation(to)}
                at = (part == p).to_numpy()
                out[at] = dealt[p][place[at]]
            yield pd.Series(out)

    # A random key orders each shard; ranges of the key are sorted apart.
    key = F.xxhash64(F.lit(seed), "at.part", "at.place")
    keyed = staged.withColumns({"shard": shard_of("at.part", "at.place"), "key": key})
    keyed = keyed.withColumn("block", F.floor((F.shiftrightunsigned("key", 33) * blocks) / F.lit(1 << 31)).cast("int"))
    held = keyed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = held.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "at")) - 1
    placed = keyed.withColumn("within", within).join(starts, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("within")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after a shuffle into 40 shards of equally many rows."""
    placed = shuffle_into_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
