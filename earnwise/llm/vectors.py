"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments. From the mean and deviation of each segment follows a lower bound for
the distance of two vectors, and with their norms an upper bound for their inner product. Bounds are taken
from coarse to fine, and only candidates that can still reach the best k are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 10
# Segments at each resolution, coarse to fine.
SEGMENTS = (4, 16)
# Rows of a tile: each task compares one block of queries with one block of candidates.
CANDIDATES, QUERIES = 1024, 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of rows bound inner products."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))[:-1]
    sizes = np.diff([*cuts, vectors.shape[1]])
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    spread = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, cuts, axis=1)
    return np.concatenate((means * np.sqrt(sizes), np.sqrt(spread)), axis=1)


def best_in_block(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bounds: list[np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``top`` vectors of a block; ``bounds`` are their upper bounds, coarse to fine."""
    left = np.arange(len(ids))
    if len(ids) > top:
        # The exact scores of the most promising candidates set the bar for all others.
        likely = np.argpartition(-bounds[-1], top - 1)[:top]
        bar = (vectors[likely] @ query).min()
        for bound in bounds:
            left = left[bound[left] >= bar]
    scores = vectors[left] @ query
    order = np.lexsort((ids[left], -scores))[:top]
    return ids[left][order], scores[order]


def search_block(candidates: pd.DataFrame, queries: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best ``top`` candidates of one block for every query, apart from the query's own row."""
    found = []
    if len(candidates) and len(queries):
        ids, vectors = candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(np.int64)
        asked = np.stack(queries["vector"]).astype(np.int64)
        wide, wanted = vectors.astype(float), asked.astype(float)
        # Room for rounding, far above the error of the sums.
        slack = 1 + 1e-9 * np.outer(np.linalg.norm(wanted, axis=1), np.linalg.norm(wide, axis=1))
        bounds = [segment_statistics(wanted, s) @ segment_statistics(wide, s).T + slack for s in SEGMENTS]
        for i, query in enumerate(queries["id"]):
            others = ids != query
            rows = slice(None) if others.all() else others
            best, scores = best_in_block(asked[i], ids[rows], vectors[rows], [b[i][rows] for b in bounds], top)
            found.append(pd.DataFrame({"query_id": query, "vec_id": best, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``top`` rows with the largest inner product for every query row: query_id, rank, vec_id, score.

    ``vector`` holds whole numbers. Every row with an id and a vector is a candidate, but for rows of the
    query's own id; vectors of another length than the query's are not compared. Ties go to the smaller
    id. A query id that occurs repeatedly is asked once, with its smallest vector; repeated
    candidates each take a rank.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0)).withColumn("width", F.size("vector"))
    queries = rows.filter("asked").groupBy("id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    blocks, query_blocks = -(-counts["all"] // CANDIDATES) or 1, -(-counts["asked"] // QUERIES) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    left = rows.select("id", "vector", "width", block(blocks).alias("block")).withColumn("query_block", each(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks)).withColumn("block", each(blocks))
    tile = ["width", "block", "query_block"]
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(
        lambda a, b: search_block(a, b, top), "query_id long, vec_id long, score long"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: str, scale: int = 1024) -> Column:
    """A float vector's components times ``scale``, rounded down; null if one is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, by integer inner product."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_matches(rows, F.col("vec_id") % 100 == 0)
