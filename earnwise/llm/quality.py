"""Quality rules: base statistics of whole texts and robust multivariate outliers among them.

For every (language, source) the location and scatter of the transformed statistics are estimated by
the minimum covariance determinant: the half of the rows whose covariance has the smallest
determinant, found by concentration steps from two starts. The fewer rows a group has, the more its estimate
is drawn to that of its language, without a threshold. A document is rejected where its squared
Mahalanobis distance from its group's estimate passes a bound. Each step is one aggregation into
bins of distance, so no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.llm.batches import in_small_batches
from earnwise.session import cut_lineage

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Least standard deviation of each transformed statistic, so that near-constant groups keep a scatter.
FLOORS = np.array([1.0, 0.05, 0.015, 0.1, 0.05])
DIMENSIONS = len(FLOORS)
PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
# Transformed statistics are whole numbers in units of 1/SCALE, so their sums don't depend on row order.
SCALE = 1000
STEPS = 5
# An estimate counts as much as one of its language with so many rows, and a language's own as much as WIDE.
DRAWN = 30
# Scatter, in least deviations of the statistics, that is assumed where hardly any rows are known.
WIDE = 6.0
# Squared distances are binned by their logarithm, this many bins to a factor of e.
BINS = 24
# How much the scatter of the inner half of a five-dimensional normal sample falls short.
CONSISTENCY = 1.92
# Documents farther than this squared distance from their group's estimate are rejected.
BOUND = 30.0


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS`` for one whole text; a null text has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return 0, 0, 0, 0, 0
    joined = b"".join(words)
    chars = len(joined) - int(np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``statistics`` of the counts named in ``COUNTS``, over whole texts."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS, dtype="int64")

    return docs.withColumn("statistics", counted(docs[text]))


def _transformed(statistics: str) -> list[Column]:
    """Statistics as near-normal features; the added constants keep short texts near the middle."""
    words, chars, symbols, lines, repeats = (F.col(f"{statistics}.{c}") for c in COUNTS)
    features = [
        F.log(words + 1),
        F.log((chars + 250) / (words + 50)),
        symbols / (chars + 100),
        10 * lines / (words + 100),
        repeats / (words + 50),
    ]
    return [F.round(f * SCALE).cast("long").alias(f"x{i}") for i, f in enumerate(features)]


def _distance(mean: str = "mean", precision: str = "precision") -> Column:
    """Squared Mahalanobis distance of the features from an estimate joined to their row."""
    off = [F.col(f"x{i}") / SCALE - F.col(mean)[i] for i in range(DIMENSIONS)]
    return reduce(Column.__add__, [F.col(precision)[k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS)])


def _sums() -> list[Column]:
    products = [F.col(f"x{i}") * F.col(f"x{j}") for i, j in PAIRS]
    return [F.count("*").alias("n"), *(F.sum(c).alias(f"s{k}") for k, c in enumerate([*(F.col(f"x{i}") for i in range(DIMENSIONS)), *products]))]


def _estimates(sums: DataFrame, consistency: float) -> DataFrame:
    """Mean, precision and log determinant from each group's sums; one small row a group and start."""

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                s = np.array([getattr(r, f"s{k}") for k in range(DIMENSIONS + len(PAIRS))], float) / r.n
                mean, scatter = s[:DIMENSIONS] / SCALE, np.zeros((DIMENSIONS, DIMENSIONS))
                for (i, j), v in zip(PAIRS, s[DIMENSIONS:] / SCALE**2, strict=True):
                    scatter[i, j] = scatter[j, i] = v - mean[i] * mean[j]
                scatter = scatter * consistency + np.diag(FLOORS**2)
                inverse = np.linalg.inv(scatter)
                upper = [float(inverse[i, j]) * (1 if i == j else 2) for i, j in PAIRS]
                rows.append((r.cohort, r.start, mean.tolist(), upper, float(np.linalg.slogdet(scatter)[1])))
            yield pd.DataFrame(rows, columns=["cohort", "start", "mean", "precision", "spread"])

    return sums.coalesce(sums.sparkSession.sparkContext.defaultParallelism).mapInPandas(solved, "cohort string, start int, mean array<double>, precision array<double>, spread double")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate (mean, precision) of every ``cohort`` in ``rows``.

    Two starts are refined by concentration steps: all rows, and the rows nearest to the medians of
    the single features. A step keeps the half of a cohort's rows with the smallest distances, to
    the accuracy of a bin, and estimates anew. The start with the smaller determinant wins.
    """
    everything = rows.groupBy("cohort").agg(F.lit(0).alias("start"), *_sums())
    medians = rows.groupBy("cohort").agg(
        F.array(*(F.percentile_approx(f"x{i}", 0.5) / SCALE for i in range(DIMENSIONS))).alias("mean")
    )
    level = [float(1 / FLOORS[i] ** 2) if i == j else 0.0 for i, j in PAIRS]
    middle = medians.select("cohort", F.lit(1).alias("start"), "mean", F.array(*map(F.lit, level)).alias("precision"), F.lit(0.0).alias("spread"))
    found = cut_lineage(_estimates(everything, 1.0).unionByName(middle), "quality-start")
    inner = Window.partitionBy("cohort", "start").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("cohort", "start")
    for _ in range(STEPS):
        binned = (
            rows.join(found, "cohort")
            .withColumn("bin", F.floor(F.log(_distance() + 1e-6) * BINS))
            .groupBy("cohort", "start", "bin")
            .agg(*_sums())
        )
        half = binned.withColumn("before", F.coalesce(F.sum("n").over(inner), F.lit(0))).withColumn("all", F.sum("n").over(whole))
        kept = half.filter(F.col("before") * 2 < F.col("all")).groupBy("cohort", "start")
        sums = kept.agg(*(F.sum(c).alias(c) for c in ["n", *(f"s{k}" for k in range(DIMENSIONS + len(PAIRS)))]))
        found = cut_lineage(_estimates(sums, CONSISTENCY), "quality-step")
    return found.groupBy("cohort").agg(F.min_by(F.struct("mean", "precision"), F.struct("spread", "start")).alias("best")).select("cohort", "best.*")


def drawn_estimates(best: DataFrame) -> DataFrame:
    """Each group's estimate, drawn to its language's by a weight that falls smoothly with its rows.

    ``best`` has a row (lang, cohort, n, mean, precision) for every group and, with a null cohort, every language.
    """

    def scatter(precision: list[float]) -> np.ndarray:
        inverse = np.zeros((DIMENSIONS, DIMENSIONS))
        for (i, j), v in zip(PAIRS, precision, strict=True):
            inverse[i, j] = inverse[j, i] = v if i == j else v / 2
        return np.linalg.inv(inverse)

    def drawn(n: int, mean: np.ndarray, own: np.ndarray, to: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = n / (n + DRAWN)
        off = mean - to
        # What lies between the two means adds to the scatter, so neither is an outlier of the other.
        return share * mean + (1 - share) * to, share * own + (1 - share) * (prior + np.outer(off, off))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                middle = np.array(r.lang_mean)
                _, wide = drawn(r.lang_n, middle, scatter(r.lang_precision), middle, np.diag((WIDE * FLOORS) ** 2))
                mean, own = drawn(r.n, np.array(r.mean), scatter(r.precision), middle, wide)
                inverse = np.linalg.inv(own)
                rows.append((r.cohort, mean.tolist(), [float(inverse[i, j]) * (1 if i == j else 2) for i, j in PAIRS]))
            yield pd.DataFrame(rows, columns=["cohort", "mean", "precision"])

    whole = best.filter("source is null").select("lang", *(F.col(c).alias(f"lang_{c}") for c in ("n", "mean", "precision")))
    groups = best.filter("source is not null").join(whole, "lang")
    return groups.select("cohort", "n", "mean", "precision", "lang_n", "lang_mean", "lang_precision").mapInPandas(solved, "cohort string, mean array<double>, precision array<double>")


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics and verdict for every row of ``docs``: id, the counts, ``base_failed``, ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of them in repeated five-word
    windows. Other documents are kept unless their statistics are outliers among the documents of
    their language and source (nulls form groups of their own).
    Repeated rows are judged alike; a null text has no words. Other columns are not read.
    """
    counted = with_statistics(in_small_batches(docs).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # A language and a source as text, null unlike any name; a cohort is both, or the language alone.
    named = [F.to_json(F.struct(c)).alias(c) for c in ("lang", "source")]
    rows = counted.select("id", *named, F.col("statistics"), *_transformed("statistics"))
    rows = cut_lineage(rows.select("id", "lang", "source", "statistics.*", *(f"x{i}" for i in range(DIMENSIONS))), "quality-statistics")
    rows = rows.withColumns({"base_failed": failed, "cohort": F.concat("lang", "source")})
    good = rows.filter(~F.col("base_failed")).withColumn("cohort", F.explode(F.array("cohort", "lang")))
    cohorts = good.groupBy("cohort").agg(F.first("lang").alias("lang"), F.min(F.when(F.col("cohort") != F.col("lang"), F.col("source"))).alias("source"), F.count("*").alias("n"))
    best = cut_lineage(drawn_estimates(robust_estimates(good).join(cohorts, "cohort")), "quality-estimates")
    verdict = ~F.col("base_failed") & F.coalesce(_distance() <= BOUND, F.lit(True))
    return rows.join(best, "cohort", "left").select(F.col("id").alias(id), *COUNTS, "base_failed", verdict.alias("kept"), _distance().alias("distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules.

    Null texts have no words and go, repeated rows are judged alike, and rows without an id stay.
    """
    rejected = judge_quality(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
