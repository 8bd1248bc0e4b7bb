"""Language identification by rank-order profiles of character n-grams.

Each language's profile is the list of its most frequent n-grams (one to three characters), learned
from every labelled text. A text is compared with each profile by the out-of-place distance: the
sum, over the text's own most frequent n-grams, of how far each one's rank lies from its rank in
the profile. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.llm.batches import in_small_batches
from earnwise.llm.characters import code_points, letters
from earnwise.session import cut_lineage

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Texts in a learned language lie below 0.6 of the largest distance from its profile, random letters above 0.75.
FAR = 0.65
# Characters counted at once, which bounds the memory of very long texts.
SLICE = 1 << 18
SPACE = 32


def _grams(points: np.ndarray) -> np.ndarray:
    """N-grams of one to three characters as integers (21 bits a character); none spans a space."""
    p = np.where(letters()[points], points, SPACE).astype(np.int64)
    p = np.concatenate(([SPACE], p, [SPACE]))
    p = p[np.concatenate(([True], (p[1:] != SPACE) | (p[:-1] != SPACE)))]
    blank = p == SPACE
    two = (p[:-1] << 21) | p[1:]
    three = (p[:-2] << 42) | two[1:]
    return np.concatenate((p[~blank], two, three[~blank[1:-1]]))


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the lower-cased texts and how often each occurs."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in _slices(texts):
        found.append(np.unique(_grams(start), return_counts=True))
        if len(found) > 16:
            found = [_merged(found)]
    if len(found) == 1:
        return found[0]
    return _merged(found) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _slices(texts: list[str]) -> Iterator[np.ndarray]:
    """The texts' code points, a blank between texts, in slices of bounded length."""
    held, size = [], 0
    for text in texts:
        for start in range(0, len(text), SLICE):
            part = text[start : start + SLICE].lower()
            held.append(part)
            size += len(part)
            if size >= SLICE:
                yield code_points(" ".join(held))
                held, size = [], 0
    if held:
        yield code_points(" ".join(held))


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)


def learn_profiles(texts: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Rank-order profiles (lang, gram, rank from 0) learned from every row of ``texts``.

    Rows without text or language teach nothing. Ties in frequency go to the smaller n-gram, so the
    profiles do not depend on row order. The result has at most ``size`` rows a language.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                grams, n = gram_counts(list(rows["text"]))
                yield pd.DataFrame({"lang": name, "gram": grams, "n": n})

    labelled = in_small_batches(texts).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    totals = labelled.mapInPandas(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    first = totals.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= size)
    return first.select("lang", "gram", (F.col("place") - 1).alias("rank"))


class Profiles:
    """Learned profiles as arrays, for comparing texts inside tasks."""

    def __init__(self, rows: pd.DataFrame, size: int) -> None:
        self.size = size
        self.langs = sorted(rows["lang"].unique())
        self.grams, at = np.unique(rows["gram"].to_numpy(np.int64), return_inverse=True)
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        self.ranks[at, rows["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy(int)] = rows["rank"]

    def nearest(self, text: str | None) -> tuple[str, float, float | None]:
        """The language with the smallest out-of-place distance, by what share it beats the next, and the
        distance as a share of the largest possible one; no distance if the text has no letter."""
        grams, counts = gram_counts([text]) if text else (np.empty(0, np.int64), np.empty(0, np.int64))
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0, 1.0 if len(grams) else None
        top = grams[np.lexsort((grams, -counts))[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        order = np.argsort(apart, kind="stable")
        far = float(apart[order[0]] / (self.size * len(top)))
        if len(order) == 1:
            return self.langs[0], 1 - far, far
        best, second = apart[order[0]], apart[order[1]]
        return self.langs[order[0]], float((second - best) / second) if second else 0.0, far


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> Column:
    """A column (lang, score, distance) with the predicted language of each whole text in ``docs``.

    ``lang`` is ``und`` and the score 0 where the text is null, has no letter, or nothing was
    learned; equally near languages go to the alphabetically first. The score (0 to 1) is the share by
    which the nearest profile beats the next; ``distance`` (0 to 1) tells how far even that one is, and is null
    for texts without a letter. Repeated rows get the same answer. The profiles are collected first: they hold
    at most ``size`` n-grams for each language.
    """
    learned = Profiles(profiles.toPandas(), size)

    @F.pandas_udf("lang string, score double, distance double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([learned.nearest(t) for t in texts], columns=["lang", "score", "distance"])

    return nearest(docs[text])


def held_out() -> Column:
    """Whether a document is kept out of learning: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled two thirds of the table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.filter(~held_out()))
    guess = docs.select("doc_id", held_out().alias("held_out"), identify_language(docs, profiles).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents in one of the languages that the labelled ones among them are in.

    Texts that are null or have no letter go, and so do those too far from every learned language, such as
    random letters. If no document has a language, all texts with letters stay. Repeated rows are judged
    alike, columns are left as they are whatever their names, and an empty table stays empty.
    """
    profiles = cut_lineage(learn_profiles(docs), "profiles")
    guessed = docs.select(F.struct("*").alias("row"), identify_language(docs, profiles).alias("guess"))
    near = F.col("guess.distance") <= F.lit(1.0 if profiles.isEmpty() else FAR)
    return guessed.filter(near).select("row.*")
