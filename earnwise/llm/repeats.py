"""Remove lines and passages that repeat earlier ones, by hashing units of text.

Every line is a unit. Since many repeated passages stand within a line, further units begin and end after
words chosen by their own hash, so a passage has the same units in any document. Units are normalised, their
hashes are grouped over all documents, and the earliest unit of each group stays. Elsewhere, repeated lines
and runs of other repeated units that are long enough are cut out; where they stood in the original text is
told.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from earnwise.llm.batches import in_small_batches
from earnwise.session import cut_lineage, release

# One word in so many ends a unit; a unit has at least so many words.
SPACING, LEAST_UNIT = 6, 12
# Runs of repeated units with fewer words stay, as do lines with fewer words than the second number: short ones, such
# as greetings and headings, are common in good texts.
LEAST_WORDS, LEAST_LINE = 20, 15
WORD = re.compile(r"\w+")
REMOVED = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "end", "first_id")]))
FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def hash_units(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of every unit of a text, by number of the word; hashes of lines are odd.

    Words are compared in lower case. Units other than lines begin with the text or after a chosen word, and end
    with the first chosen word (or the text) that makes them long enough. Neighbouring ones overlap.
    """
    by_line = [WORD.findall(line) for line in text.split("\n")]
    words = [w.lower() for line in by_line for w in line]
    n = len(words)
    if n < min(LEAST_LINE, LEAST_UNIT):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    bounds = np.unique(np.concatenate(([0], np.flatnonzero(hashes % np.uint64(SPACING) == 0) + 1, [n])))
    first = bounds[bounds + LEAST_UNIT <= n]
    end = bounds[np.searchsorted(bounds, first + LEAST_UNIT)]
    sizes = np.fromiter(map(len, by_line), np.int64, len(by_line))
    ends = np.cumsum(sizes)[sizes >= LEAST_LINE]
    line = np.repeat([0, 1], [len(first), len(ends)])
    first, end = np.concatenate((first, ends - sizes[sizes >= LEAST_LINE])), np.concatenate((end, ends))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(FACTOR, n - 1), dtype=np.uint64)))
    digest = (sums[end] - sums[first]) * _powers(pow(FACTOR, -1, 2**64), n)[first] + (end - first).astype(np.uint64)
    return first, end, (digest ^ (digest >> np.uint64(32))).view(np.int64) & ~1 | line


def text_units(docs: DataFrame) -> DataFrame:
    """Units of all whole texts: rows (digest, id, word), ``word`` being the number of the first word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                units = [hash_units(t or "") for t in part.column(1).to_pylist()]
                ids = np.repeat(part.column(0).to_numpy(), [len(u[0]) for u in units])
                columns = [np.concatenate([u[2] for u in units]), ids, np.concatenate([u[0] for u in units]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digest", "id", "word"])

    return docs.filter("id is not null").mapInArrow(hashed, "digest long, id long, word int")


def without_runs(text: str, found: dict[tuple[int, int], int], least_words: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without long runs of the repeated units ``found`` ((word, digest): first id), and their places."""
    # Rows with one id may hold different texts; only units of this one count.
    hits = [(a, b, digest & 1, found[a, digest]) for a, b, digest in zip(*(x.tolist() for x in hash_units(text)), strict=True) if (a, digest) in found]
    runs: list[list[int]] = []
    for first, end, line, keeper in sorted(hits):
        if runs and first <= runs[-1][1]:
            runs[-1][1], runs[-1][3] = max(end, runs[-1][1]), line | runs[-1][3]
        else:
            runs.append([first, end, keeper, line])
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    removed = [(begins[a] if a else 0, begins[b], keeper) for a, b, keeper, line in runs if line or b - a >= least_words]
    edges = [0, *(x for a, b, _ in removed for x in (a, b)), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), removed


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs``, ``text`` without repeated passages, and in ``removed`` what was cut out.

    A passage is repeated if an equal one, but for case and punctuation, stands in a document with a smaller id
    or further up in the same one. ``removed`` lists start and end in the original text and the document
    that has the passage first; a column of that name in ``docs`` is replaced. Null and empty texts stay
    as they are, as do rows without an id. Repeated rows are one document and are cut alike.
    """
    others = [c for c in docs.columns if c not in (text, "removed")]
    rows = in_small_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.struct(*others).alias("row"))
    units = cut_lineage(text_units(rows.select("id", "text")), "text-units")
    firsts = units.groupBy("digest").agg(F.min(F.struct("id", "word")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Units within lines overlap their neighbours; lines don't.
    apart = F.when(F.col("digest").bitwiseAND(1) == 1, 1).otherwise(LEAST_UNIT)
    elsewhere = (F.col("id") != F.col("first.id")) | (F.col("word") >= F.col("first.word") + apart)
    again = units.join(firsts.select("digest", "first"), "digest").filter(elsewhere)
    again = again.groupBy("id").agg(F.collect_list(F.struct("word", "digest", F.col("first.id").alias("first"))).alias("found"))
    again = cut_lineage(again, "repeated-units")
    release(units)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                row, texts, found = batch.slice(at, 128).columns
                left, removed = [], []
                for text, units in zip(texts.to_pylist(), found.to_pylist(), strict=True):
                    known = {(u["word"], u["digest"]): u["first"] for u in units or []}
                    text, runs = without_runs(text, known, least_words) if text and known else (text, [])
                    left.append(text)
                    removed.append([dict(zip(("start", "end", "first_id"), run, strict=True)) for run in runs])
                yield pa.RecordBatch.from_arrays([row, pa.array(left, pa.string()), pa.array(removed, REMOVED)], ["row", "text", "removed"])

    kept = rows.join(again, "id", "left").select("row", "text", "found")
    done = kept.mapInArrow(cut, StructType([kept.schema["row"], kept.schema["text"], StructField("removed", from_arrow_type(REMOVED))]))
    return done.select(*(F.col("text" if c == text else f"row.{c}").alias(c) for c in docs.columns if c != "removed"), "removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents without repeated passages; those that consist of nothing else go.

    Null texts and rows without an id stay as they are, repeated rows are cut alike, and ``n_chars`` follows
    the text where something was cut.
    """
    cut = remove_repeats(docs)
    whole = F.size("removed") == 0
    cut = cut.filter(whole | F.col("text").rlike(r"\w")).withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return cut.select(*docs.columns)
