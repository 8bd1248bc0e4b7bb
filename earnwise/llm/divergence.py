"""How the sources of a language differ in their use of words.

Equal texts of a language are collapsed to one, with the number of copies in each source, so that a text is
split into terms once, however often it was copied. Its terms then count once for every copy. Terms in enough
documents of the language are kept, and every source gets a smoothed share of each of them, in whole billionths.
Two sources are as far apart as their shares differ in all. All sums are whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.llm.batches import in_small_batches
from earnwise.session import cut_lineage

LEAST_DOCUMENTS, TOP_TERMS = 30, 50
# Letters A to Z are lower-cased, other characters below code point 128 separate terms; in UTF-8, all bytes of
# the others are 128 or more.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Counts that a task holds before it passes them on, and cells of a table of shares.
HELD, CELLS = 500_000, 1 << 18
# A term's share of all uses, each term counting five times more than it occurs, in billionths from 1 up.
SHARE = "1 + (1000000000 * cast({} + 5 as decimal(20, 0))) div cast({} + 5 * terms as decimal(20, 0))"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in tally.items():
            if uses:
                same = [pa.array([x], pa.string()).take(pa.array(np.zeros(len(uses), np.int64))) for x in (lang, source)]
                columns = [pa.array(uses.keys(), pa.binary()), pa.array(uses.values(), pa.int64()), pa.array([documents[t] for t in uses], pa.int64())]
                yield pa.RecordBatch.from_arrays([*same, *columns], ["lang", "source", "term", "uses", "documents"])
        tally.clear()

    for batch in batches:
        for lang, text, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = Counter(text.translate(TERM_BYTES).split())
            # At most so many counts are new.
            held += len(found) * len(copies)
            for copy in copies:
                uses, documents = tally.setdefault((lang, copy["source"]), (Counter(), Counter()))
                n = copy["n"]
                uses.update(found if n == 1 else {t: k * n for t, k in found.items()})
                documents.update(found.keys() if n == 1 else dict.fromkeys(found, n))
            if held > HELD:
                held = sum(len(uses) for uses, _ in tally.values())
                if held > HELD / 2:
                    yield from rows()
                    held = 0
    yield from rows()


def collapse_copies(docs: DataFrame) -> DataFrame:
    """Every distinct text of each language once: lang, text, and copies as an array of (source, n).

    The array has at most one entry for each source. Copies are counted before the shuffle, by digest.
    """
    rows = docs.withColumn("digest", F.unhex(F.md5("text")))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")).groupBy("lang", "digest")
    return texts.join(copies.agg(F.collect_list(F.struct("source", "n")).alias("copies")), ["lang", "digest"]).drop("digest")


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in at least ``least`` documents of a language: lang, term, total, and uses by source as an array."""
    texts = in_small_batches(collapse_copies(docs)).select("lang", F.col("text").cast("binary"), "copies")
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term binary, uses long, documents long")
    sums = counts.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    terms = sums.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "uses")).alias("by_source"), F.sum("uses").alias("total"), F.sum("documents").alias("documents")
    )
    return terms.filter(F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"), "total", "by_source")


def block_distances(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """How far all sources of a language are apart over one block of its terms.

    ``shares`` has a row (term, source, share) for each term that a source uses; the other terms have the
    source's ``base`` share, so only the terms that one of two sources uses are compared one by one.
    """
    base = sources["base"].to_numpy(np.int64)
    row, terms = pd.factorize(shares["term"])
    column = pd.Index(sources["source"]).get_indexer(shares["source"])
    share, used = np.tile(base, (len(terms), 1)), np.zeros((len(terms), len(base)), np.int64)
    share[row, column], used[row, column] = shares["share"], 1
    apart = np.zeros((2, len(base), len(base)), np.int64)
    for i in range(len(base)):
        at = used[:, i] == 1
        # A term that both sources use is met from both sides.
        sides = 2 - used[at]
        apart[:, i] = (np.abs(share[at, i, None] - share[at]) * sides).sum(axis=0), sides.sum(axis=0)
    both, met = (apart + apart.transpose(0, 2, 1)) // 2
    total = both + (len(terms) - met) * np.abs(base[:, None] - base)
    a, b = np.nonzero(~np.eye(len(base), dtype=bool))
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": sources["lang"].iloc[:1].repeat(len(a)).to_numpy(), "source": names[a], "item": names[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source favours.

    ``docs`` has the text columns text, lang and source; null counts as empty text, and other columns are not
    read. Repeated rows count as often as they occur. Result: lang, source, part, item, value and rank. In part
    ``pair`` the item is another source of the language and the value their distance, 0 if the language keeps no
    term. In part ``term`` it is a term that the source uses more than the language as a whole, by how many
    billionths; each source has at most ``top`` of them. Ties are ranked by item. An empty table has no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = cut_lineage(kept_terms(docs, least), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_uses"))
    uses = kept.select("lang", "term", "total", F.inline("by_source"))
    sums = uses.groupBy("lang", "source").agg(F.sum("uses").alias("source_uses"))
    sources = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = cut_lineage(sources.fillna(0, ["source_uses", "terms", "lang_uses"]), "sources")

    shares = uses.join(sources, ["lang", "source"]).withColumn("share", F.expr(SHARE.format("uses", "source_uses")))
    more = shares.withColumn("value", F.col("share") - F.expr(SHARE.format("total", "lang_uses"))).filter("value > 0 and uses > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    terms = terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)

    # Sources are few: the result itself has a row for each two of them.
    cells = sources.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // CELLS + 1
    left = shares.select("lang", "term", "source", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).groupBy("lang", "block")
    right = sources.filter("terms > 0").select("lang", "source", F.expr(SHARE.format("0", "source_uses")).alias("base"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    parts = left.cogroup(right.groupBy("lang", "block")).applyInPandas(block_distances, "lang string, source string, item string, value long")
    distances = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that they favour."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[a-z\x{80}-\x{10FFFF}]+') AS terms
  FROM documents
), uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
grid AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n, total,
         sum(coalesce(n, 0)) OVER (PARTITION BY g.lang, g.source) AS source_n, count(*) OVER (PARTITION BY g.lang, g.source) AS v,
         sum(total) OVER (PARTITION BY g.lang, g.source) AS lang_n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 5)::HUGEINT // (source_n + 5 * v)::HUGEINT AS p,
         1 + 1000000000 * (total + 5)::HUGEINT // (lang_n + 5 * v)::HUGEINT AS q
  FROM grid
), distances AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
