"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text's five-word shingles, weighted by their length, arrive as Poisson processes; every register of the
signature keeps the shingle that arrives first, and a text is finished once no later arrival can change a
register. Two texts agree in a register with their probability Jaccard similarity. Texts that agree in a
whole band are candidates; two leaders of each bucket are compared with its texts by exact Jaccard
similarity, and linked texts form classes. Buckets that still hold several classes are split by further bands
and get new leaders, a fixed number of times, which joins most texts in work that grows with a bucket's size.
At last the candidates that are still in different classes are compared, save those that cannot be similar by what
each of them shares with the leader and with all other texts together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.llm.batches import in_small_batches
from earnwise.session import cut_lineage, release

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the least similarity misses all bands once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# How often buckets that hold several classes are split anew and led by other texts.
TURNS = 3
# Words whose signatures are computed at once.
SLICE = 1 << 18
WORD = re.compile(r"\w+")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of five words (of all words, if fewer), and their lengths in characters."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0)
    n, width = max(1, len(words) - SHINGLE + 1), min(SHINGLE, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    sizes = np.fromiter(map(len, words), np.float64, len(words))
    keys, weights = np.zeros(n, np.uint64), np.zeros(n)
    for i in range(width):
        keys = _mixed(keys + hashes[i : i + n])
        weights += sizes[i : i + n]
    keys, at = np.unique(keys, return_index=True)
    return keys, weights[at]


def signatures(keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signatures (one row each) of several texts, whose shingles are laid end to end."""
    texts = len(sizes)
    first = np.full(texts * REGISTERS, np.inf)
    holder = np.zeros(texts * REGISTERS, np.uint64)
    text = np.repeat(np.arange(texts), sizes)
    time, step = np.zeros(len(keys)), 0
    while len(keys):
        step += 1
        draw = _mixed(keys + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        at = text * REGISTERS + (_mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        holder[at[won]] = keys[won]
        # Later arrivals of a shingle can't matter once they are past the text's latest register.
        left = time < first.reshape(texts, REGISTERS).max(axis=1)[text]
        keys, weights, text, time = keys[left], weights[left], text[left], time[left]
    return holder.reshape(texts, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        keys = _mixed(keys + bands[:, :, i])
    return keys.view(np.int64)


def _signed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids, words, held, start = batch.column(0), [], 0, 0
    for i, text in enumerate(batch.column(1).to_pylist()):
        words.append(WORD.findall((text or "").lower()))
        held += len(words[-1])
        if held < SLICE and i + 1 < len(batch):
            continue
        sets = [shingles(w) for w in words]
        sizes = np.array([len(k) for k, _ in sets])
        bands = band_keys(signatures(np.concatenate([k for k, _ in sets]), np.concatenate([w for _, w in sets]), sizes))
        limits = pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                ids.slice(start, len(words)),
                pa.array([xxhash.xxh3_128_digest(" ".join(w)) if w else None for w in words], pa.binary()),
                pa.ListArray.from_arrays(limits, pa.array(bands.reshape(-1))),
                # Half of each hash is enough to compare two texts.
                pa.array([np.unique(k.astype(np.uint32)).tobytes() for k, _ in sets], pa.binary()),
            ],
            ["id", "copy", "bands", "shingles"],
        )
        words, held, start = [], 0, i + 1


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sorted sets of 32-bit hashes."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    both = np.concatenate((x, y))
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def linked_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given similarity."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            yield batch.select([0, 1]).filter(pa.array([similarity(x, y) >= least for x, y in rows], pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(alike, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id linked, directly or not, to each linked id: rows (id, root).

    Links are turned into stars around smaller ids, in turn for larger and for smaller neighbours, until
    nothing changes. Each turn aggregates and joins; no neighbourhood is gathered.
    """
    edges, seen = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != seen:
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        before, edges = edges, cut_lineage(smaller.filter("a <> b").distinct(), "links")
        release(before)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _with_several_classes(rows: DataFrame) -> DataFrame:
    """The rows (bucket, root, ...) of buckets that hold several classes."""
    several = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket")
    return rows.join(several, "bucket")


def _buckets(texts: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Rows (id, bucket, near, root) of the texts (id, bands, near) in buckets that hold several classes.

    In turn 0 a bucket is one band. Later ones are narrower: texts must agree in a second band too, another one in
    each turn, which pairs of similar texts do in some buckets of almost every turn.
    """
    second = F.expr(f"transform(bands, (x, i) -> xxhash64(x, bands[(i + {turn}) % {BANDS}]))") if turn else F.col("bands")
    rows = texts.join(roots, "id", "left").select("id", "near", F.coalesce("root", "id").alias("root"), F.explode(second).alias("bucket"))
    return cut_lineage(_with_several_classes(rows), "buckets")


def shared_shingles(sets: DataFrame) -> DataFrame:
    """Rows (id, size, shared): how many shingles each set has, and how many of them some other set has too."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                hashes = np.frombuffer(held, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), id, np.int64)), pa.array(hashes)], ["id", "shingle"])

    owners = sets.select("id", "shingles").mapInArrow(spread, "id long, shingle int").groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    alone = owners.filter("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    size = (F.octet_length("shingles") / 4).cast("long")
    return sets.select("id", size.alias("size")).join(alone, "id", "left").select("id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))


def beside_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (id, lead, both, lead_size, added) of the pairs (id, lead).

    ``both`` is the number of shingles that the text and its leader share, ``added`` those of the text that the
    leader lacks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x, np.int32) for x in batch.column(2).to_pylist()]
            led = [np.frombuffer(x, np.int32) for x in batch.column(3).to_pylist()]
            added = [np.setdiff1d(x, y, assume_unique=True) for x, y in zip(own, led, strict=True)]
            limits = np.cumsum([0, *map(len, added)])
            columns = [
                pa.array([len(x) - len(more) for x, more in zip(own, added, strict=True)], pa.int64()),
                pa.array([len(y) for y in led], pa.int64()),
                pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *added]))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "lead", "both", "lead_size", "added"])

    led = sets.select(F.col("id").alias("lead"), F.col("shingles").alias("led"))
    rows = pairs.join(sets.select("id", "shingles"), "id").join(led, "lead").select("id", "lead", "shingles", "led")
    return rows.mapInArrow(compare, "id long, lead long, both long, lead_size long, added array<int>")


def _across_classes(rows: DataFrame, least: float, alike: bool = False) -> DataFrame:
    """The pairs (a, b) of different classes in a common bucket that can still have the given similarity.

    With ``alike``, only those that can have it without a common shingle that their leader lacks.
    """
    rows = _with_several_classes(rows)
    # Most texts of a large bucket are in one class, which need not be compared with itself.
    main = rows.groupBy("bucket").agg(F.max_by("root", F.struct("near", "root")).alias("most"))
    left = rows.join(main, "bucket").filter("root <> most").select("bucket", *[F.col(c).alias(f"left_{c}") for c in ("id", "root", "size", "both", "more")])
    common = F.least("both", "left_both")
    if not alike:
        common = common + F.least("more", "left_more")
    possible = (1 + least) * common >= least * (F.col("size") + F.col("left_size")) - 1e-6
    return left.join(rows, "bucket").filter((F.col("root") != F.col("left_root")) & possible).select(F.least("id", "left_id").alias("a"), F.greatest("id", "left_id").alias("b"))


def _pairs_left(rows: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different classes, among them all of a common bucket that have the given similarity.

    Similar sets of m and n shingles have at least ``least / (1 + least) * (m + n)`` in common, so neither has
    fewer that occur in other sets at all. The texts of a large bucket mostly share the shingles of its leader, with
    which all of them have been compared. A text that is not similar to the leader has too few of those to be similar
    to another one of the leader's size or more, unless the two also share a shingle that the leader lacks. So
    such texts meet by these shingles, and the whole bucket is compared only among texts smaller than the leader, and
    among those that have less than half of their shingles from it.
    """
    leaders = rows.groupBy("bucket").agg(_central("id", "root").alias("l")).select("bucket", F.col("l.id").alias("lead"), F.col("l.root").alias("main"))
    rows = cut_lineage(_with_several_classes(rows.join(leaders, "bucket").filter("id <> lead")), "led-buckets")
    texts = rows.select(F.explode(F.array("id", "lead")).alias("id")).distinct()
    counts = shared_shingles(sets.join(texts, "id", "left_semi")).filter(F.col("shared") >= least * F.col("size") - 1e-6)
    rows = cut_lineage(_with_several_classes(rows.join(counts, "id")), "compared-buckets")
    beside = cut_lineage(beside_leaders(rows.select("id", "lead").distinct(), sets), "beside-leaders")
    rows = rows.join(beside.drop("added"), ["id", "lead"]).withColumn("more", F.col("shared") - F.col("both"))
    mostly_led = 2 * F.col("both") >= F.col("size")
    # A text similar to one that has half of its shingles from the leader has nearly as many of them.
    partly_led = F.col("both") >= (least - 0.5) * least * F.col("size") - 1e-6
    added = rows.drop("bucket").dropDuplicates(["id", "lead"]).filter(mostly_led | partly_led).join(beside.select("id", "lead", "added"), ["id", "lead"])
    added = added.withColumn("bucket", F.explode("added")).withColumn("bucket", F.xxhash64("lead", "bucket")).drop("added")
    pairs = _across_classes(added, least)
    pairs = pairs.unionByName(_across_classes(rows.filter(~mostly_led), least))
    return pairs.unionByName(_across_classes(rows.filter((F.col("root") != F.col("main")) | (F.col("size") < F.col("lead_size"))), least, alike=True))


def _central(*columns: str) -> Column:
    """The text with the most neighbours: the likeliest one that others were copied from."""
    return F.max_by(F.struct(*columns), F.struct("near", F.xxhash64("id"), "id"))


def _linked_classes(texts: DataFrame, sets: DataFrame, least: float, turns: int) -> DataFrame:
    """The classes (id, root) that the links between texts (id, bands) of a common bucket form."""
    members = texts.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    near = members.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("near"))
    texts = cut_lineage(texts.join(near, "id"), "neighbours")
    sets = cut_lineage(sets.join(near.select("id"), "id", "left_semi"), "compared-sets")
    roots = texts.select("id", F.col("id").alias("root")).limit(0)
    # The last comparison relies on that with the leaders of whole bands.
    turns = max(turns, 1)
    for turn in range(turns + 1):
        rows = _buckets(texts, roots, turn % turns)
        if turn == turns:
            pairs = _pairs_left(rows, sets, least)
        else:
            # The text with the most neighbours leads each bucket, and a random one for those that are less like it.
            central = _central("id", "root")
            other = F.max_by(F.struct("id", "root"), F.struct(F.xxhash64("id", "bucket"), "id"))
            leaders = rows.groupBy("bucket").agg(F.array_distinct(F.array(central, other)).alias("leaders"))
            leaders = leaders.select("bucket", F.inline("leaders")).toDF("bucket", "leader", "led")
            pairs = rows.join(leaders, "bucket").filter("root <> led").select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
        links = linked_pairs(pairs.distinct(), sets, least)
        before, roots = roots, components(links.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))
        release(rows)
        release(before)
    return roots


def duplicate_classes(
    docs: DataFrame, least: float = SIMILARITY, turns: int = TURNS, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The class of every row of ``docs``: its id and ``class_id``, the smallest id of its class.

    Words are compared without case and punctuation. Equal texts always share a class; others do if a chain
    of links of at least ``least`` leads from one to the other. No link between texts that share a band is missed,
    whatever the number of ``turns`` that look for the common ones first. Texts without a word are alone in their
    class, and rows without an id have none. Repeated rows get the same class; other columns are not read.
    """
    rows = in_small_batches(docs).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = rows.mapInArrow(lambda batches: (out for b in batches if len(b) for out in _signed(b)), "id long, copy binary, bands array<long>, shingles binary")
    signed = cut_lineage(signed, "signatures")
    firsts = signed.filter("copy is not null").groupBy("copy").agg(F.min("id").alias("first"))
    copies = cut_lineage(signed.select("id", "copy").join(firsts, "copy", "left").select("id", F.coalesce("first", "id").alias("first"), "copy"), "copies")
    single = copies.filter("id = first and copy is not null").select("id").distinct()
    texts = signed.select("id", "bands").join(single, "id").dropDuplicates(["id"])
    roots = _linked_classes(texts, signed.select("id", "shingles"), least, turns)
    release(signed)
    return copies.join(roots.select(F.col("id").alias("first"), "root"), "first", "left").select(F.col("id").alias(id), F.coalesce("root", "first").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the first document of every near-duplicate class."""
    classes = duplicate_classes(docs)
    later = classes.filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
