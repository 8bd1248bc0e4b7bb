"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The usual split pattern of byte-level vocabularies (contractions, words, numbers, symbols, white
space) is run as a small automaton over classes of code points. Its transition functions form a finite
monoid, so the state before every character comes from an associative scan over arrays, without
regular expressions. The slices found are encoded by merging byte pairs in order of rank; each worker
remembers the ids of slices it has met.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnwise.llm.batches import in_small_batches
from earnwise.llm.characters import CODE_POINTS, code_points

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Characters split at once, and slices a worker remembers.
SLICE = 1 << 19
REMEMBERED = 1_000_000
# Longer slices are not remembered.
LONGEST_REMEMBERED = 64

# Symbols of the automaton. A blank before visible text joins it; a contraction is an apostrophe
# followed by one or two given letters; OPEN is added to the symbol of a text's first character.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, BLANK, SHORT, LONG, OPEN = range(9)
# States: nothing to continue, inside a run of each kind, after a joining blank, letters of a contraction left.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a slice starts at this character."""
    if symbol == SPACE:
        return IN_SPACES, state != IN_SPACES
    if symbol == LAST_SPACE:
        return FRESH, True
    if symbol == BLANK:
        return JOINED, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHERS, JOINED):
            return IN_OTHERS, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
    return run, state not in (run, JOINED)


@functools.cache
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions of states as numbers: of each symbol, products, values at FRESH, and slice starts."""
    symbols = [tuple(_step(s, x)[0] for s in range(8)) for x in range(OPEN)]
    functions = symbols + [(f[FRESH],) * 8 for f in symbols]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *functions]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in list(known):
            for h in (tuple(g[x] for x in f), tuple(f[x] for x in g)):
                if h not in known:
                    known[h] = len(known)
                    todo.append(h)
    every = list(known)
    product = np.zeros((256, 256), np.uint8)
    product[: len(every), : len(every)] = [[known[tuple(g[x] for x in f)] for g in every] for f in every]
    starts = np.array([[_step(s, x)[1] for x in range(OPEN)] for s in range(8)])
    return np.array([known[f] for f in functions], np.uint8), product, np.array([f[FRESH] for f in every], np.uint8), starts


def _scan(f: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Products of all functions up to and including each one."""
    n = len(f)
    if n <= 64:
        out = f.copy()
        for i in range(1, n):
            out[i] = product[out[i - 1], out[i]]
        return out
    flat = product.reshape(-1)
    width = min(256, int(n**0.5) + 1)
    rows = np.zeros(-(-n // width) * width, np.uint8)
    rows[:n] = f
    columns = np.ascontiguousarray(rows.reshape(-1, width).T)
    for i in range(1, width):
        columns[i] = flat.take((columns[i - 1].astype(np.uint16) << 8) | columns[i])
    before = _scan(columns[-1], product)[:-1].astype(np.uint16) << 8
    columns[:, 1:] = flat.take(before | columns[:, 1:])
    return columns.T.reshape(-1)[:n]


@functools.cache
def _classes() -> np.ndarray:
    import unicodedata

    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(CODE_POINTS)), np.uint8, CODE_POINTS)
    out[WHITE_SPACE] = SPACE
    return out


def slice_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where slices start in several texts laid end to end; ``first`` marks each text's first character."""
    symbols = _classes()[points]
    space = symbols == SPACE
    end = np.append(first[1:], True)
    shown_next = ~np.append(space[1:], True) & ~end
    symbols[space & shown_next] = LAST_SPACE
    symbols[(points == ord(" ")) & shown_next] = BLANK
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        # Letters after the apostrophe, within the same text.
        one = np.where(end[quotes], 0, np.append(points, 0)[quotes + 1])
        late = np.minimum(quotes + 1, len(points) - 1)
        two = np.where((one == 0) | end[late], 0, np.append(points, [0, 0])[quotes + 2])
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pair = np.isin(one.astype(np.int64) << 21 | two, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])
        symbols[quotes[pair]] = LONG
    functions, product, fresh, starts = _monoid()
    after = fresh[_scan(functions[symbols + OPEN * first.astype(np.uint8)], product)]
    before = np.concatenate(([FRESH], after[:-1]))
    before[first] = FRESH
    return starts[before, symbols]


class Encoder(dict):
    """Encodes and decodes whole texts by a vocabulary of byte sequences and their ranks.

    As a dict it maps the slices met so far to their numbers; ``held`` has the ids of all of them, and
    ``limits`` where those of each slice begin.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.reset()
        words = sorted(ranks, key=ranks.get)
        sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        sizes[[ranks[w] for w in words]] = [len(w) for w in words]
        self.sizes, self.bytes = sizes, np.frombuffer(b"".join(words), np.uint8)
        self.offsets = np.cumsum(sizes) - sizes

    def reset(self) -> None:
        """Forget the slices met so far."""
        self.clear()
        self.held, self.limits = array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.held.extend(self.merge(piece.encode("utf-8", "surrogatepass")))
        self.limits.append(len(self.held))
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = len(self.limits) - 2
        return len(self.limits) - 2

    def merge(self, data: bytes) -> list[int]:
        """Ids of one slice: the adjacent pair of lowest rank, leftmost first, is merged until none is left."""
        rank = self.ranks.get
        if (whole := rank(data)) is not None:
            return [whole]
        if len(data) > 4 * LONGEST_REMEMBERED:
            return self._merge_long(data)
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.sizes)
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return [self.ranks[x] for x in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same with a heap, for slices so long that looking for the lowest rank would take over."""
        n, rank = len(data), self.ranks.get
        ends, back = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            # Outdated if either part has been merged since: the pair then ends elsewhere.
            if ends[i] < 0 or ends[i] >= stop or ends[ends[i]] != stop:
                continue
            ends[ends[i]], ends[i] = -1, stop
            if stop < n:
                back[stop] = i
                if (r := rank(data[i : ends[stop]])) is not None:
                    heapq.heappush(heap, (r, i, ends[stop]))
            if i and (r := rank(data[back[i] : stop])) is not None:
                heapq.heappush(heap, (r, back[i], stop))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[data[i : ends[i]]])
            i = ends[i]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and how many each text has."""
        if len(self.limits) > REMEMBERED:
            self.reset()
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        if not joined:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        first = np.zeros(len(joined), bool)
        begins = (np.cumsum(lengths) - lengths)[lengths > 0]
        first[begins] = True
        cuts = np.flatnonzero(slice_starts(code_points(joined), first))
        bounds = [*cuts.tolist(), len(joined)]
        pieces = map(joined.__getitem__, map(slice, bounds, bounds[1:]))
        at = np.fromiter(map(self.__getitem__, pieces), np.int64, len(cuts))
        limits = np.array(self.limits)
        sizes = limits[at + 1] - limits[at]
        ends = np.cumsum(sizes)
        ids = np.array(self.held)[np.repeat(limits[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        counts = np.zeros(len(texts), np.int64)
        counts[lengths > 0] = np.add.reduceat(sizes, np.searchsorted(cuts, begins))
        return ids, counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@functools.cache
def load_encoder(path: str) -> Encoder:
    """The encoder for a file of base64 byte sequences and ranks, loaded once in each worker."""
    with open(path, "rb") as lines:
        return Encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def ranks_path(folder: str | None = None) -> str:
    """Path of the rank file in a tokenizer folder, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def text_groups(texts: list[str | None], size: int = SLICE) -> Iterator[list[str]]:
    """Whole texts (null as empty) in groups that pass ``size`` characters by one text at most."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: id, ``ids`` and ``ends`` (each token's end in the text's UTF-8 bytes).

    Null and empty texts have no tokens. Repeated rows are encoded alike; other columns are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks)
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(1).to_pylist()):
                ids, counts = encoder.encode(group)
                limits = np.concatenate(([0], np.cumsum(counts)))
                ends = np.concatenate(([0], np.cumsum(encoder.sizes[ids])))
                ends = ends[1:] - np.repeat(ends[limits[:-1]], counts)
                lists = [pa.ListArray.from_arrays(limits.astype(np.int32), pa.array(x.astype(np.int32))) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *lists], ["id", "ids", "ends"])
                at += len(group)

    kind = docs.schema[id].dataType.simpleString()
    rows = in_small_batches(docs).select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>, ends array<int>").withColumnRenamed("id", id)


def decode_ids(rows: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """``rows`` with a binary column ``decoded``: the bytes of their token ids (none for null)."""

    @F.pandas_udf("binary")
    def decoded(lists: pd.Series) -> pd.Series:
        encoder = load_encoder(ranks)
        return pd.Series([b"" if x is None else encoder.decode(np.asarray(x, np.int64)).tobytes() for x in lists])

    return rows.withColumn("decoded", decoded(rows[ids]))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    ranks = ranks_path(tokenizers)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_ids(encode_texts(docs, ranks).drop("ends"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
