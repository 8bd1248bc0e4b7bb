"""Pack documents into training sequences of fixed length, neighbours on a space-filling curve together.

Every document's token counts are hashed into a vector, projected to four dimensions and given a
key on a Hilbert curve, so that similar texts have near keys. The documents are laid end to end in
the order of the curve and cut at every full sequence. Only the last sequence needs padding.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnwise.llm import bpe
from earnwise.llm.batches import in_small_batches
from earnwise.session import cut_lineage

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 1024
END_OF_TEXT = 0
HASHED, DIMENSIONS, BITS = 1024, 4, 15
BLANKS = re.compile(r"\s{20000}")


@functools.cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer for a file of base64 byte sequences and ranks, loaded once in each worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells (one row each, coordinates below 2**bits).

    Skilling's method: undo the rotations bit by bit, from the highest, then Gray-decode and weave.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            turn = (x[i] >> bit) & 1 == 1
            swap = np.where(turn, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turn, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> bit) & 1
    return key


@functools.cache
def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))


def curve_keys(tokens: list[np.ndarray]) -> np.ndarray:
    """The curve keys of documents given by their token ids."""
    vectors = np.sqrt([np.bincount(ids % HASHED, minlength=HASHED) for ids in tokens])
    places = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ _projection()
    cells = np.clip((places + 4) / 8, 0, 1) * ((1 << BITS) - 1)
    return hilbert_keys(cells, BITS)


def id_type(vocabulary: int, end: int) -> str:
    """The smallest little-endian type that holds all token ids."""
    return "<u2" if max(vocabulary - 1, end) < 1 << 16 else "<u4"


def tokenize(docs: DataFrame, ranks: str, end: int = END_OF_TEXT, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, key, n, ids) of every whole text: curve key, number of tokens, and the ids as bytes.

    Each id takes two bytes where the vocabulary allows it, else four. A null text is empty; every document
    ends with the token ``end``.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks)
        kind = id_type(tokenizer.n_vocab, end)

        def encode(text: str) -> np.ndarray:
            # The library's pattern search overflows its stack on very long runs of blanks.
            if BLANKS.search(text):
                return bpe.load_encoder(ranks).encode([text])[0]
            return tokenizer.encode_to_numpy(text, disallowed_special=())

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [np.append(encode(t or ""), end).astype(kind) for t in part.column(1).to_pylist()]
                sizes = pa.array([len(x) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_keys(ids)), sizes, pa.array([x.tobytes() for x in ids], pa.binary())], ["id", "key", "n", "ids"]
                )

    kind = docs.schema[id].dataType.simpleString()
    return in_small_batches(docs).select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(tokenized, f"id {kind}, key long, n long, ids binary")


def places_along_curve(rows: DataFrame) -> DataFrame:
    """For rows (row, key, n): how many tokens lie before each one in the order of (key, row).

    The rows are range-partitioned, so copies with one key are split by row number. Only one sum for
    each partition is brought together.
    """
    ordered = cut_lineage(rows.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id()), "curve-order")
    sums = ordered.groupBy("part").agg(F.sum("n").alias("total"))
    bases = sums.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("key", "row")) - F.col("n")
    return ordered.select("row", "part", within.alias("within")).join(bases, "part").select("row", (F.col("base") + F.col("within")).alias("place"))


def pack_documents(docs: DataFrame, ranks: str, length: int = LENGTH, end: int = END_OF_TEXT, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, with little padding.

    One row for each piece: the document's id, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every token lies in exactly one piece, sequences are filled without
    gaps, and all but the last one are full. Repeated rows are packed as often as they occur, and texts of any
    length are packed whole.
    """
    tokens = cut_lineage(tokenize(docs, ranks, end, id, text).withColumn("row", F.monotonically_increasing_id()), "tokens")
    placed = tokens.join(places_along_curve(tokens.select("row", "key", "n")), "row").select("id", "n", "ids", "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, place = (batch.column(i).to_numpy() for i in (1, 3))
            first = place // length
            pieces = (place + n - 1) // length - first + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, place[doc]) - place[doc]
            size = np.minimum((sequence + 1) * length - place[doc], n[doc]) - start
            held = [np.frombuffer(x, f"<u{len(x) // k}").astype("<u4") for x, k in zip(batch.column(2).to_pylist(), n.tolist())]
            ids = [held[d][a : a + b].tobytes() for d, a, b in zip(doc.tolist(), start.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, size)), pa.array(ids, pa.binary()), *map(pa.array, (n[doc], sequence, place[doc] + start - sequence * length))],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(cut, schema).withColumnRenamed("id", id)


def ranks_path(folder: str | None = None) -> str:
    """Path of the rank file in a tokenizer folder, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the ids of a piece are given by checksum."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path(tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents' tokens in sequences for training.

    Null texts are empty, repeated rows are packed as often as they occur, and an empty table gives no sequence.
    """
    return pack_documents(docs, ranks_path())
