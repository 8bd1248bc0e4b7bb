"""Write and read web archives (WARC 1.1) as a Spark data source.

``write_archives`` stores pages with equal payloads once and refers to them from revisit records. Reading
plans one partition per file, takes filters on the record type and other header columns, parses a
record's headers first, and passes over the payloads of records that nobody asked for.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StringType

from earnwise.session import scratch_folder

# Columns read from header fields; the last one is an extension that revisits need.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MANIFEST = "_archives-"
FILE_BYTES = 1 << 28
CHUNK = 1 << 16


def digest_of(payload: bytes) -> str:
    """The digest as archives state it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(text: str) -> str:
    """A header value on one line, whatever the data holds."""
    return " ".join(text.split())


def record_bytes(row: dict) -> bytes:
    """One record, compressed on its own, with its compressed size in the gzip header's ``sl`` field."""
    block = b"" if row["record_type"] == "revisit" else HTTP_HEAD + (row["payload"] or b"")
    fields = {h: row[c] for c, h in HEADERS.items() if row.get(c) is not None}
    fields |= {"WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), "Content-Type": "application/http; msgtype=response"}
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    head = "".join(f"{k}: {_line(v)}\r\n" for k, v in fields.items())
    data = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(3, wbits=-15)
    packed = deflate.compress(data) + deflate.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(packed) + 32, len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Inflated(io.RawIOBase):
    """Uncompressed bytes of one gzip member, inflated only as far as they are read."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.inflate, self.begin = file, zlib.decompressobj(31), file.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        data = b""
        while not data and not self.inflate.eof:
            more = self.inflate.unconsumed_tail or self.file.read(CHUNK)
            if not more:
                raise EOFError("the archive ends within a record")
            data = self.inflate.decompress(more, len(out))
        out[: len(data)] = data
        return len(data)

    def leave(self, size: int | None) -> None:
        """Move the file to the next member, by its known size or by inflating the rest."""
        if size is None:
            while self.read(CHUNK):
                pass
            size = self.file.tell() - len(self.inflate.unused_data) - self.begin
        self.file.seek(self.begin + size)


def _member_size(file: BinaryIO) -> int | None:
    """The compressed size of the gzip member that starts here, if its header says so."""
    start = file.tell()
    head = file.read(24)
    file.seek(start)
    return struct.unpack("<I", head[16:20])[0] if len(head) == 24 and head[3] == 4 and head[12:14] == b"sl" else None


def read_records(file: BinaryIO, wanted: dict[str, set[str]], payloads: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an open archive, compressed record by record or plain.

    Only records whose header columns hold one of the ``wanted`` values are returned, and blocks are
    read only for those, and only with ``payloads``.
    """
    while magic := file.read(2):
        file.seek(-2 if len(magic) == 2 else -1, 1)
        packed = magic == b"\x1f\x8b"
        size = _member_size(file) if packed else None
        member = _Inflated(file) if packed else None
        data = io.BufferedReader(member, 4096) if packed else file
        version = data.readline()
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError("not a WARC record")
            continue
        fields = {}
        while (line := data.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        length, payload = int(fields.get("content-length", 0)), None
        take = all(row[c] in values for c, values in wanted.items())
        if take and payloads and row["record_type"] != "revisit":
            block = data.read(length)
            length = 0
            http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if http else block
            if (row["payload_digest"] or "").startswith("sha1:") and digest_of(payload) != row["payload_digest"]:
                raise ValueError(f"the payload of {row['record_id']} does not fit its digest")
        if packed:
            member.leave(size)
        else:
            file.seek(length + 4, 1)
        if take:
            yield (*row.values(), payload)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


def store_address(path: str) -> str:
    """The address as the file library names it: Spark's connectors call the same S3 store ``s3a`` or ``s3n``."""
    return re.sub(r"^s3[an]://", "s3://", path)


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The store behind a folder's address, and the folder's path in it."""
    return fs.FileSystem.from_uri(store_address(path))


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = values & self.wanted.get(f.attribute[0], values)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        """The files that finished writes list, or every archive where none does."""
        store, path = file_store(self.path)
        names = [f.path for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.type == fs.FileType.File]
        lists = [n for n in names if posixpath.basename(n).startswith(MANIFEST)]
        if lists:
            names = [posixpath.join(path, f) for n in lists for f in json.loads(store.open_input_stream(n).read())]
        return [ArchiveFile(n) for n in sorted(names) if n.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            store, _ = file_store(self.path)
            with store.open_input_file(partition.path) as raw:
                yield from read_records(io.BufferedReader(raw, 1 << 20), self.wanted, self.payloads)


class ArchiveWriter(DataSourceArrowWriter):
    """Each task writes files of its own; only those of finished tasks are listed for readers."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = file_store(self.path)
        store.create_dir(path, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(posixpath.join(path, names[-1]), compression=None)
                out.write(record_bytes(row))
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = file_store(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(posixpath.join(path, f"{MANIFEST}{uuid.uuid4().hex}.json")) as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, path = file_store(self.path)
        for name in (f for m in messages if m for f in m.files):
            store.delete_file(posixpath.join(path, name))


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``; with the option ``payloads`` false, only headers are read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives in a folder. Filters on header columns are applied while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payloads", str(payloads)).load(path)


@F.pandas_udf(StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Hexadecimal digests in base 32."""
    return digests.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Add one record per row of ``pages`` to the archives in a folder.

    Of the rows with equal payloads of at least ``least_bytes``, the one with the largest id is stored as a
    response and the others as revisits of it; all smaller payloads are stored. A null page is
    empty; repeated rows of the stored id are stored each time; rows without an id revisit like others.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("stored"))
    rows = rows.join(stored, "digest", "left")
    again = F.coalesce(F.col("stored") > F.coalesce("id", F.lit(-(2**63))), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = rows.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        name("id").alias("record_id"),
        "target_uri",
        F.when(again, name("stored")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32("digest")).alias("payload_digest"),
        F.length("payload").cast("string").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and tell what they hold, with each stored payload measured anew."""
    path = scratch_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) AS long)")
    stored = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
