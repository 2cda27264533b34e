"""Web pages as WARC archives with a two-level capture index.

Pages are written in the order of their address with the host reversed
(``com,example,blog)/path``), one compressed member per record, so an archive
holds neighbouring addresses. Beside each archive lies its capture index, which has
two levels: blocks of compressed lines (address, place in the archive), and at the
end a sparse directory with the first address and the place of each block. A
look-up searches the directory for the block and the block for the address, both by
halving, and then reads only the bytes of that record.

Both files are written by the tasks themselves, under names no other attempt uses.
A table with one row per archive says where its directory lies. Spark commits that
table, and only files it names belong to the archive: what a lost task left behind is
never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.rows import read_rows, write_batches
from fathomkit.llm.storage import saved

REVISIT_BYTES = 100  # shorter payloads are always stored whole
BLOCK_CAPTURES = 1000
BLOCK_BYTES = 8 << 20  # of archive that the captures of one block cover, so one read fetches them
ARCHIVE_BYTES = 1 << 30  # a task begins another archive beyond this
INDEX = ".index"  # added to the name of an archive
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()),
                      ("directory_start", pa.int64()), ("directory_length", pa.int64())])
BLOCKS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                    ("index_start", pa.int64()), ("index_length", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def address_key(url: str | Column) -> Column:
    """Host labels from the right, then path and query; no scheme, user, port or fragment."""
    text = F.regexp_replace(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), r"#.*$|[\x00-\x20]", "")
    host = F.lower(F.regexp_extract(text, r"^\w+://(?:[^/?@]*@)?([^/:?]*)", 1))
    path = F.regexp_replace(text, r"^\w+://[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  block_captures: int = BLOCK_CAPTURES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every page as a record below ``folder`` and commit the table of archives.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null html is an empty payload. Of equal payloads of ``REVISIT_BYTES`` or
    more, the page with the smallest id is stored and the others refer to it; a
    page without an id is stored itself.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = (rows.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
                .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Stored, so that Spark sees its size and can split the pages of one very common payload in the join.
    linked = rows.join(saved(repeated, "repeated-payloads"), "digest", "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = linked.select(address_key("url").alias("key"), "page_id", "url", "html", "digest", refers.alias("refers_to")) \
        .repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id")
    write = partial(_write_records, f"{folder}/archives", date, block_captures, archive_bytes)
    ordered.mapInArrow(write, from_arrow_schema(ARCHIVES)).write.parquet(f"{folder}/directory")


class _Archive:
    """An archive file and its capture index, written side by side."""

    def __init__(self, folder: str, block_captures: int):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        self.file, self.block_captures = f"{folder}/{name}", block_captures
        self.records = system.open_output_stream(f"{path}/{name}", compression=None)
        self.index = system.open_output_stream(f"{path}/{name}{INDEX}", compression=None)
        self.size = self.block_start = self.index_size = 0
        self.captures: list[tuple] = []
        self.directory: list[tuple] = []
        self.last_key = ""

    def add(self, key: str, record: bytes) -> None:
        self.records.write(record)
        self.captures.append((key, self.size - self.block_start, len(record)))
        self.size, self.last_key = self.size + len(record), key
        if len(self.captures) >= self.block_captures or self.size - self.block_start >= BLOCK_BYTES:
            self._end_block()

    def _end_block(self) -> None:
        block = _pack(self.captures)
        self.index.write(block)
        self.directory.append((self.captures[0][0], self.block_start, self.size - self.block_start, self.index_size, len(block)))
        self.index_size, self.block_start, self.captures = self.index_size + len(block), self.size, []

    def close(self) -> tuple:
        """The archive's row of ``ARCHIVES``, once both files are complete."""
        if self.captures:
            self._end_block()
        directory = _pack(self.directory)
        self.index.write(directory)
        self.index.close()
        self.records.close()
        return self.directory[0][0], self.last_key, self.file, self.index_size, len(directory)


def _write_records(folder: str, date: str, block_captures: int, archive_bytes: int,
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def archives() -> Iterator[tuple]:
        archive = None
        for key, page_id, url, html, digest, refers_to in read_rows(batches):
            archive = archive or _Archive(folder, block_captures)
            archive.add(key, gzip.compress(_record(page_id, url, html.encode(), digest, refers_to, date), 4, mtime=0))
            if archive.size >= archive_bytes:
                yield archive.close()
                archive = None
        if archive:
            yield archive.close()

    yield from write_batches(archives(), ARCHIVES)


def _pack(lines: list[tuple]) -> bytes:
    """Lines of a key, which holds no spaces, and numbers."""
    return zlib.compress("\n".join(" ".join(map(str, line)) for line in lines).encode())


def _unpack(data: bytes) -> list[tuple]:
    lines = (line.split(" ") for line in zlib.decompress(data).decode().split("\n"))
    return [(key, *map(int, numbers)) for key, *numbers in lines]


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", "X-Payload-Length": len(payload)}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """One uncompressed record as a row of ``RECORDS``; a stored payload is held against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    named = lambda field: int(v) if (v := fields[field][len("<urn:page:"):-1]) else None
    url, digest = fields["WARC-Target-URI"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return (named("WARC-Record-ID"), url, int(fields["X-Payload-Length"]), digest, "revisit", named("WARC-Refers-To"), None)
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return named("WARC-Record-ID"), url, len(payload), digest, "response", None, payload


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive folder, a range of bytes per index block at a time.

    Revisits have no ``payload``; their digest and size are those of the page
    they refer to.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _archives(spark, folder).mapInArrow(_list_blocks, from_arrow_schema(BLOCKS))
    return blocks.repartition(tasks, "file", "start").mapInArrow(_read_blocks, from_arrow_schema(RECORDS))


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(ARCHIVES)).parquet(f"{folder}/directory")


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from write_batches(((file, *places) for _, _, file, at, size in read_rows(batches)
                              for _, *places in _unpack(_read_range(file + INDEX, at, size))), BLOCKS)


def _read_range(file: str, start: int, length: int) -> bytes:
    system, path = fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as f:
        return f.read_at(length, start)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        for file, start, length, index_start, index_length in read_rows(batches):
            data = _read_range(file, start, length)
            for _, at, size in _unpack(_read_range(file + INDEX, index_start, index_length)):
                yield parse_record(gzip.decompress(data[at : at + size]))

    yield from write_batches(records(), RECORDS)


def look_up(spark: SparkSession, folder: str, url: str) -> list[tuple]:
    """The records of one address, as rows of ``RECORDS``, reading only their bytes.

    Archives hold ranges of addresses, so the table's statistics leave the few that
    may hold this one.
    """
    key = spark.range(1).select(address_key(F.lit(url))).first()[0]
    archives = _archives(spark, folder).where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("file")
    found = []
    for _, _, file, at, size in archives.toLocalIterator():
        directory = _unpack(_read_range(file + INDEX, at, size))
        b = max(0, bisect_left(directory, (key,)) - 1)  # the block before the first that begins with the address may end with it
        while b < len(directory) and directory[b][0] <= key:
            _, start, _, index_start, index_length = directory[b]
            captures = _unpack(_read_range(file + INDEX, index_start, index_length))
            k = bisect_left(captures, (key,))
            while k < len(captures) and captures[k][0] == key:
                _, at, size = captures[k]
                found.append(parse_record(gzip.decompress(_read_range(file, start + at, size))))
                k += 1
            b += 1
    return found
