"""Token ids of a corpus as compressed shards with short-document access.

A shard folder holds two Parquet tables:

* ``dictionary``: one row with the zstandard dictionary and its SHA-256;
* ``blocks``: rows of a few hundred kilobytes. A block keeps consecutive
  documents in id order. Each document is a zstandard frame of its own, made
  with the shared dictionary, and ``offsets`` says where each frame begins in
  ``payload``. ``read_document`` fetches the block's row by its range of ids and
  unpacks a single frame.

Spark's own writer commits the files, so a task that is lost and repeated
leaves no half-written or doubled blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fathomkit.llm.encoding import ID_BYTES, text_encoder
from fathomkit.llm.rows import read_rows, write_batches

DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCUMENTS = 2000  # documents sampled for the dictionary, of which the short ones count
SHORT_CHARS = 2000  # a shared dictionary only helps short documents, so it learns from them
BLOCK_BYTES = 256 << 10
BLOCK_DOCUMENTS = 1024

BLOCKS = pa.schema([("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                    ("dictionary_sha256", pa.string()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())),
                    ("token_counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                    ("payload", pa.binary())])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A zstandard dictionary from serialized id arrays of short documents.

    The sample is about ``DICTIONARY_DOCUMENTS`` at most, however large the corpus; it only affects how well
    short documents compress. Too few or too uniform texts give an empty
    dictionary, which is plain zstandard.
    """
    short = docs.where(F.length("text").between(1, SHORT_CHARS)).select("text")
    share = min(1.0, DICTIONARY_DOCUMENTS / max(1, docs.count()))
    rows = short.sample(share, seed=0).collect()
    encoder = text_encoder(tokenizer_path)
    samples = [ids for ids in (encoder.encode(r.text) for r in rows) if ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the shard folder in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    blank text is a document of just ``end_id``. Null ids come first and
    repeated ids stay separate documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(docs, tokenizer_path)
    sha = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha, bytearray(dictionary))], "sha256 string, content binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    # An explicit number keeps partitions from being merged: encoding is the work, not moving bytes.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(partial(_to_blocks, tokenizer_path, end_id, dictionary, sha), from_arrow_schema(BLOCKS))
    blocks.write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def _to_blocks(tokenizer_path: str, end_id: int, dictionary: bytes, sha: str,
               batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(ID_BYTES, "little")
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
    shard = TaskContext.get().partitionId()

    def block(first: int, ids: list, counts: list[int], offsets: list[int], payload: list[bytes]) -> tuple:
        named = [i for i in ids if i is not None] or [None]
        return shard, first, sum(counts), sha, named[0], named[-1], ids, counts, offsets, b"".join(payload)

    def blocks() -> Iterator[tuple]:
        first, ids, counts, offsets, payload = 0, [], [], [0], []
        for doc_id, text in read_rows(batches):
            tokens = encoder.encode(text) + end
            payload.append(packer.compress(tokens))
            ids.append(doc_id)
            counts.append(len(tokens) // ID_BYTES)
            offsets.append(offsets[-1] + len(payload[-1]))
            if offsets[-1] >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                yield block(first, ids, counts, offsets, payload)
                first, ids, counts, offsets, payload = first + sum(counts), [], [], [0], []
        if ids:
            yield block(first, ids, counts, offsets, payload)

    yield from write_batches(blocks(), BLOCKS, batch_rows=64)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a shard folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the tokens of all documents before this one and ``ids``
    are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(from_arrow_schema(BLOCKS)).parquet(f"{folder}/blocks")
    sha, content = spark.read.parquet(f"{folder}/dictionary").first()
    # One row per shard file, so this window and the broadcast are as small as the file listing.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("first_token")).alias("start"),
        "dictionary_sha256", "doc_ids", "token_counts", "offsets", "payload")
    return placed.mapInArrow(partial(_from_blocks, bytes(content), sha), from_arrow_schema(DOCUMENTS))


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[bytes]:
    """The token ids of one document, or of each that has this id; none if there is no such document.

    Blocks lie in order of their ids, so Parquet's statistics leave the few that may hold it.
    """
    sha, content = spark.read.parquet(f"{folder}/dictionary").first()
    blocks = (spark.read.schema(from_arrow_schema(BLOCKS)).parquet(f"{folder}/blocks")
              .where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)).orderBy("shard", "first_token"))
    unpacker = _unpacker(bytes(content))
    found = []
    for block in blocks.select("dictionary_sha256", "doc_ids", "offsets", "payload").toLocalIterator():
        _check_dictionary(block["dictionary_sha256"], sha)
        for i, a, b in zip(block["doc_ids"], block["offsets"], block["offsets"][1:]):
            if i == doc_id:
                found.append(unpacker.decompress(block["payload"][a:b]))
    return found


def _unpacker(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _check_dictionary(made_with: str, sha: str) -> None:
    if made_with != sha:
        raise ValueError(f"block was made with dictionary {made_with}, the folder holds {sha}")


def _from_blocks(dictionary: bytes, sha: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = _unpacker(dictionary)

    def documents() -> Iterator[tuple]:
        for start, made_with, doc_ids, counts, offsets, payload in read_rows(batches):
            _check_dictionary(made_with, sha)
            view = memoryview(payload)
            for doc_id, n, a, b in zip(doc_ids, counts, offsets, offsets[1:]):
                yield doc_id, start, n, unpacker.decompress(view[a:b])
                start += n

    yield from write_batches(documents(), DOCUMENTS)
