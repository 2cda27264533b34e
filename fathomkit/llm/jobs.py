"""Jobs over a data folder: each applies one corpus operator to a whole table.

Tables are Parquet datasets in the folder (``documents.parquet`` and so on).
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomkit.llm import alignment, decontamination, fertility, lexical_search, packing, piece_counts, pseudonyms
from fathomkit.llm import quality, secret_scan, simhash
from fathomkit.llm import token_shards, vector_dedup, web_archive
from fathomkit.llm.storage import saved, ship_package
from fathomkit.session import new_work_dir

END_OF_DOCUMENT = 1
END_OF_PACKED_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
VECTOR_MIN_COSINE = 0.95
SEARCH_RESULTS = 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; the workers get what they need to run this package on it."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    return tokenizer("word_bpe_49k.json")


def token_shard_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and give each one's place and checksum."""
    folder = new_work_dir(spark, "token-shards")
    token_shards.write_token_shards(table(spark, data_dir, "documents"), folder, word_tokenizer(), END_OF_DOCUMENT)
    return token_shards.read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences; per piece its place and the checksum of its ids."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_pieces(docs, word_tokenizer(), SEQUENCE_TOKENS, END_OF_PACKED_DOCUMENT)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(saved(narrow, "packing"), SEQUENCE_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of each strong kind of secret, and all spans found."""
    found = secret_scan.with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_text(strong), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, table(spark, data_dir, "benchmark"), "m")
    n_hit = decontamination.hit_words("m")
    return found.select(
        "doc_id", "m.n_words", n_hit.alias("n_hit"), F.size("m.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "m.item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its fingerprint and the smallest document of its near-duplicate group."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    prints = simhash.with_fingerprints(docs, SIMHASH_SHINGLE_WORDS).drop("text")
    groups = simhash.near_duplicates(saved(prints, "simhash"), SIMHASH_MAX_DISTANCE)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality network on the labels outside the held-out part, and score all documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding how many others are nearly the same, its group, and whether it represents the group."""
    return vector_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), VECTOR_MIN_COSINE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and describe each record."""
    folder = new_work_dir(spark, "web-archive")
    web_archive.write_archive(table(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of words and of greedy word pieces."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pieces, last = (piece_counts.byte_level_pieces(word_tokenizer(), last=ends) for ends in (False, True))
    counted = piece_counts.with_piece_counts(docs, pieces, "c", last)
    return counted.select("doc_id", "c.n_words", F.col("c.n_pieces").alias("n_tokens"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    The secret comes from the setting ``spark.fathomkit.pseudonymKey``. Without it
    every run draws its own, and values are only linked within that run.
    """
    key = spark.conf.get("spark.fathomkit.pseudonymKey", "").encode() or secrets.token_bytes(32)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, key)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item the documents that share most of its rarer words."""
    found = lexical_search.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), SEARCH_RESULTS)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers match, and how usual their pairings are in the corpus."""
    both = alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = saved(both.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned-tokens")
    counts = saved(alignment.pair_counts(aligned), "token-pairs")
    return alignment.with_usual_partners(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its plain counts, how public vocabularies fit it, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    measured = fertility.measure_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), F.col("lang"))
    return fertility.judge_documents(saved(measured, "quality-rules")).select(
        "doc_id", *fertility.COUNTS, "base_failed", "kept", *fertility.MEASURES)
