"""Training corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents its predecessor kept and returns them, whole and
with the same columns; the last one returns where their tokens go. Stages are
written to the shared work folder in between, so a lost executor costs a part of
one stage. Stages look at ``doc_id`` and ``text`` (a null text counts as empty)
and leave all other columns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomkit.llm import decontamination, jobs, quality, secret_scan, simhash
from fathomkit.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    model = quality.fit_quality(docs, jobs.table(spark, sf_dir, "labels").where(~jobs.held_out()))
    return docs.where(quality.quality_score(model) >= jobs.QUALITY_THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows that share an id are one document; rows without an id stay.
    """
    prints = simhash.with_fingerprints(docs.select("doc_id", "text"), jobs.SIMHASH_SHINGLE_WORDS).drop("text")
    groups = simhash.near_duplicates(saved(prints, "simhash"), jobs.SIMHASH_MAX_DISTANCE)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(saved(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = "_benchmark_matches"
    matched = decontamination.with_benchmark_matches(docs, jobs.table(spark, sf_dir, "benchmark"), found)
    return matched.where(F.size(f"{found}.hits") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind; no document goes."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and give each piece its place in a training sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
