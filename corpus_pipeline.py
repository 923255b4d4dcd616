"""Prepare a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus tables and ``docs`` what the
stage before it kept, and returns a DataFrame that is written as Parquet and read again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.bpe import decode, default_vocabulary, encode
from reelstar.llm.mixing import take_mix
from reelstar.llm.near_duplicates import without_near_duplicates
from reelstar.llm.quality import apply_quality_rules
from reelstar.llm.secrets import redact, scan_secrets
from reelstar.llm.text import read_table
from reelstar.session import run_dir


def _beside(docs: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns; those of ``docs`` keep their values, whatever their names."""
    own = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return apply(docs.withColumnsRenamed(own)).select([F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _beside(docs, lambda renamed: apply_quality_rules(renamed, read_table(spark, folder, "labels")).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id."""
    return without_near_duplicates(docs, run_dir(spark, "near-duplicates"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    masked = _beside(docs, lambda renamed: redact(scan_secrets(renamed, run_dir(spark, "secret-ledger"))))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for; a document taken more than once has as many rows."""
    return take_mix(docs, run_dir(spark, "mixing"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = default_vocabulary()
    encoded = encode(docs.select("doc_id", "source", "text"), vocabulary).withColumn("ids", F.col("token_ids"))
    return decode(encoded, vocabulary, "ids").select(
        "doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"), "token_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; intermediate tables go to the session's shared folder."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
