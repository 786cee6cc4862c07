"""Prepare raw documents for training a language model, stage by stage.

Rejected, then repeated documents go; secrets are hidden; sources are mixed to
their target weights; the mix is encoded into pieces. Each stage reads what the
one before it wrote, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, mixing, quality_rules, secret_scan, sentencepiece_codec
from shelfwise.session import new_work_dir


def reject_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return jaccard_join.one_of_each_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with secrets replaced by their kind, and lengths to match."""
    clean = secret_scan.redacted_documents(docs, new_work_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix, each document as often as it is taken."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as piece ids instead of text."""
    return sentencepiece_codec.encoded(docs, sentencepiece_codec.load_vocabulary())


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
