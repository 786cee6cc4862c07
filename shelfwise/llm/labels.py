"""Labelled documents: a fixed held-out fold, and bounded samples of the others to learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_text

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learned from; a null id counts as the text ``""``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def open_labels(labels: DataFrame, label: str) -> DataFrame:
    """Distinct (doc_id, label) outside the held-out fold."""
    return (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
            .select("doc_id", F.col(label).cast("int").alias("label")).distinct())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """Up to ``rows`` labelled documents outside the held-out fold, as (text, label), in a fixed pseudo-random order.

    Only ids are sorted; texts are fetched for the chosen ones.
    """
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = open_labels(labels, label).withColumn("turn", order).orderBy("turn", "doc_id", "label").limit(rows)
    return (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
            .toPandas().sort_values(["turn", "doc_id", "text", "label"])[["text", "label"]].reset_index(drop=True))
