"""Reject documents that are too short, repeat themselves, or read unlike their language.

Every text gets its perplexity under a model of its own language, counted over
the whole corpus, each distinct text once. Clean prose of one language lies close together; upper-case
shouting and chains of one word fall below it, tables of loose words and
symbol noise above. A document outside its language's band is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import perplexity
from shelfwise.llm.text import whole_text, with_computed
from shelfwise.llm.text_stats import TextStats, text_stats
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.session import WorkTables

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Half a band is so many times the middle half's width; short texts scatter by so many bits / sqrt(characters).
BAND_WIDTHS = 4.0
# Half a band in bits at least, as texts that are nearly the same lie closer together than a language's prose.
LEAST_HALF = 0.15
SHORT_TEXT_BITS = 3.5
SCORES = ", ".join(f"{c} long" for c in TextStats._fields) + ", n_chars long, bits double"


def language(docs: DataFrame) -> Column:
    """The language tag in lower case with hyphens; texts without one share the empty tag."""
    return F.coalesce(F.translate(F.lower(F.trim("lang")), "_", "-"), F.lit(""))


def with_copies(texts: DataFrame) -> DataFrame:
    """``texts`` with ``copies``, the number of rows with the same language and text."""
    repeated = texts.groupBy("lang", "text_key").agg(F.count("*").alias("copies")).filter("copies > 1")
    return texts.join(checked_broadcast(repeated), ["lang", "text_key"], "left").withColumn(
        "copies", F.coalesce("copies", F.lit(1)))


def scored(docs: DataFrame) -> DataFrame:
    """Form counts and bits per character of every document (doc_id, lang, text)."""
    texts = docs.select("doc_id", language(docs).alias("lang"), F.xxhash64(whole_text()).alias("text_key"),
                        whole_text().alias("text"))
    models = perplexity.fit(with_copies(texts))

    def score(part: pa.RecordBatch, texts: list[str]) -> list:
        bits = np.full(len(texts), np.nan)
        for lang, at, own in perplexity.by_language(part.column("lang").to_pylist(), texts):
            # A language of empty texts only has no model.
            if lang in models:
                bits[at] = perplexity.bits_per_character(models[lang], own)
        counts = np.array([text_stats(t) for t in texts], np.int64)
        return [*counts.T, np.fromiter(map(len, texts), np.int64), pa.array(bits, from_pandas=True)]

    return with_computed(texts, SCORES, lambda: score)


def judged(docs: DataFrame) -> DataFrame:
    """Verdict on every document: form counts, ``bits``, its language's ``middle``, ``base_failed`` and ``kept``.

    A null text counts as empty and fails. Every row is judged for itself, so
    repeated rows get equal verdicts.
    """
    tables = WorkTables(docs.sparkSession, "quality")
    rows = tables.save(scored(docs), "scores")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", base_failed)
    quartiles = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000)
    distinct = rows.filter(~F.col("base_failed")).dropDuplicates(["lang", "text_key"])
    half = F.greatest(BAND_WIDTHS * (F.col("q")[2] - F.col("q")[0]), F.lit(LEAST_HALF))
    bands = distinct.groupBy("lang").agg(quartiles.alias("q")).select("lang", F.col("q")[1].alias("middle"), half.alias("half"))
    reach = F.sqrt(F.col("half") ** 2 + SHORT_TEXT_BITS**2 / F.col("n_chars"))
    inside = F.abs(F.col("bits") - F.col("middle")) <= reach
    return rows.join(checked_broadcast(bands), "lang", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows."""
    # A verdict depends on text and language only.
    rejected = judged(docs).filter(~F.col("kept")).select("text_key", "lang").distinct().alias("r")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(whole_text()).alias("text_key"), language(docs).alias("lang"))
    return keyed.join(rejected, ["text_key", "lang"], "left_anti").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judged(docs).select("doc_id", *TextStats._fields, "base_failed", "kept", "bits", "middle")
