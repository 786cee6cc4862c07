"""Rank documents by quality from preference pairs (Bradley-Terry).

Of two labelled texts, one good and one poor, the good one should score
higher. Logistic loss on the difference of their features learns one weight
per feature; a text's score is the weighted sum. The cut between good and poor
is the quantile of labelled scores that matches the share of poor labels.

Every labelled text is learned from. The texts are dealt to groups, and in a
group each good text is compared with each poor one, so the work grows with the
texts and not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labels import held_out, open_labels
from shelfwise.llm.text import whole_text, with_computed, word_bytes
from shelfwise.llm.text_stats import text_stats
from shelfwise.session import WorkTables

# Texts of the rarer kind in a group.
GROUP_TEXTS = 200
PENALTY = 1e-3
# The fit ends after so many steps, or once no weight moves by more than this.
STEPS, SETTLED = 25, 1e-6
# Decimals of the weighted sums among which the cut is found.
CUT_DECIMALS = 3
# Scores from here on mean good.
CUT = 0.7


class Ranking(NamedTuple):
    """Feature weights, and the weighted sum at which a text counts as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float


def features(text: str) -> list[float]:
    """Shares between 0 and 1 that describe the form of a text; their square roots bring out small shares."""
    s, words = text_stats(text), word_bytes(text)
    letters = sum(map(str.isalpha, text))
    chars, count = max(s.word_chars, 1), max(s.n_words, 1)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    shares = [
        s.n_symbols / chars, s.n_repeat_words / count, s.n_dup_lines / (text.count("\n") + 1), doubled / count,
        sum(map(str.isupper, text)) / max(letters, 1), 1 - min(letters, chars) / chars, text.count("!") / chars,
        words.count(b"|") / count, len(set(words)) / count, min(s.word_chars / count, 20) / 20,
    ]
    return [v for share in shares for v in (share, share**0.5)] + [1 / (1 + s.n_words) ** 0.5]


def weighted_sum(ranking: Ranking) -> Column:
    """The weighted sum of a row's standardised ``features``."""
    terms = [(F.get("features", F.lit(i)) - float(m)) * float(w / s)
             for i, (m, s, w) in enumerate(zip(ranking.mean, ranking.scale, ranking.weights))]
    return reduce(add, terms)


def slopes(ranking: Ranking) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the number of pairs in its groups and the slope and curvature of their loss, in one list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(ranking.weights)
        pairs, slope, curve = 0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            for group in zip(batch.column("good"), batch.column("poor")):
                good, poor = ((side.values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - ranking.mean)
                              / ranking.scale for side in group)
                miss = 1 / (1 + np.exp(np.clip((good @ ranking.weights)[:, None] - poor @ ranking.weights, -30, 30)))
                bend = miss * (1 - miss)
                across = good.T @ bend @ poor
                pairs += miss.size
                slope += good.T @ miss.sum(1) - poor.T @ miss.sum(0)
                curve += (good.T * bend.sum(1)) @ good + (poor.T * bend.sum(0)) @ poor - across - across.T
        yield pa.RecordBatch.from_arrays([pa.array([[float(pairs), *slope, *curve.ravel()]])], names=["sums"])

    return run


def learn(known: DataFrame, tables: WorkTables) -> Ranking:
    """Fit the ranking to (doc_id, label, features); with labels of one kind only, every text scores alike."""
    width = len(features(""))
    columns = [F.get("features", F.lit(i)) for i in range(width)]
    good, poor, *spread = known.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *map(F.avg, columns),
                                    *map(F.stddev_pop, columns)).first()
    if not good or not poor:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0 if good else 1.0)
    ranking = Ranking(np.array(spread[:width]), np.array(spread[width:]) + 1e-6, np.zeros(width), 0.0)

    side = lambda label: F.collect_list(F.when(F.col("label") == label, F.col("features")))
    group = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, min(good, poor) // GROUP_TEXTS)))
    groups = tables.save(known.groupBy(group.alias("group")).agg(side(1).alias("good"), side(0).alias("poor"))
                         .drop("group"), "groups")
    for _ in range(STEPS):
        pairs, *sums = np.sum([r.sums for r in groups.mapInArrow(slopes(ranking), "sums array<double>").collect()], axis=0)
        slope = np.array(sums[:width]) / pairs - PENALTY * ranking.weights
        curve = np.reshape(sums[width:], (width, width)) / pairs + PENALTY * np.eye(width)
        move = np.linalg.solve(curve, slope)
        ranking = ranking._replace(weights=ranking.weights + move)
        if np.abs(move).max() < SETTLED:
            break

    counts = sorted((r.at, r.n) for r in known.groupBy(F.round(weighted_sum(ranking), CUT_DECIMALS).alias("at"))
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    below = np.cumsum([n for _, n in counts])
    return ranking._replace(cut=float(counts[int(np.searchsorted(below, poor, side="right"))][0]))


def classified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: (doc_id, score). Null texts count as empty; labels serve only to learn."""
    tables = WorkTables(docs.sparkSession, "quality")
    described = tables.save(with_computed(docs.select("doc_id", whole_text().alias("text")), "features array<double>",
                                          lambda: lambda _, texts: [[features(t) for t in texts]]), "features")
    known = described.join(open_labels(labels, "quality").where(F.col("label").isin(0, 1)), "doc_id")
    ranking = learn(known, tables)
    # The cut scores ``CUT``.
    beyond = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), weighted_sum(ranking) - ranking.cut))
    return tables.finish(described.select(
        "doc_id", (1 / (1 + F.exp(-beyond) * ((1 - CUT) / CUT))).alias("score")))


def document_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return classified(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
