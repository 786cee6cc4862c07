"""Source mixing: targets by water filling, taken words near the targets, reruns alike."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import mixing
from shelfwise.llm.text import whole_text, word_count


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, cap=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, target = share * sum(sizes.values()), set(), {}
    while True:
        open_ = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > cap * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
            full.add(s)


def test_targets_refill_until_none_is_above(spark):
    for sizes in ({"a": 10, "b": 100, "c": 1000, None: 40}, {"x": 7}, {"a": 0, "B": 5, "é": 50, "z": 3}):
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(totals).collect()}
        assert got == pytest.approx(plain_targets(sizes))


def test_taken_words_come_near_the_target_and_reruns_agree(spark, tables_small):
    rows = mixing.mixture(spark, tables_small).collect()
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    assert len(rows) == docs.count()
    sources = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    taken, target, largest = {}, {}, {}
    for r in rows:
        s = sources[r.doc_id]
        assert r.taken % max(r["size"], 1) == 0 and 0 <= r.taken <= 2 * r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        largest[s] = max(largest.get(s, 0), r["size"])
        target[s] = r.target
    for s in taken:
        assert abs(taken[s] - target[s]) <= largest[s]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r.doc_id, r.taken) for r in mixing.mixture(spark, tables_small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_odd_rows(spark, docs_of):
    docs = docs_of(["a b c", "a b c", None, "", "one " * 5000]).withColumn("size", F.lit("clash"))
    docs = docs.union(docs.limit(1)).withColumn("source", F.when(F.col("doc_id") > 1, F.col("source")))
    mixed = mixing.mix(docs, word_count(whole_text()))
    assert mixed.count() == 6
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(docs_of([]), word_count(whole_text())).count() == 0
