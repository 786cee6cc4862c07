"""Fingerprints: edits by a plain loop, estimates near exact shingle overlap."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import fingerprint as fp


def shingles(text: str) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def jaccard(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(spark, docs, tables) -> None:
    docs.write.parquet(f"{tables}/documents.parquet")
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = {r.doc_id: r for r in fp.document_fingerprints(spark, str(tables)).collect()}
    assert len(got) == len(texts)
    errors = []
    for i, (doc, text) in enumerate(texts):
        after, r = texts[(i + 1) % len(texts)][1], got[doc]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [r.near_edited - jaccard(text, edited), r.near_next - jaccard(text, after)]
    assert max(map(abs, errors)) < 0.2 and sum(map(abs, errors)) / len(errors) < 0.03


def test_corpus(spark, tables_small, tmp_path):
    check(spark, spark.read.parquet(f"{tables_small}/documents.parquet"), tmp_path)


@pytest.mark.parametrize("texts", [
    ["only one text of six words"], ["", None, "a b", "a b"], [(-5, "x y z"), (10**15, "é" * 9), (3, "w " * 30_000)]])
def test_odd_rows(spark, docs_of, tmp_path, texts):
    check(spark, docs_of(texts), tmp_path)


def test_empty_table(spark, docs_of, tmp_path):
    docs_of([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert fp.document_fingerprints(spark, str(tmp_path)).count() == 0


def test_sketches_merge_and_estimate(spark):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: i.cast("string")), " ")
    half = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1500)), lambda i: i.cast("string")), " ")
    a, b = fp.sketch(words), fp.sketch(half)
    r = spark.range(1).select(
        fp.distinct_shingles(a).alias("n"), fp.containment(b, a).alias("inside"), fp.containment(a, b).alias("part"),
        (fp.merged(a, b) == a).alias("same"), fp.resemblance(a, a).alias("self")).first()
    assert r.n == pytest.approx(2996, rel=0.25) and r.inside > 0.75 and r.part == pytest.approx(0.5, abs=0.15)
    assert r.same and r.self == 1.0
