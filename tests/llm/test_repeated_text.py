"""Repeated text: bytes removed equal a plain scan over all 50-byte strings."""

from __future__ import annotations

import hashlib
import random

from shelfwise.llm import repeated_text


def plain(texts: dict) -> dict:
    raw = {d: (t or "").encode() for d, t in texts.items()}
    first: dict = {}
    for d in sorted(raw):
        for i in range(len(raw[d]) - 49):
            first.setdefault(raw[d][i:i + 50], d)
    out = {}
    for d, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[d] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def check(spark, docs, tables) -> None:
    docs.write.parquet(f"{tables}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_text.document_remains(spark, str(tables)).collect()}
    assert got == plain({r.doc_id: r.text for r in docs.collect()})


def test_corpus(spark, tables_small, tmp_path):
    check(spark, spark.read.parquet(f"{tables_small}/documents.parquet").repartition(5), tmp_path)


def test_crowds_and_small_gatherings(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    want = plain({r.doc_id: r.text for r in docs.collect()})
    got = repeated_text.without_repeats(docs.repartition(5), gathered=500, crowd=3).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want


def test_overlaps_and_limits(spark, docs_of, tmp_path):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randrange(1, 9)))
    pool = ["".join(word() for _ in range(30)) for _ in range(6)]
    texts = ["".join(rng.choice([word(), rng.choice(pool)[rng.randrange(40):][:rng.randrange(30, 90)]]) for _ in range(12))
             for _ in range(60)]
    a = "0123456789" * 5
    texts += [a, a, a[:49], "x" + a[:49], a + "y", "ha " * 400, "ha " * 300, "", None, "ß" * 25, "ß" * 26]
    check(spark, docs_of(texts), tmp_path)


def test_empty_table(spark, docs_of, tmp_path):
    check(spark, docs_of([]), tmp_path)
