"""The manifest equals trees built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import merkle

CONTENT = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in CONTENT])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per leaf its siblings from the leaf up."""
    proofs, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 3):
            family = nodes[at:at + 3]
            for k, (_, below) in enumerate(family):
                for i in below:
                    proofs[i] += [d for j, (d, _) in enumerate(family) if j != k]
            parents.append((h(*[d for d, _ in family]), [i for _, below in family for i in below]))
        nodes = parents
    return nodes[0][0], proofs


def plain_manifest(rows) -> list[tuple]:
    groups = {}
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, plain_leaf(r))):
        groups.setdefault(r.source, []).append(r)
    trees = [plain_tree([plain_leaf(r) for r in g]) for g in groups.values()]
    root, upper = plain_tree([top for top, _ in trees])
    return [(r.doc_id, plain_leaf(r), top, root, h(*proof, *above))
            for g, (top, proofs), above in zip(groups.values(), trees, upper) for r, proof in zip(g, proofs)]


def check(docs) -> None:
    found = merkle.manifest(docs, CONTENT, group="source", order="doc_id", keep=["doc_id"])
    found = found.withColumns({"proof": merkle.proof_digest(F.col("path")), "again": merkle.folded(F.col("leaf"), F.col("path"))})
    rows = found.collect()
    assert all(r.again == r.root for r in rows)
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in rows), key=lambda t: str(t))
    assert got == sorted(plain_manifest(docs.select(*CONTENT).collect()), key=lambda t: str(t))


def test_corpus(spark, tables_medium):
    check(spark.read.parquet(f"{tables_medium}/documents.parquet"))


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [4, 9, 10], [1500, 1, 27, 28]])
def test_trees_of_many_shapes(spark, sizes):
    rng = random.Random(len(sizes))
    rows = [(rng.randrange(10**9), f"t{i}\né", "en", None if s == 1 else f"s{s}", i) for s, n in enumerate(sizes) for i in range(n)]
    rng.shuffle(rows)
    check(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_many_small_groups(spark):
    check(spark.range(900).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(None).cast("string").alias("lang"),
                                  F.concat(F.lit("host"), F.col("id")).alias("source"), F.lit(1).alias("n_chars")))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "", "", 0), (1, "", "", "", 0), (1, "a", "", "", 0), (2, "x" * 10**6, "en", "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    check(docs.withColumns({"group": F.lit(1), "leaf": F.lit(2), "a.b": F.lit(3), "tree": F.lit(4)}))
    assert merkle.manifest(docs.limit(0), CONTENT, group="source", order="doc_id").count() == 0


def test_a_changed_row_leads_to_another_root(spark, docs_of):
    rows = merkle.manifest(docs_of(["a", "b", "c", "d"]), ["text"], group="source", order="doc_id", keep=["doc_id"])
    wrong = rows.select(merkle.folded(merkle.row_digest(F.lit("z")), F.col("path")).alias("r"), "root").collect()
    assert all(r.r != r.root for r in wrong)
