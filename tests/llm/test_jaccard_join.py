"""Near-duplicate groups equal a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shelfwise.llm import jaccard_join as join
from shelfwise.llm.components import components


def shingles(text: str, k: int) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()


def plain_groups(texts: dict, k: int, percent: int) -> dict:
    sets = {d: shingles(t, k) for d, t in texts.items()}
    holders: dict = {}
    for d, s in sets.items():
        for one in s:
            holders.setdefault(one, []).append(d)
    near = {d: set() for d in texts}
    for d, s in sets.items():
        for other in {o for one in s for o in holders[one] if o > d}:
            if 100 * len(s & sets[other]) >= percent * len(s | sets[other]):
                near[d].add(other)
                near[other].add(d)
    group = {}
    for d in sorted(texts):
        stack = [d]
        while stack:
            if (x := stack.pop()) not in group:
                group[x] = d
                stack += near[x]
    return {d: (len(sets[d]), group[d]) for d in texts}


def check(docs, k: int, percent: int) -> None:
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.near_duplicate_groups(docs, k, percent).collect()}
    assert got == plain_groups(texts, k, percent)


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_corpus(spark, tables_medium, k, percent):
    check(spark.read.parquet(f"{tables_medium}/documents.parquet"), k, percent)


def edited_family(rng, texts: int, words: int, most_edits: int) -> list[str]:
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(texts):
        copy = base[:]
        for _ in range(rng.randrange(most_edits + 1)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("k,percent", [(3, 90), (5, 80)])
def test_families_around_the_limit(docs_of, k, percent):
    rng = random.Random(k)
    texts = [t for size, words, edits in ((60, 150, 6), (40, 40, 2), (30, 12, 1), (20, 700, 25))
             for t in edited_family(rng, size, words, edits)]
    check(docs_of(texts), k, percent)


def test_large_regions_in_blocks(docs_of, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SETS", 20)
    check(docs_of(edited_family(random.Random(1), 120, 150, 5)), 3, 90)


def test_long_unrelated_texts_with_a_common_phrase_stay_apart(docs_of):
    rng = random.Random(5)
    phrase = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join([*(f"w{rng.randrange(10**7)}" for _ in range(3000)), phrase]) for _ in range(200)]
    copy = texts[0].split()
    copy[100:3000:200] = ["changed"] * len(copy[100:3000:200])
    sets = [join.shingle_set(t, 5) for t in [*texts, " ".join(copy)]]
    vectors = join.CountVectors([join.count_vector(s).tobytes() for s in sets], np.array([len(s) for s in sets]), 80)
    near = vectors.near(np.array([0]), np.arange(1, len(sets)))
    assert near.tolist() == [False] * 199 + [True]
    check(docs_of([*texts, " ".join(copy)]), 5, 80)


def test_shorter_count_vectors_are_sums_of_longer_ones():
    s = join.shingle_set("a b " * 5 + " ".join(map(str, range(9000))), 5)
    few = np.minimum(np.bincount((s & np.uint64(63)).astype(int), minlength=64), 255)
    assert len(join.count_vector(s)) == 2048 and (join.folded(join.count_vector(s), 64) == few).all()


def test_odd_rows(docs_of):
    check(docs_of(["", None, " \n", "A b", "a B", "a b c", "same words here", "Same words here", "É x y z", "é x y z",
                   "long " * 60_000, "long " * 50_000]), 3, 90)
    assert join.near_duplicate_groups(docs_of([])).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
