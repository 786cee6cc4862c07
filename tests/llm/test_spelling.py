"""Near words, forms and roots equal a comparison of all words. Misspelled words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import spelling


def plain_near(words: set[str]) -> dict[str, set[str]]:
    """Near words by trying every edit that makes a word shorter, or replaces a letter by a wild card."""
    by_gap, near = {}, {w: set() for w in words}
    for w in words:
        for i in range(len(w)):
            by_gap.setdefault((w[:i], w[i + 1:]), set()).add(w)
            shorter = w[:i] + w[i + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in by_gap.values():
        for w in group:
            near[w] |= group - {w}
    return near


def plain_variants(occurrences: list) -> dict:
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= 5 and c >= 3}
    near, form = plain_near(set(n)), {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o.encode()), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def check(spark, occurrences: list) -> None:
    rows = spelling.spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(got) == len(rows) and got == plain_variants(occurrences)


def test_corpus(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\w+"), F.lit(0))).alias("word"))
    check(spark, [r.word for r in words.collect()])


def test_chains_ties_and_odd_words(spark):
    counts = {"abcde": 3, "abcdf": 6, "abcff": 12, "abfff": 24, "zbcde": 6, "aaaaa": 5, "aaaaaa": 50, "aaaaaaa": 20, "éabcd": 9,
              "èabcd": 3, "𝄞abcd": 3, "abcd": 99, "bcde": 9, "rare1": 2, "": 5, "x" * 9_000: 3, "x" * 4_000 + "y" + "x" * 5_000: 7}
    check(spark, [w for w, n in counts.items() for _ in range(n)] + [None] * 4)
    check(spark, [])


@pytest.mark.parametrize("most", [3, 40, 10**6])
def test_near_words_do_not_depend_on_partition_size(spark, most):
    rng = random.Random(most)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(5, 11))) for _ in range(600)}
    words |= {"shared-beginning-" + "".join(rng.choice("abc") for _ in range(4)) for _ in range(60)}
    got = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), most).collect()
    assert all(r.near_n == len(r.near) for r in got)
    assert sorted((r.word, r.near) for r in got) == sorted((w, o) for w, near in plain_near(words).items() for o in near)


def test_the_acceptor_is_minimal():
    start = spelling.minimal_acceptor(sorted(a + b for a in ("walk", "talk", "call") for b in ("", "ed", "ing")))
    states, todo = set(), [start]
    while todo:
        if (s := todo.pop()) not in states:
            states.add(s)
            todo += s.arcs.values()
    # First, one after w or t, c, ca, cal, wa, wal, the end of the stem, e, i, in, and the end of all.
    assert len(states) == 12
