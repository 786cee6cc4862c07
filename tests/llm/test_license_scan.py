"""License phrases and notices equal a search of every block. The notices quoted are common public wordings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shelfwise.llm import license_scan as scan


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_phrases(words: list[str]) -> list[tuple[int, str]]:
    found = [(i, label) for label, p in scan.PHRASES.items() for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return sorted(found)


def plain_labels(words: list[str]) -> set[str]:
    """Templates that some block around one of their words holds."""
    return {label for label, t in scan.TEMPLATES.items() for need in [set(t.split())]
            for i, w in enumerate(words) if w in need
            and 100 * len(need & set(words[max(0, i - 17):i + 18])) >= 90 * len(need)}


def check(docs) -> None:
    rows = scan.license_notices(docs).select("row.text", "found").collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = plain_words(r.text)
        assert r.found.n_words == len(words)
        assert sorted((p.start, p.label) for p in r.found.phrases) == plain_phrases(words)
        found, every = {n.label for n in r.found.notices}, plain_labels(words)
        assert found <= every
        # A notice in one piece is never missed.
        whole = {label for label, t in scan.TEMPLATES.items() if f" {t} " in f" {' '.join(words)} "}
        assert whole <= found


def test_corpus(spark, tables_medium):
    check(spark.read.parquet(f"{tables_medium}/documents.parquet"))


def test_notices_with_changed_words(docs_of):
    rng = random.Random(3)
    texts = []
    for t in scan.TEMPLATES.values():
        for changes in (0, 1, 2):
            words = t.upper().split()
            for i in rng.sample(range(len(words)), changes):
                words[i] = "other"
            filler = lambda: " ".join(rng.choice(["the", "of", "a", "and", "or", "w1"]) for _ in range(rng.randrange(60)))
            texts.append(f"{filler()}\n * {', '.join(words)}. {filler()}")
    check(docs_of(texts))


def test_odd_rows(spark, docs_of):
    texts = ["", None, "...", "MIT License MIT license", "cc-by cc by", "mar\u212A MAR\u212A", "GNU General Public License\u212A", "\u212A mit licensÉ", "mité license", "İ CC BY",
             "x " * 200_000 + "apache license", "GNU General Public", "license apache"]
    docs = docs_of([*texts, *texts]).withColumns({"found": F.lit(1), "a.b": F.lit(2), "words": F.lit(3)})
    check(docs)
    check(docs.limit(0))


def test_one_word_tells_licenses_apart(docs_of):
    texts = ["Licensed under CC BY-SA 4.0.", "Released under the Apache License", "Licensed under CC BY-NC 4.0."]
    rows = scan.license_notices(docs_of(texts)).select("row.doc_id", "found.notices.label").collect()
    assert {r.doc_id: set(r.label) for r in rows} == {0: {"cc-by-sa-4.0"}, 1: set(), 2: {"cc-by-nc-4.0"}}
