"""Find license notices: known phrases, and text blocks that hold nearly all words of a notice.

The second is an exact set-similarity join between text blocks and templates.
Words are put in one global order, the rarest of the corpus first. A block that
holds enough of a template holds one of its few rarest words (prefix filter), so
only blocks around these are looked at; they must have enough words at all
(length filter), and enough of them past the rare word in that order (position
filter). What passes is compared in full.

Templates are few, so their index travels with the query: no text is shuffled,
and however often a document or notice repeats, it hinders no other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_text

# Runs of digits, letters and all characters beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# Opening words of common license notices, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-notice": "you may not use this file except in compliance with the license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-release": "released under the mit license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license",
    "no-warranty": "the software is provided as is without warranty of any kind express or implied",
}
# Part of a template's distinct words that a block must hold. Short notices must so be complete, since one word
# often tells two licenses apart.
PERCENT = 90
# A block reaches so many words to both sides of a rare word; no template is longer than one side and that word.
REACH = 17
FOUND = "struct<n_words:int,phrases:array<struct<start:int,label:string>>,notices:array<struct<near:int,label:string,share:double>>>"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case. Other letters may change, too, but never into ASCII."""
    # The Kelvin sign is the one character that would become an ASCII letter.
    kept = F.replace(text, F.lit("\u212A"), F.lit("\u0138"))
    return F.regexp_extract_all(F.lower(kept), F.lit(WORDS), F.lit(0))


def ranked_words(docs: DataFrame, templates: Mapping[str, str]) -> dict[str, int]:
    """Every word of the templates with its place in the order of how many documents hold it, rarest first."""
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    held = docs.select(F.explode(F.array_intersect(words_of(whole_text()), F.lit(vocabulary))).alias("word"))
    # At most one row per word of the templates, however many documents there are.
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


class TemplateIndex:
    """Templates by their rarest words, as expressions."""

    def __init__(self, templates: Mapping[str, str], ranks: Mapping[str, int], percent: int) -> None:
        by_word: dict[str, list[Column]] = {}
        for label, text in templates.items():
            if len(text.split()) > REACH:
                raise ValueError(f"{label}: more than {REACH} words")
            order = sorted(set(text.split()), key=ranks.__getitem__)
            need = -(-percent * len(order) // 100)
            for place, word in enumerate(order[:len(order) - need + 1]):
                by_word.setdefault(word, []).append(F.struct(
                    F.lit(label).alias("label"), F.lit([ranks[w] for w in order]).alias("ranks"),
                    F.lit(need).alias("need"), F.lit(len(order) - place).alias("left")))
        self.rare_words = sorted(by_word)
        self._ranks = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
        self._by_word = F.create_map(*[x for w in self.rare_words for x in (F.lit(w), F.array(*by_word[w]))])

    def notices(self, words: Column, at: Column) -> Column:
        """Templates that the block around the word ``at`` holds, if that word is one of their rarest."""
        start = F.greatest(at - REACH, F.lit(0))
        own = F.get(words, at)
        nearby = F.transform(F.slice(words, start + 1, at + REACH + 1 - start), lambda w: F.try_element_at(self._ranks, w))
        block = F.array_sort(F.array_distinct(F.array_compact(nearby)))

        def held(block: Column) -> Column:
            beyond = F.size(block) - F.array_position(block, F.element_at(self._ranks, own)) + 1
            possible = F.filter(F.try_element_at(self._by_word, own), lambda t: (
                (F.size(block) >= t.need) & (F.least(t.left, beyond) >= t.need)))
            shares = F.transform(possible, lambda t: F.struct(
                at.alias("near"), t.label.alias("label"), t.need.alias("need"), F.size(t.ranks).alias("size"),
                F.size(F.array_intersect(t.ranks, block)).alias("shared")))
            return F.transform(F.filter(shares, lambda s: s.shared >= s.need), lambda s: F.struct(
                s.near.alias("near"), s.label.alias("label"), (s.shared / s.size).alias("share")))

        none = F.array().cast("array<struct<near:int,label:string,share:double>>")
        return F.when(F.array_contains(F.lit(self.rare_words), own), F.get(F.transform(F.array(block), held), F.lit(0))).otherwise(none)


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                    percent: int = PERCENT) -> DataFrame:
    """(row, found) for every row of ``docs``, whose columns ``row`` holds.

    ``found`` has the number of words, the ``phrases`` with the word they start
    at, counted from 0, and the ``notices``: templates of which a block holds
    ``percent`` percent of the distinct words, that ``share``, and the rare word
    they are ``near``. A notice with several rare words is reported at each.
    Null and empty texts have no words and nothing found; repeated rows are
    each judged.
    """
    index = TemplateIndex(templates, ranked_words(docs, templates), percent)
    known = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(p.split()).alias("words")) for label, p in phrases.items()])
    marks = sorted({*index.rare_words, *(p.split()[0] for p in phrases.values())})

    def found(words: Column) -> Column:
        marked = F.array_compact(F.transform(words, lambda w, i: F.when(F.array_contains(F.lit(marks), w), i)))

        def named(at: Column) -> Column:
            here = F.filter(known, lambda p: F.slice(words, at + 1, F.size(p.words)) == p.words)
            return F.transform(here, lambda p: F.struct(at.alias("start"), p.label.alias("label")))

        return F.get(F.transform(F.array(marked), lambda spots: F.struct(
            F.size(words).alias("n_words"), F.flatten(F.transform(spots, named)).alias("phrases"),
            F.flatten(F.transform(spots, lambda at: index.notices(words, at))).alias("notices"))), F.lit(0))

    # One-element transforms name an array, so that it is made once per text.
    once = F.get(F.transform(F.array(words_of(whole_text())), found), F.lit(0))
    return docs.select(F.struct("*").alias("row"), once.cast(FOUND).alias("found"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document, with a score of how surely it bears a license."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    starts, labels, more = F.col("found.phrases.start"), F.col("found.phrases.label"), F.col("found.notices.label")
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    share = F.coalesce(F.array_max("found.notices.share"), F.lit(0.0))
    return license_notices(docs).select(
        "row.doc_id", F.col("found.n_words").cast("long").alias("n_words"), F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(labels).alias("base_labels"), listed(F.concat(labels, more)).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(share).alias("score"))
