"""Quality rules, both classifiers and the piece codec, on whole tables and odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from feed_tables import data_root
from shelfwise.llm import quality_classifier, quality_rules, sentencepiece_codec, toxicity
from shelfwise.llm.labels import held_out
from shelfwise.llm.perplexity import BITS, bits_per_character, kneser_ney, log_probabilities, trigrams
from shelfwise.llm.text_stats import text_stats

ODD = ["", None, " \n\t", "one", "ha " * 3000, "é𝄞▁ x", "same text here", "same text here"]


def test_form_counts():
    run = "a b c d e f g h"
    s = text_stats(f"{run}\n{run}\n# x|y\n\n# x|y")
    assert s == (20, 24, 4, 2, 16)


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    letters = np.array([ord(c) for c in "\nabcdefghéжш中𝄞"])
    text = "".join(map(chr, rng.choice(letters, 4000)))
    model = kneser_ney(*np.unique(trigrams([text])[0], return_counts=True))
    unseen = ord("z")
    for before in ("ab", "\n\n", "жж", "za", "zz"):
        context = (ord(before[0]) << BITS | ord(before[1])) << BITS
        p = 2 ** log_probabilities(model, context | np.append(letters, unseen))
        assert p.sum() == pytest.approx(1, abs=1e-3)


def test_every_letter_counts_as_itself():
    # Code points 16 apart: р and а, т and в.
    model = kneser_ney(*np.unique(trigrams(["рот тор " * 50])[0], return_counts=True))
    own, other = bits_per_character(model, ["рот тор", "аот вор"])
    assert other > own + 1


def test_rules_keep_clean_documents(spark, tables_medium):
    labels = spark.read.parquet(f"{tables_medium}/labels.parquet")
    got = quality_rules.document_quality(spark, tables_medium).join(labels, "doc_id").filter("n_words >= 20")
    kept = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.5


def test_every_language_tag_is_a_language(spark, docs_of):
    tags = F.element_at(F.array(*map(F.lit, ["en_US", " EN-us", None, "deu", "zh-CN"])), (F.col("doc_id") + 1).cast("int"))
    docs = docs_of(["one two", "one two", None, "drei vier", ""]).withColumn("lang", tags)
    got = {r.doc_id: (r.lang, r.bits is None) for r in quality_rules.judged(docs).collect()}
    assert got == {0: ("en-us", False), 1: ("en-us", False), 2: ("", True), 3: ("deu", False), 4: ("zh-cn", True)}


def test_copies_change_no_verdict(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    verdicts = lambda d: {r.doc_id: (r.kept, pytest.approx(r.bits, nan_ok=True), pytest.approx(r.middle)) for r in
                          quality_rules.judged(d).filter("doc_id >= 0 and not base_failed").collect()}
    one = docs.filter("lang = 'en' and n_chars > 1000").orderBy("doc_id").limit(1)
    copies = one.withColumn("doc_id", F.explode(F.sequence(F.lit(-500).cast("long"), F.lit(-1).cast("long"))))
    assert verdicts(docs.union(copies)) == verdicts(docs)


@pytest.mark.parametrize("query,label,folder,least", [
    (quality_classifier.document_ranking, "quality", "sf0.01", 0.95),
    (toxicity.document_toxicity, "toxic", "sf0.01", 0.6), (toxicity.document_toxicity, "toxic", "sf0.1", 0.9)])
def test_held_out_labels(spark, query, label, folder, least):
    """The smaller folder has some forty toxic texts to learn from, too few for a sharp detector."""
    tables = os.path.join(data_root(), folder)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = query(spark, tables).join(labels, "doc_id").filter("held_out").collect()
    high, low = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert np.mean([a > b for a, b in itertools.product(high, low)]) > least


def test_every_labelled_text_is_learned_from(spark, docs_of, monkeypatch):
    """All good texts are in capitals, all poor ones are not; each is met in a group. The texts are made up for the test."""
    monkeypatch.setattr(quality_classifier, "GROUP_TEXTS", 20)
    met = []
    monkeypatch.setattr(quality_classifier, "learn", lambda known, tables, learn=quality_classifier.learn: met.append(known.count()) or learn(known, tables))
    docs = docs_of([("WORD " if i % 3 else "word ") * (1 + i % 7) for i in range(6000)])
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 > 0, 1).otherwise(0).alias("quality"))
    got = quality_classifier.classified(docs, labels).join(labels, "doc_id")
    assert met == [labels.where(~held_out(F.col("doc_id"))).count()] and met[0] > 4000
    assert got.where((F.col("score") >= quality_classifier.CUT) != (F.col("quality") == 1)).count() == 0


def test_every_window_of_a_text_counts():
    """A telling word counts as often as it is said, but not in a chain of itself. The words are made up for the test."""
    pair = [toxicity.compressor(word.ljust(2000) + toxicity.LEAD) for word in (b"grumblewort", b"marigoldish")]
    telling, plain = "grumblewort plain calm dull grey ", "soft plain calm dull grey "
    rare, often = (toxicity.evidence(*pair, text) for text in (telling + plain * 7, telling * 8))
    assert often[0] > 4 * rare[0] > 0
    assert toxicity.evidence(*pair, "grumblewort " * 50) == toxicity.evidence(*pair, "grumblewort")


def test_odd_rows(spark, docs_of):
    docs = docs_of(ODD).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(6, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for found in (quality_rules.judged(docs), quality_classifier.classified(docs, labels), toxicity.detected(docs, labels)):
        assert found.count() == len(ODD)
    assert quality_rules.clean_documents(docs).columns == docs.columns
    assert quality_rules.judged(docs_of([])).count() == 0


def best_score(pieces: dict, word: str) -> float:
    if not word:
        return 0.0
    return max((pieces[word[:i]][1] + best_score(pieces, word[i:]) for i in range(1, len(word) + 1) if word[:i] in pieces),
               default=-np.inf)


def test_pieces_come_back_and_score_best(spark, docs_of, tables_small):
    vocabulary = sentencepiece_codec.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE))
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").union(docs_of([(10**6 + i, t) for i, t in enumerate(ODD)]))
    back = sentencepiece_codec.decoded(sentencepiece_codec.encoded(docs, vocabulary), vocabulary)
    want = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.text for r in back.collect()} == want
    encoder = sentencepiece_codec.Encoder(vocabulary)
    score = {i: s for i, s in vocabulary.pieces.values()}
    for word in ("hello", "thereby", "theres", "unbelievable"):
        ids = encoder.encode([word])[0]
        assert sum(score[i] for i in ids) == pytest.approx(best_score(vocabulary.pieces, " " + word))
