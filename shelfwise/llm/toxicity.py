"""Tell toxic from ordinary text by which of two dictionaries compresses it better.

One zstandard dictionary holds the letter strings typical of toxic texts, the
other those of ordinary texts; both also hold what is frequent in either. A
text is compressed in short windows with each. Windows that the toxic
dictionary makes shorter speak for toxicity; how strongly is calibrated on
labelled texts that did not shape the dictionaries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labels import held_out, labelled_sample
from shelfwise.llm.text import whole_text, with_computed

# Labelled texts learned from.
TRAINING_ROWS = 8_000
WINDOW_WORDS = 5
STEMS = (4, 5)
# A string is typical of a side when it is so many times as frequent there, beyond so many standard errors.
TYPICAL_TIMES, TYPICAL_ERRORS = 4.0, 7.0
OWN_BYTES, SHARED_BYTES = 4_000, 6_000
LEVEL = 12
CUT = 0.3
# Stands in both dictionaries and before every window: each window then saves enough to be compressed at all.
LEAD = bytes(range(1, 32))
NOT_LETTERS = re.compile(rb"[^a-z\x80-\xff]+")


class Detector(NamedTuple):
    """Contents of both dictionaries and the weights of ``evidence``, the constant last."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def letter_words(text: str) -> list[bytes]:
    """Lower-case words of letters only, so that markup and digits do not count."""
    return NOT_LETTERS.sub(b" ", text.lower().encode("utf-8", "surrogatepass")).split()


def strings_in_contexts(texts: Iterable[str]) -> Counter[bytes]:
    """In how many contexts each word and word stem occurs; a context is the word before.

    Copies of a text repeat its contexts, so they add nothing.
    """
    count: Counter[bytes] = Counter()
    seen = set()
    for text in texts:
        words = letter_words(text)
        for before, word in zip([b"", *words], words):
            for string in {word, *(word[:n] for n in STEMS)}:
                if len(string) >= min(STEMS) and (before, string) not in seen:
                    seen.add((before, string))
                    count[string] += 1
    return count


def dictionaries(a: Counter[bytes], b: Counter[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents from the strings of toxic (a) and ordinary (b) texts, those used most at the end."""
    all_a, all_b = max(1, a.total()), max(1, b.total())

    def lean(string: bytes) -> float:
        """Standard errors by which the string is more frequent in toxic text; 0 if frequent in both."""
        here, there = (a[string] + 0.5) / all_a, (b[string] + 0.5) / all_b
        if 1 / TYPICAL_TIMES < here / there < TYPICAL_TIMES:
            return 0.0
        pooled = (a[string] + b[string] + 1) / (all_a + all_b)
        return (here - there) / (pooled * (1 / all_a + 1 / all_b)) ** 0.5

    leans = {s: lean(s) for s in a | b}
    typical = [sorted((s for s in leans if side * leans[s] >= TYPICAL_ERRORS), key=lambda s: (-side * leans[s], s))
               for side in (1, -1)]
    either = set(typical[0]) | set(typical[1])
    frequent = sorted(((a[s] + b[s]) * len(s), s) for s in leans if s not in either)
    shared = b" ".join(s for _, s in frequent)[-SHARED_BYTES:]
    # Equal lengths, so that equal strings lie equally far back and cost the same.
    toxic_own, ordinary_own = ((b" ".join(reversed(t)) + b" ")[-OWN_BYTES:].rjust(OWN_BYTES, b"\0") for t in typical)
    return toxic_own + shared + LEAD, ordinary_own + shared + LEAD


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses windows without any header, so that lengths compare."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def evidence(toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor, text: str) -> list[float]:
    """What the windows of a text show: mean and greatest bytes saved by the toxic dictionary, share of telling windows."""
    # A chain of one word counts once: it says nothing new, and compresses by itself.
    words = [word for word, _ in groupby(letter_words(text))]
    windows = [LEAD + b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]
    saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows] or [0])
    return [saved.mean(), np.sqrt(max(saved.mean(), 0)), min(saved.max(), 10), (saved >= 3).mean(), 1.0]


def calibrate(x: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Logistic weights that turn evidence into the probability of label 1."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (labels - p) - penalty * w)
    return w


def learn(texts: list[str], labels: np.ndarray) -> Detector:
    """Build the dictionaries from all texts; calibrate on each half with dictionaries from the other."""
    halves = [slice(0, None, 2), slice(1, None, 2)]
    counts = [[strings_in_contexts(t for t, label in zip(texts[h], labels[h]) if label == k) for k in (1, 0)]
              for h in halves]
    shown = []
    for half, other in zip(halves, reversed(counts)):
        pair = [compressor(content) for content in dictionaries(*other)]
        shown += [evidence(*pair, t) for t in texts[half]] or [[0.0] * 5]
    marks = np.concatenate([labels[h] if len(labels[h]) else [0] for h in halves])
    return Detector(*dictionaries(counts[0][0] + counts[1][0], counts[0][1] + counts[1][1]),
                    calibrate(np.array(shown), marks))


def detected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: (doc_id, score). Null texts count as empty; labels serve only to learn."""
    sample = labelled_sample(docs, labels, "toxic", TRAINING_ROWS)
    found = learn(sample["text"].tolist(), sample["label"].to_numpy())

    def prepare():
        pair = compressor(found.toxic), compressor(found.ordinary)

        def rate(_, texts: list[str]) -> list:
            shown = np.array([evidence(*pair, t) for t in texts]) @ found.weights
            return [1 / (1 + np.exp(-np.clip(shown, -30, 30)))]

        return rate

    return with_computed(docs.select("doc_id", whole_text().alias("text")), "score double", prepare)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return detected(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
