"""Character trigram models with modified Kneser-Ney smoothing, one per language.

Every character counts as itself, and counts come from every text, so models
grow with the n-grams that a corpus holds. Each order is kept as a sorted
array of packed n-grams with its log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import slices

# A code point takes 21 bits, so a trigram fits a 64-bit number.
BITS = 21
Order = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def last(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of packed n-grams."""
    return grams & ((1 << BITS * order) - 1)


def trigrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams ending at each character of the texts, and where each text starts.

    Two line breaks stand before every text.
    """
    joined = "\n\n" + "\n\n".join(texts)
    c = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    packed = (c[:-2] << 2 * BITS) | (c[1:-1] << BITS) | c[2:]
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 2)[:-1]]).astype(np.int64)
    inside = np.ones(len(packed) + 2, bool)
    ends = starts + lengths
    inside[ends] = inside[ends + 1] = False
    return packed[inside[:len(packed)]], np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def by_language(langs: list[str], texts: list[str]) -> Iterator[tuple[str, np.ndarray, list[str]]]:
    """Texts of each language, with their positions."""
    langs = np.array(langs, object)
    for lang in sorted(set(langs)):
        at = np.flatnonzero(langs == lang)
        yield lang, at, [texts[i] for i in at]


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language, in parts to be summed, from batches of (lang, text, copies).

    Each of ``copies`` equal rows counts for one part in so many, so that a text counts once.
    """
    for batch in batches:
        for part in slices(batch):
            copies = part.column("copies").to_numpy()
            for lang, at, texts in by_language(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                for n, _, own in by_language(copies[at], texts):
                    grams, seen = np.unique(trigrams(own)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(seen / n)],
                        names=["lang", "gram", "n"])


def _discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, int(np.count_nonzero(n == k))) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.9, 1.8, 2.7])


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Order]:
    """Models of order 1 to 3 from distinct trigrams, sorted, and their counts.

    Each order has its n-grams, their log2 probabilities, its contexts, and
    the log2 weight that the lower order gets after each context. Lower orders
    count in how many contexts an n-gram occurs, not how often. Below them,
    all characters seen and one for any other are equally likely.
    """
    by_order = [(grams, counts)]
    for order in (2, 1):
        by_order.insert(0, np.unique(last(by_order[0][0], order), return_counts=True))
    below = np.full(len(by_order[0][0]), 1 / (len(by_order[0][0]) + 1))
    model = []
    for order, (keys, n) in enumerate(by_order, 1):
        off = _discounts(n)[np.minimum(n, 3)]
        contexts, at = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(at, n)
        left = np.bincount(at, off) / total
        p = (n - off) / total[at] + left[at] * below
        model.append((keys, np.log2(p).astype(np.float32), contexts, np.log2(np.maximum(left, 1e-9)).astype(np.float32)))
        if order < 3:
            below = p[np.searchsorted(keys, last(by_order[order][0], order))]
    return model


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys in a sorted array, and which were there."""
    if not len(keys):
        return np.zeros(len(wanted), np.float32), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    there = keys[at] == wanted
    return np.where(there, values[at], 0), there


def log_probabilities(model: list[Order], grams: np.ndarray) -> np.ndarray:
    """log2 P(last character | the two before) of packed trigrams."""
    result = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    for order in (3, 2, 1):
        keys, logp, contexts, backoff = model[order - 1]
        wanted = last(grams[open_], order)
        found, there = _find(keys, logp, wanted)
        result[open_] += found
        open_ = open_[~there]
        if not len(open_):
            return result
        result[open_] += _find(contexts, backoff, wanted[~there] >> BITS)[0]
    result[open_] -= np.log2(len(model[0][0]) + 1)
    return result


def bits_per_character(model: list[Order], texts: list[str]) -> np.ndarray:
    """log2 of the perplexity of each text; NaN for an empty one."""
    grams, starts = trigrams(texts)
    total = np.concatenate([[0], np.cumsum(log_probabilities(model, grams))])
    length = np.diff(starts)
    return np.where(length > 0, -np.diff(total[starts]) / np.maximum(length, 1), np.nan)


def fit(docs: DataFrame) -> dict[str, list[Order]]:
    """A model per language from the distinct texts of ``docs`` (lang, text, copies), without nulls."""
    counts = docs.select("lang", "text", "copies").mapInArrow(count_trigrams, "lang string, gram long, n double")

    def fit_one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        return pd.DataFrame([[rows["lang"].iloc[0], i, *[a.tobytes() for a in order]]
                             for i, order in enumerate(kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy()))])

    # One row per distinct trigram of a language reaches one task, and as many numbers the driver.
    fitted = counts.groupBy("lang", "gram").agg(F.round(F.sum("n")).cast("long").alias("n")).groupBy("lang").applyInPandas(
        fit_one, "lang string, place int, grams binary, logp binary, contexts binary, backoff binary")
    models: dict[str, list[Order]] = {}
    for r in sorted(fitted.collect(), key=lambda r: r.place):
        models.setdefault(r.lang, []).append((
            np.frombuffer(r.grams, np.int64), np.frombuffer(r.logp, np.float32),
            np.frombuffer(r.contexts, np.int64), np.frombuffer(r.backoff, np.float32)))
    return models
