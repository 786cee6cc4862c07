"""Group spelling variants: which words of a corpus lie one edit apart, and which form each stands for.

The vocabulary is a finite-state acceptor. Composed with a transducer that
makes one edit, and with itself again, it accepts exactly the pairs of near words.

The composition is cut by where its work starts. Up to the edit two near words
read alike, and after it too. So for an edit in one half of a word, both words
share the other half, and meet in the partition that starts from the state it
leads to. Each partition gets its own minimised acceptor, which is small; one
that is not has its half split again, until only one place is left for the edit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.jaccard_join import whole_groups
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.session import WorkTables

LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form is so many times as frequent as its variants.
FORM_RATIO = 2
# Words of one partition that one acceptor holds.
MOST_WORDS = 20_000


class State:
    """A state of an acceptor: whether a word may end here, and the next states by character."""

    __slots__ = ("final", "arcs")

    def __init__(self) -> None:
        self.final = False
        self.arcs: dict[str, State] = {}


def minimal_acceptor(words: list[str]) -> State:
    """The smallest acceptor of ``words``, which are sorted and distinct; returns its first state."""
    known: dict[tuple, State] = {}
    path, before = [State()], ""

    def close(length: int) -> None:
        """Merge the states past ``length`` characters of the last word with equal ones."""
        while len(path) > length + 1:
            state = path.pop()
            same = (state.final, *((c, id(s)) for c, s in state.arcs.items()))
            path[-1].arcs[before[len(path) - 1]] = known.setdefault(same, state)

    for word in words:
        shared = len(os.path.commonprefix((before, word)))
        close(shared)
        path += [State() for _ in range(len(word) - shared)]
        path[-1].final = True
        before = word
    close(0)
    return path[0]


def one_edit_apart(start: State) -> Iterator[tuple[str, str]]:
    """Every pair of accepted words that differ by one inserted, deleted or replaced character, once."""
    # Both sides' states and what they have read; past the edit, the character that may not follow at once. An inserted
    # character equal to the next one could else stand in several places.
    to_edit, edited = [(start, "")], []
    while to_edit:
        state, read = to_edit.pop()
        for c, longer in state.arcs.items():
            to_edit.append((longer, read + c))
            edited.append((longer, state, read + c, read, c))
            edited += [(longer, other, read + c, read + d, "") for d, other in state.arcs.items() if c < d]
        while edited:
            a, b, left, right, barred = edited.pop()
            if a.final and b.final:
                yield left, right
            for c, following in a.arcs.items():
                if c != barred and c in b.arcs:
                    edited.append((following, b.arcs[c], left + c, right + c, ""))


def _halves(seat: Column) -> Column:
    """The places of an edit, from ``lo`` to before ``hi``, in two parts."""
    middle = F.floor((seat.lo + seat.hi) / 2).cast("int")
    return F.array(F.struct(seat.n_short.alias("n_short"), seat.lo.alias("lo"), middle.alias("hi")),
                   F.struct(seat.n_short.alias("n_short"), middle.alias("lo"), seat.hi.alias("hi")))


def seated(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, n, n_short, lo, hi, start) for every partition that ``words`` (word, n) take part in.

    ``start`` stands for what all words of a partition share. A partition finds
    the pairs whose shorter word has ``n_short`` characters, so a word is there
    once with those of its own length and once with those one shorter.
    """
    length = F.length("word")
    whole = lambda n: F.struct(n.alias("n_short"), F.lit(0).alias("lo"), (n + 1).alias("hi"))
    after = F.greatest(F.col("seat.n_short") - F.col("seat.hi"), F.lit(0))
    start = F.xxhash64("seat", F.substring("word", F.lit(1), F.col("seat.lo")), F.substring("word", length - after + 1, after))
    seats = words.select("word", "n", F.explode(F.array(whole(length), whole(length - 1))).alias("seat"))
    seats = seats.select("word", "n", F.explode(_halves(F.col("seat"))).alias("seat")).withColumn("start", start)
    while True:
        crowded = checked_broadcast(
            seats.filter("seat.hi - seat.lo > 1").groupBy("start").agg(F.count("*").alias("words"))
            .filter(F.col("words") > most_words).select("start", F.lit(True).alias("crowded")))
        if crowded.isEmpty():
            return seats.select("word", "n", "seat.n_short", "seat.lo", "seat.hi", "start")
        parts = F.when(F.col("crowded"), _halves(F.col("seat"))).otherwise(F.array("seat"))
        seats = seats.join(crowded, "start", "left").select("word", "n", F.explode(parts).alias("seat")).withColumn("start", start)


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, near, near_n) for every ordered pair of ``words`` (word, n), which are distinct, one edit apart."""
    together = Window.partitionBy("start")
    groups = (seated(words, most_words).repartition("start")
              .withColumns({"company": F.count("*").over(together), "shortest": F.min(F.length("word")).over(together)})
              .filter("company > 1 and shortest = n_short").drop("company", "shortest")
              .sortWithinPartitions("start", "word"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "start"):
            found = []
            ends = [*starts[1:], rows.num_rows]
            words, counts, shorts, lows, highs = (rows.column(c).to_pylist() for c in ("word", "n", "n_short", "lo", "hi"))
            for at, end in zip(starts, ends):
                n = dict(zip(words[at:end], counts[at:end]))
                for a, b in one_edit_apart(minimal_acceptor(sorted(n))):
                    # Other partitions may hold the same pair; the one with the first difference reports it.
                    if min(len(a), len(b)) == shorts[at] and lows[at] <= len(os.path.commonprefix((a, b))) < highs[at]:
                        found += [(a, b, n[b]), (b, a, n[a])]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    return groups.mapInArrow(run, "word string, near string, near_n long")


def roots(forms: DataFrame, tables: WorkTables) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that forms lead to. No form may lead back to its word.

    Every pass doubles the steps taken, so there are few.
    """
    now = tables.save(forms.select("word", F.col("form").alias("root")), "steps")
    moved = True
    while moved:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = tables.save(now.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "steps")
        moved = not now.filter("moved").isEmpty()
        now = now.drop("moved")
    return now


def spelling_variants(occurrences: DataFrame, *, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      form_ratio: float = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word that occurs often enough.

    ``occurrences`` has one row per ``word`` in the corpus; nulls and words of
    fewer than ``least_length`` characters do not count. Two words are near when
    one inserted, deleted or replaced character makes them equal. A word's form
    is the most frequent near word, of equal ones the first in code point order,
    if it occurs ``form_ratio`` (above 1) times as often; else null. ``root`` is
    the end of the chain of forms, or the word itself.
    """
    tables = WorkTables(occurrences.sparkSession, "spelling")
    words = tables.save(occurrences.filter(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= form_ratio * F.col("n")
    judged = tables.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    ends = roots(judged.filter("form is not null"), tables)
    return tables.finish(judged.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word")))
