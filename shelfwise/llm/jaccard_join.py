"""Exact groups of near-duplicate texts by the Jaccard similarity of their word shingles.

1. Each text becomes a set of shingle hashes; equal sets count once from here on.
2. Hash ranges cut a set into classes, more of them than shingles in which two
   similar sets can differ. So similar sets agree in one of the first classes,
   and meet under that class's signature. A short count vector per set, whose
   distance never exceeds the true one, drops most chance meetings.
3. What stays connected forms a region. Inside it, pivots split the texts: by
   the triangle inequality, what lies within the limit of a pivot can only link
   to texts within twice the limit, so only this ring is compared with it, and
   the rest is split again by the next pivot. Every link is checked on whole sets.

Only spanning links are passed on, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import bloom
from shelfwise.llm.components import components
from shelfwise.llm.text import row_hash, whole_text, with_computed, word_bytes
from shelfwise.session import WorkTables

SHINGLE_WORDS = 5
PERCENT = 80
# A count vector has at least so many classes, and one for every few shingles. With a fixed number, the counts of two
# long unrelated texts would differ no more than those of similar ones, and long texts would all hang together.
COUNT_CLASSES = 64
SHINGLES_PER_CLASS = 8
# Sets of one region that one task compares; larger regions are compared block against block.
BLOCK_SETS = 4_000
# Sets looked at together when one is compared with many, which bounds working memory.
SETS_AT_ONCE = 200


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; wraps around by design."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles, A-Z lower-cased; a shorter text is one shingle, an empty one none."""
    tokens = word_bytes(text.translate(LOWER))
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(tokens))
    runs = np.full(len(tokens) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + len(runs)]
    return np.unique(_mix(runs))


LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def most_apart(size: int, percent: int) -> int:
    """Shingles in which a set of this size and a similar one, no smaller, can differ."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def signatures(s: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of which two similar sets share at least one."""
    found = []
    bits = {int(np.ceil(np.log2(1.25 * most_apart(n, percent) + 5.25))) for n in (len(s), 100 * len(s) // percent)}
    apart = most_apart(len(s), percent)
    for b in range(min(bits), max(bits) + 1):
        classes = s >> np.uint64(64 - b)
        starts = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
        sums = np.add.reduceat(_mix(s, b), starts)
        found.append(sums[:apart + 1])
        if len(starts) <= apart:
            # Too few filled classes to be sure: the empty ones count too, then for both sets.
            empty = np.setdiff1d(np.arange(1 << b, dtype=np.uint64), classes)
            found.append(_mix(empty, 100 + b))
    return np.concatenate(found)


def count_vector(s: np.ndarray) -> np.ndarray:
    """How many hashes fall into each class, a power of two of them that grows with the set; 255 stands for more, too."""
    classes = COUNT_CLASSES
    while classes * SHINGLES_PER_CLASS < len(s):
        classes *= 2
    counts = np.bincount((s & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8)


def folded(counts: np.ndarray, classes: int) -> np.ndarray:
    """The count vector the same set has with fewer classes."""
    return np.minimum(counts.reshape(-1, classes).sum(0, dtype=np.int64), 255)


def profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its shingle set's identity and size, count vector and signatures.

    A set met again in the same task has no signatures, so copies do not multiply.
    """
    def prepare():
        seen: set[int] = set()

        def profile(_, texts: list[str]) -> list:
            rows = []
            for text in texts:
                s = shingle_set(text, words)
                identity = int(np.add.reduce(_mix(s, 1)).astype(np.int64)) if len(s) else 0
                new = len(s) > 0 and identity not in seen
                seen.add(identity)
                rows.append((identity, len(s), count_vector(s).tobytes() if new else None,
                             signatures(s, percent).view(np.int64) if new else np.zeros(0, np.int64)))
            identities, sizes, counts, found = zip(*rows)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            return [pa.array(identities, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary()),
                    pa.ListArray.from_arrays(ends, np.concatenate(found))]

        return profile

    return with_computed(docs, "set long, n_shingles long, counts binary, signatures array<long>", prepare)


class CountVectors:
    """Count vectors of many sets, to tell which pairs may be similar: theirs differ no more than similar sets can."""

    def __init__(self, vectors: list[bytes], sizes: np.ndarray, percent: int) -> None:
        self._whole = [np.frombuffer(v, np.uint8) for v in vectors]
        self._short = np.stack([v if len(v) == COUNT_CLASSES else folded(v, COUNT_CLASSES) for v in self._whole]).astype(np.int16)
        self._long = np.array([len(v) > COUNT_CLASSES for v in self._whole])
        self._sizes, self._percent = sizes, percent

    def near(self, one: np.ndarray, many: np.ndarray) -> np.ndarray:
        """Whether each of ``many`` may be similar to its counterpart in ``one``, which may be a single set."""
        one = np.broadcast_to(one, many.shape)
        most = (100 - self._percent) * (self._sizes[one] + self._sizes[many])
        near = (100 + self._percent) * np.abs(self._short[one] - self._short[many]).sum(-1, dtype=np.int64) <= most
        for i in np.flatnonzero(near & self._long[one] & self._long[many] & (one != many)):
            a, b = self._whole[one[i]], self._whole[many[i]]
            classes = min(len(a), len(b))
            near[i] = (100 + self._percent) * np.abs(folded(a, classes) - folded(b, classes)).sum() <= most[i]
        return near


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``key`` in tables that never cut a group, with the places where groups start."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = rows.column(key).to_numpy()
        return rows, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if batch.column(key)[0] != batch.column(key)[-1] or len(held) > 1 and held[0].column(key)[0] != batch.column(key)[0]:
            rows, starts = table()
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts[:-1]
                held = rows.slice(starts[-1]).to_batches()
    if held:
        yield table()


def meetings(percent: int):
    """From rows (signature, set, n_shingles, counts) sorted by signature, links that span each group's possible pairs."""
    def link(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        sets, sizes = rows.column("set").to_numpy(), rows.column("n_shingles").to_numpy()
        vectors = CountVectors(rows.column("counts").to_pylist(), sizes, percent)
        ends = np.append(starts[1:], len(sets))
        first, every = np.repeat(starts, ends - starts), np.arange(len(sets))
        near = vectors.near(first, every)
        links = [(first[near], every[near])]
        # Where some set is not near the group's first, search the rest from every set reached.
        for start in np.unique(first[~near]):
            group = every[start:ends[np.searchsorted(starts, start)]]
            left, front = group[~near[group]], list(group[near[group]][1:])
            while len(left):
                if not front:
                    front, left = [left[0]], left[1:]
                one = front.pop()
                reached = vectors.near(np.array([one]), left)
                links.append((np.full(reached.sum(), one), left[reached]))
                front.extend(left[reached])
                left = left[~reached]
        a, b = (np.concatenate(side) for side in zip(*links))
        kept = sets[a] != sets[b]
        return pa.RecordBatch.from_arrays([pa.array(sets[a[kept]]), pa.array(sets[b[kept]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "signature"):
            yield link(rows, starts)

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the groups of similar sets, found exactly by pivots."""
    sizes = np.array([len(s) for s in sets])
    # Short numbers instead of hashes. Sorting in place and looking them up takes less memory than np.unique.
    distinct = np.concatenate(sets)
    distinct.sort()
    distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])]
    flat = np.concatenate([np.searchsorted(distinct, s).astype(np.int32) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(distinct), bool)

    def shared(one: int, many: np.ndarray) -> np.ndarray:
        own = flat[offsets[one]:offsets[one + 1]]
        mark[own] = True
        common = []
        for part in np.array_split(many, len(many) // SETS_AT_ONCE + 1):
            at = np.concatenate([flat[offsets[m]:offsets[m + 1]] for m in part])
            common.append(np.add.reduceat(mark[at], np.cumsum(sizes[part]) - sizes[part], dtype=np.int64))
        mark[own] = False
        return np.concatenate(common)

    def near(one: int, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which sets are similar to one, and which lie within twice that distance."""
        common = shared(one, many)
        union = sizes[one] + sizes[many] - common
        return 100 * common >= percent * union, 100 * common >= (2 * percent - 100) * union

    links = []
    rest = np.argsort(-sizes, kind="stable")
    while len(rest) > 1:
        pivot, rest = rest[0], rest[1:]
        close, ring = near(pivot, rest)
        ball, ring, others = rest[close], rest[ring & ~close], rest[~close]
        links += [(pivot, b) for b in ball]
        # All of the ball hangs together; each text of the ring needs one link to any of it.
        if len(ball):
            for r in ring:
                hit = near(r, ball)[0]
                if hit.any():
                    links.append((r, ball[hit.argmax()]))
        rest = others
    return links


def region_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that span the similar sets of every region.

    ``members`` has one row (region, set, doc_id, text_key) per set. A region
    too large for one task is cut into blocks, and each pair of blocks is one
    task, so that all its pairs are still covered.
    """
    sizes = members.groupBy("region").agg(F.ceil(F.count("*") * 2 / BLOCK_SETS).alias("blocks")).withColumn(
        "blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.col("set"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "region", F.least(own, other), F.greatest(own, other)))
    seats = members.join(sizes, "region").select("doc_id", "text_key", "set", pairs.alias("tasks"))
    # Few texts are in a region: most others need not be shuffled to find that out.
    wanted = bloom.probe(texts, "text_key", bloom.build(members, "text_key")).filter("maybe")
    seated = (
        wanted.alias("t").join(seats.alias("s"), F.col("t.doc_id").eqNullSafe(F.col("s.doc_id"))
                              & (F.col("t.text_key") == F.col("s.text_key")))
        .select("set", "text", F.explode("tasks").alias("task"))
        .repartition("task").sortWithinPartitions("task", "set"))

    def links(group: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        sets = list(group)
        return [(sets[a], sets[b]) for a, b in linked(list(group.values()), percent)] if len(sets) > 1 else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        # Only shingles are kept until a task's last row has come, not its texts.
        current, group = None, {}
        for batch in batches:
            found = []
            for task, one, text in zip(batch.column("task").to_pylist(), batch.column("set").to_pylist(), batch.column("text")):
                if task != current:
                    found += links(group)
                    current, group = task, {}
                # The same row may stand in the table twice.
                if one not in group:
                    group[one] = shingle_set(text.as_py(), words)
            yield rows(found)
        yield rows(links(group))

    return seated.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_key, leads) per document.

    Two documents link when their shingle sets share at least ``percent``
    percent of their union; ``component_id`` is the least doc_id that links
    reach, and ``leads`` marks the document that bears it. Null texts count as
    empty; empty ones link to nothing.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_key", F.xxhash64("text"))
    rows = tables.save(profiles(texts, words, percent), "profiles")
    sets = rows.filter("counts is not null").groupBy("set").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts"),
        F.min(F.struct("doc_id", "text_key")).alias("holder"))
    signed = rows.select("set", F.explode("signatures").alias("signature"))
    # One shuffle by signature both finds the signatures of several sets and brings their rows together.
    together = Window.partitionBy("signature")
    met = (signed.withColumns({"lo": F.min("set").over(together), "hi": F.max("set").over(together)})
           .filter("lo <> hi").select("signature", "set").distinct()
           .join(sets.select("set", "n_shingles", "counts"), "set")
           .select("signature", "set", "n_shingles", "counts")
           .repartition("signature").sortWithinPartitions("signature", "set"))
    regions = components(met.mapInArrow(meetings(percent), "a long, b long"))
    members = tables.save(regions.join(sets, regions["node"] == sets["set"]).select(
        F.col("root").alias("region"), "set", "holder.doc_id", "holder.text_key"), "members")
    roots = components(region_links(texts, members, words, percent))

    # From sets back to documents: the first holder of each set, then of each component.
    holder = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = rows.filter("n_shingles > 0").groupBy("set").agg(F.min(holder).alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("leader")), "root").select("set", "leader")
    empty = F.col("n_shingles") == 0
    result = rows.select("doc_id", "text_key", "n_shingles", "set").join(names, "set", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        "text_key", (empty | (F.col("leader") == holder)).alias("leads"))
    return tables.finish(result)


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, the one with the least id; rows without words all stay."""
    leads = near_duplicate_groups(docs, words, percent).filter("leads").select(
        F.col("doc_id").alias("lead_id"), F.col("text_key").alias("lead_key"), "n_shingles").distinct()
    found = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(whole_text()).alias("text_key"),
                        row_hash(docs).alias("tie")).join(
        leads, F.col("doc_id").eqNullSafe(F.col("lead_id")) & (F.col("text_key") == F.col("lead_key")))
    # A row may stand in the table twice.
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("tie"))
    return found.withColumn("copy", copy).filter("copy = 1 or n_shingles = 0").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 90 percent shared."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
