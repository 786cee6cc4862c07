"""Remove text that an earlier document already holds, wherever 50 bytes repeat.

All 50-byte strings of a corpus are far too many to sort at once. So a few
positions cover them all: every string is filed under the least hash of its
16-byte grams, and neighbouring strings with the same least gram form one run,
one for some 18 bytes of text. Equal strings have equal least grams and meet
in the same bucket. Buckets are sorted one at a time:

* a run that an earlier document has in full is settled by its hash alone;
* where only the gram agrees, a match may begin or end inside the run, and its
  text is sent to be compared string by string in a second, much smaller sort.

Tasks settle repeats among their own documents first, so that a passage found
in a third of all documents sends one row per task to its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.jaccard_join import _mix as mix
from shelfwise.llm.jaccard_join import whole_groups
from shelfwise.llm.text import whole_text, with_computed

STRING_BYTES = 50
GRAM_BYTES = 16
GRAMS = STRING_BYTES - GRAM_BYTES + 1
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 2**64)
# Rows a task gathers before it settles repeats among them.
GATHERED = 3_000_000
BUCKETS_PER_PARTITION = 4
# Bytes of a gram's hash that go to its bucket, from this bit on. Grams that agree in them by chance only cause
# a comparison of texts; the lowest bits chose the bucket, and the highest are mostly zero in a least hash.
GRAM_SENT_BYTES, GRAM_SENT_FROM = 5, np.uint64(16)
# What a bucket can say of a run; the last is a possible part of a match whose gram very many documents share.
PART, FULL, CROWDED = 0, 1, 2
CROWD = 2_000


def _powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Strings:
    """Hashes of all 50-byte strings of one text, and the runs they form."""

    powers = [_powers(BASE, 1 << 16), _powers(BASE_INVERSE, 1 << 16)]

    def __init__(self, raw: bytes) -> None:
        self.count = max(0, len(raw) - STRING_BYTES + 1)
        if not self.count:
            return
        if len(raw) > len(Strings.powers[0]):
            Strings.powers = [_powers(b, 2 * len(raw)) for b in (BASE, BASE_INVERSE)]
        grams = mix(np.frombuffer(raw, np.uint8).astype(np.uint64))
        width = 1
        while width < GRAM_BYTES:
            grams = mix(grams[:-width] * np.uint64(BASE) + grams[width:])
            width *= 2
        least, width = grams, 1
        while 2 * width <= GRAMS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:self.count], least[GRAMS - width:][:self.count])
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * Strings.powers[0][:len(grams)])])
        self.starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.ends = np.append(self.starts[1:], self.count)
        self.grams = least[self.starts]
        self.runs = self._hash(self.starts, self.ends + GRAMS - 1)

    def _hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the grams from start to stop, whatever stands before them."""
        spread = (self._sums[stop] - self._sums[start]) * Strings.powers[1][start]
        return mix(spread + (stop - start).astype(np.uint64))

    def strings(self, starts: np.ndarray) -> np.ndarray:
        return self._hash(starts, starts + GRAMS)


def _first_of(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key and document, and for each place in it the least document with that key."""
    order = np.lexsort((docs, keys))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    return order, np.repeat(docs[order][starts], np.diff(np.append(starts, len(keys))))


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """All first bytes of 64-bit values, then all second bytes and so on up to ``width``, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T[:width].tobytes()


def _values(planes: bytes, kind: type, width: int = 8) -> np.ndarray:
    found = np.zeros((len(planes) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return found.view(kind).reshape(-1)


def file_runs(buckets: int, gathered: int):
    """From (doc, text), packed runs per bucket: grams, runs and documents.

    Runs that repeat among the documents of one task go on as settled, in any bucket.
    """
    def pack(rows: list[tuple]) -> pa.RecordBatch:
        grams, runs, docs = (np.concatenate(x) for x in zip(*rows))
        order, first = _first_of(runs, docs)
        grams, runs, docs = grams[order], runs[order], docs[order]
        # A run twice in one document is one row.
        once = np.concatenate([[True], (runs[1:] != runs[:-1]) | (docs[1:] != docs[:-1])])
        settled = docs > first
        bucket = np.where(settled, mix(docs.view(np.uint64)), grams) % np.uint64(buckets)
        # Ids in order compress best.
        place = np.lexsort((docs, settled, bucket))
        place = place[once[place]]
        mark = bucket[place] * np.uint64(2) + settled[place]
        starts = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]]))
        parts = [place[a:b] for a, b in zip(starts, np.append(starts[1:], len(place)))]
        return pa.RecordBatch.from_arrays([
            pa.array([int(bucket[p[0]]) for p in parts], pa.int64()), pa.array([bool(settled[p[0]]) for p in parts]),
            pa.array([b"" if settled[p[0]] else _planes(grams[p] >> GRAM_SENT_FROM, GRAM_SENT_BYTES) for p in parts]),
            pa.array([_planes(runs[p]) for p in parts]), pa.array([_planes(docs[p]) for p in parts])],
            names=["bucket", "settled", "grams", "runs", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                s = Strings(text.as_py().encode("utf-8", "surrogatepass"))
                if s.count:
                    rows.append((s.grams, s.runs, np.full(len(s.runs), doc, np.int64)))
                    held += len(s.runs)
                if held > gathered:
                    yield pack(rows)
                    rows, held = [], 0
        if rows:
            yield pack(rows)

    return run


def settle_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Per bucket, the runs of each document that an earlier one has in full, or perhaps in part."""
    def rows(docs: np.ndarray, runs: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(runs.view(np.int64)), pa.array(state.astype(np.int8))], names=["doc", "run", "state"])

    for table, starts in whole_groups(batches, "bucket"):
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            known, grams, runs, docs = (table.column(c)[start:end].to_pylist() for c in ("settled", "grams", "runs", "docs"))
            open_ = [i for i, k in enumerate(known) if not k]
            for i, k in enumerate(known):
                if k:
                    docs_of = _values(docs[i], np.int64)
                    yield rows(docs_of, _values(runs[i], np.uint64), np.full(len(docs_of), FULL))
            if not open_:
                continue
            g = np.concatenate([_values(grams[i], np.uint64, GRAM_SENT_BYTES) for i in open_])
            r = np.concatenate([_values(runs[i], np.uint64) for i in open_])
            d = np.concatenate([_values(docs[i], np.int64) for i in open_])
            order, first = _first_of(r, d)
            g, r, d = g[order], r[order], d[order]
            full = d > first
            # Different runs of several documents with one gram may match in part.
            by_gram = np.lexsort((d, g))
            at = np.flatnonzero(np.concatenate([[True], np.diff(g[by_gram]) != 0]))
            rows_of = np.diff(np.append(at, len(g)))
            differ = [np.minimum.reduceat(x[by_gram], at) != np.maximum.reduceat(x[by_gram], at) for x in (d, r)]
            state = np.full(len(g), -1)
            state[by_gram] = np.repeat(np.where(differ[0] & differ[1], np.where(rows_of > most, CROWDED, PART), -1), rows_of)
            state[full] = FULL
            told = state >= 0
            yield rows(d[told], r[told], state[told])


STRETCH = "doc long, text_key long, start long, stop long"


def look_up(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """From documents with told runs, repeated stretches (settled) and text still to be compared.

    The latter is a run's content under its gram, or in a crowd each string
    under its own hash, where repeats within the task are settled at once.
    """
    names = ["key", "doc", "text_key", "start", "stop", "settled", "content"]

    def rows(keys, doc, text_key, starts, stops, settled, content=None) -> pa.RecordBatch:
        n = len(starts)
        every = lambda x: x if isinstance(x, np.ndarray) else np.full(n, x)
        return pa.RecordBatch.from_arrays([
            pa.array(every(keys).view(np.int64)), pa.array(every(doc)), pa.array(every(text_key)), pa.array(starts),
            pa.array(stops), pa.array(every(settled)), pa.array(content or [None] * n, pa.binary())], names=names)

    def crowd(gathered: list[tuple]) -> pa.RecordBatch:
        keys, docs, texts, starts = (np.concatenate(x) for x in zip(*gathered))
        order, first = _first_of(keys, docs)
        keys, docs, texts, starts = keys[order], docs[order], texts[order], starts[order]
        return rows(np.where(docs > first, mix(docs.view(np.uint64)), keys), docs, texts, starts,
                    starts + STRING_BYTES, docs > first)

    gathered, held = [], 0
    for batch in batches:
        told = batch.column("told")
        cuts = np.concatenate([[0], np.cumsum(told.value_lengths().fill_null(0).to_numpy())])
        told = told.flatten()
        told_runs, told_states = (told.field(f).to_numpy() for f in ("run", "state"))
        for i in np.flatnonzero(np.diff(cuts)):
            doc, text_key = batch.column("doc")[i].as_py(), batch.column("text_key")[i].as_py()
            raw = batch.column("text")[i].as_py().encode("utf-8", "surrogatepass")
            s = Strings(raw)
            if not s.count:
                continue
            runs, states = told_runs[cuts[i]:cuts[i + 1]], told_states[cuts[i]:cuts[i + 1]]
            is_ = [np.isin(s.runs.view(np.int64), runs[states == state]) for state in (PART, FULL, CROWDED)]
            stops = s.ends - 1 + STRING_BYTES
            if is_[FULL].any():
                # Neighbouring runs make one stretch.
                full = np.concatenate([[False], is_[FULL], [False]])
                begin, end = np.flatnonzero(full[1:-1] & ~full[:-2]), np.flatnonzero(full[1:-1] & ~full[2:])
                yield rows(np.uint64(text_key % 2**64), doc, text_key, s.starts[begin], stops[end], True)
            part = is_[PART] & ~is_[FULL]
            if part.any():
                yield rows(s.grams[part], doc, text_key, s.starts[part], stops[part], False,
                           [raw[a:b] for a, b in zip(s.starts[part], stops[part])])
            part = is_[CROWDED] & ~is_[FULL] & ~part
            if part.any():
                at = _each(s.starts[part], (s.ends - s.starts)[part])
                gathered.append((s.strings(at), np.full(len(at), doc), np.full(len(at), text_key), at))
                held += len(at)
            if held > most:
                yield crowd(gathered)
                gathered, held = [], 0
    if gathered:
        yield crowd(gathered)


def _each(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of text that an earlier document holds."""
    names = ["doc", "text_key", "start", "stop"]
    for table, _ in whole_groups(batches, "key"):
        known = table.column("settled").to_numpy()
        yield from table.filter(pa.array(known)).select(names).to_batches()
        table = table.filter(pa.array(~known))
        if not table.num_rows:
            continue
        keys, docs, texts, starts, stops = (table.column(c).to_numpy() for c in ("key", *names))
        content = table.column("content").to_pylist()
        given = np.array([c is not None for c in content])
        # All strings of all contents, side by side; single strings have their hash already.
        lengths = np.where(given, stops - starts - STRING_BYTES + 1, 1)
        row = np.repeat(np.arange(len(keys)), lengths)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashes = keys.view(np.uint64)[row]
        if given.any():
            joined = Strings(b"".join(c for c in content if c is not None))
            sizes = np.where(given, stops - starts, 0)
            at = (np.cumsum(sizes) - sizes)[row] + inside
            own = given[row]
            hashes[own] = mix(hashes[own] + joined.strings(at[own]))
        order, first = _first_of(hashes, docs[row])
        repeats = np.zeros(len(row), bool)
        repeats[order] = docs[row][order] > first
        # Neighbouring strings make one stretch.
        follows = repeats & np.concatenate([[False], repeats[:-1] & (row[1:] == row[:-1])])
        begin = np.flatnonzero(repeats & ~follows)
        end = np.flatnonzero(repeats & ~np.append(follows[1:], False))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            docs[row[begin]], texts[row[begin]], starts[row[begin]] + inside[begin],
            starts[row[end]] + inside[end] + STRING_BYTES)], names=names)


def repeated_stretches(texts: DataFrame, gathered: int = GATHERED, crowd: int = CROWD) -> DataFrame:
    """(doc, text_key, start, stop) in bytes of repeats, which may overlap, from ``texts`` (doc, text, text_key)."""
    buckets = BUCKETS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = texts.select("doc", "text").mapInArrow(
        file_runs(buckets, gathered), "bucket long, settled boolean, grams binary, runs binary, docs binary")
    told = (filed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(settle_runs, most=crowd), "doc long, run long, state byte")
            .groupBy("doc").agg(F.collect_list(F.struct("run", "state")).alias("told")))
    found = texts.join(told, "doc", "left").select("doc", "text", "text_key", "told").mapInArrow(
        partial(look_up, most=gathered), "key long, doc long, text_key long, start long, stop long, settled boolean, content binary")
    return found.repartition("key").sortWithinPartitions("key").mapInArrow(
        settle_strings, STRETCH)


def without_repeats(docs: DataFrame, gathered: int = GATHERED, crowd: int = CROWD) -> DataFrame:
    """What is left of each document: (doc_id, kept binary, n_bytes, n_removed, n_spans).

    A byte goes if it lies in a 50-byte string that also starts in a document
    with a smaller id. Strings are judged on the texts as given. Rows with the
    same id never remove each other's text; a null id counts as the smallest.
    A null text is empty.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), whole_text().alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    stretches = repeated_stretches(texts, gathered, crowd).groupBy("doc").agg(
        F.collect_list(F.struct("text_key", "start", "stop")).alias("stretches"))

    def cut():
        def one(text: str, text_key: int, stretches: list | None) -> tuple[bytes, int, int, int]:
            raw = text.encode("utf-8", "surrogatepass")
            change = np.zeros(len(raw) + 1, np.int64)
            own = [(s["start"], s["stop"]) for s in stretches or () if s["text_key"] == text_key]
            if own:
                start, stop = np.array(own).T
                np.add.at(change, start, 1)
                np.add.at(change, stop, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            return np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), int(spans)

        return lambda part, texts: list(zip(*map(one, texts, part.column("text_key").to_pylist(),
                                                 part.column("stretches").to_pylist())))

    done = with_computed(texts.join(stretches, "doc", "left"), "kept binary, n_bytes long, n_removed long, n_spans long", cut)
    return done.select(F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id"),
                       "kept", "n_bytes", "n_removed", "n_spans")


def document_remains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
