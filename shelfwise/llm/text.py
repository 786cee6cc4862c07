"""What the text operators share: how a text is read, what a word is, how Python code runs over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A word is a run of characters other than space, tab, newline, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_bytes(text: str) -> list[bytes]:
    """The words of a text as UTF-8; bytes split at exactly the separators of ``WORD``."""
    return text.encode("utf-8", "surrogatepass").split()


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns, whatever their names; types that cannot be hashed (maps) count by their JSON."""
    def hashable(name: str, kind: str) -> Column:
        column = F.col(f"`{name}`")
        return F.to_json(F.struct(column)) if "map<" in kind else column

    return F.xxhash64(*[hashable(name, kind) for name, kind in rows.dtypes])


def slices(batch: pa.RecordBatch, most_chars: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most_chars`` characters of text each, to bound working memory."""
    ends = np.cumsum(pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_chars, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_computed(docs: DataFrame, added: str,
                  prepare: Callable[[], Callable[[pa.RecordBatch, list[str]], list]]) -> DataFrame:
    """``docs`` with its ``text``, which must not be null, replaced by columns computed from it.

    ``added`` names the new columns with their types. ``prepare`` runs once
    per task and returns a function from a part of a batch and its texts to the
    new columns, which take the place of columns of the same name. All others
    pass through Arrow unchanged.
    """
    new = StructType.fromDDL(added)
    names = [c for c in docs.columns if c not in ("text", *new.names)]
    # Spark finds no column by a name with dots or quotes in it, so such ones get another for the way.
    docs = docs.toDF(*[f"_column {i}" if set(c) & set(".`") else c for i, c in enumerate(docs.columns)])
    kept = [c for c in docs.columns if c not in ("text", *new.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch):
                columns = compute(part, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    names=kept + new.names)

    return docs.mapInArrow(run, StructType([docs.schema[c] for c in kept] + new.fields)).toDF(*names, *new.names)
