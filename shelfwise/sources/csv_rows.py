"""CSV exports whose quoted text holds line breaks, read by many tasks per file.

Spark splits a file at line breaks only if told that none stands inside a row;
otherwise one task reads a whole file. Here lines are read by all tasks. A line
starts a row when an even number of quotes stands before it in its file, and
those are counted split by split first. Each task then puts the lines of its
splits together as they come. Only rows cut by the end of a split, at most one
per split, are joined afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import WorkTables

# How the feeds are written: quotes are doubled inside quotes, spaces belong to the text. Blank is null, "" is empty
# text; that takes a null value no text equals.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("i"), "value", (quotes % 2).alias("odd"))


PARTS_DDL = "f string, b long, i long, value string, starts boolean, ends boolean"


def _parts(f: str, b: int, i: np.ndarray, value: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(f, pa.string()), len(i)), pa.array(np.full(len(i), b)), pa.array(i), value.cast(pa.string()),
         pa.array(starts), pa.array(ends)], names=["f", "b", "i", "value", "starts", "ends"])


def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the lines of one or more splits, which come in order.

    A row cut by an end of its split comes in parts: one that ``starts`` it, one
    that ``ends`` it, and maybe whole splits between them.
    """
    split, odds, held = None, 0, None

    def rest() -> Iterator[pa.RecordBatch]:
        """What is held at the end of a split: its last row, which may go on in the next split."""
        if held is not None:
            i, values, starts = held
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), "\n")
            yield _parts(*split, i[:1], text, np.array([starts]), np.array([odds % 2 == 0]))

    for batch in batches:
        files, starts_at = batch.column("f"), batch.column("b").to_numpy()
        new = np.flatnonzero((starts_at[1:] != starts_at[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(False)) + 1
        for begin, end in zip([0, *new], [*new, len(batch)]):
            if begin == end:
                continue
            lines = batch.slice(begin, end - begin)
            here = lines.column("f")[0].as_py(), lines.column("b")[0].as_py()
            if here != split:
                yield from rest()
                split, odds, held = here, lines.column("earlier")[0].as_py(), None
                if lines.column("header")[0].is_valid:
                    lines = lines.slice(1)
            i, values, odd = lines.column("i").to_numpy(), lines.column("value"), lines.column("odd").to_numpy()
            opens = np.flatnonzero((odds + np.cumsum(odd) - odd) % 2 == 0)
            odds += int(odd.sum())
            begun = True
            if held is not None:
                opens = opens + len(held[0])
                i, values, begun = np.append(held[0], i), pa.concat_arrays([held[1], values]), held[2]
                opens = np.append(0, opens)
            elif len(i) and (not len(opens) or opens[0]):
                # The split begins inside a row.
                opens, begun = np.append(0, opens), False
            if not len(opens):
                continue
            last = opens[-1]
            if len(opens) > 1:
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array(opens, pa.int32()), values[:last]), "\n")
                starts = np.ones(len(opens) - 1, bool)
                starts[0] = begun
                yield _parts(*split, i[opens[:-1]], text, starts, np.ones(len(starts), bool))
            held = i[last:], values[last:], begun or len(opens) > 1
    yield from rest()


def read_broken_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """All columns as text, with ``row_ord``, of CSV files in which a row may go over several lines.

    Returns None when no row does; a plain read then gives the same rows. All
    files must have the same header. Raises ``ValueError`` when they do not.
    """
    lines = _lines(spark, path)
    in_file = Window.partitionBy("f").orderBy("b")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    # One short row per split, so this table may go to every task.
    splits = WorkTables(spark, "csv-rows").save(
        lines.groupBy("f", "b").agg(F.sum("odd").alias("odds"), F.min_by("value", "i").alias("first")).select(
            "f", "b", "odds", F.coalesce(F.sum("odds").over(before), F.lit(0)).alias("earlier"),
            F.when(F.row_number().over(in_file) == 1, F.regexp_replace("first", "\r\\z", "")).alias("header")), "splits")
    if splits.where("odds > 0").isEmpty():
        return None
    headers = [r.header for r in splits.where("header is not null").select("header").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"{path}: the files have different headers")

    parts = WorkTables(spark, "csv-rows").save(
        lines.join(F.broadcast(splits.drop("odds")), ["f", "b"])
        .select("f", "b", "i", "value", "odd", "earlier", "header").mapInArrow(put_together, PARTS_DDL), "rows")
    whole = F.col("starts") & F.col("ends")
    # The parts of a row follow each other, from the one that starts it.
    place = F.struct("b", "i")
    so_far = Window.partitionBy("f").orderBy("b", "i").rowsBetween(Window.unboundedPreceding, 0)
    cut = parts.where(~whole).withColumn("start", F.last(F.when(F.col("starts"), place), ignorenulls=True).over(so_far))
    in_order = F.array_sort(F.collect_list(F.struct("b", "i", "value")))
    joined = cut.groupBy("f", "start").agg(F.array_join(in_order["value"], "\n").alias("value"))
    columns = ", ".join(f"`{name}` string" for name in next(csv.reader(headers)))
    return (parts.where(whole).select("f", place.alias("start"), "value").unionByName(joined).where(~F.col("value").isin("", "\r"))
            .select(F.from_csv(F.regexp_replace("value", "\r\\z", ""), F.lit(columns), CSV_OPTIONS).alias("row"),
                    F.struct("f", "start.b", "start.i").alias("row_ord"))
            .select("row.*", "row_ord"))
