"""CSV rows that go over several lines are the same however the file is split."""

from __future__ import annotations

import csv
import random

import pyarrow as pa
import pytest

from shelfwise.sources.csv_rows import put_together, read_broken_rows
from shelfwise.sources.feeds import read_stock_raw

HEADER = ["id", "name", "note"]


def rows_of(n: int) -> list[list[str]]:
    rng = random.Random(n)
    texts = ["plain", "two\nlines", 'says "hi"', "a,b", "\n\n", "", " spaces ", '"', "é\nü\n" * 20]
    return [[str(i), rng.choice(texts), rng.choice(texts)] for i in range(n)]


def write(path, rows, end="\n") -> None:
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL).writerows([HEADER, *rows])


@pytest.mark.parametrize("split_bytes,files", [(128 << 20, 1), (700, 1), (60, 1), (700, 5)])
def test_rows_do_not_depend_on_splits(spark, tmp_path, split_bytes, files):
    rows = rows_of(300)
    for k in range(files):
        write(tmp_path / f"part-{k}.csv", rows[k * 300 // files:(k + 1) * 300 // files])
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = read_broken_rows(spark, str(tmp_path)).orderBy("row_ord").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [[r.id, r.name, r.note] for r in got] == rows


def test_windows_line_ends_and_other_files(spark, tmp_path):
    write(tmp_path / "a.csv", [["1", "x\ny", ""]], end="\r\n")
    assert [tuple(r)[:3] for r in read_broken_rows(spark, str(tmp_path / "a.csv")).collect()] == [("1", "x\ny", "")]
    write(tmp_path / "b.csv", [["1", "x", "y"]])
    assert read_broken_rows(spark, str(tmp_path / "b.csv")) is None
    (tmp_path / "c.csv").write_text('name,id\n"a\nb",1\n')
    with pytest.raises(ValueError, match="different headers"):
        read_broken_rows(spark, str(tmp_path / "*.csv"))


def test_missing_columns_are_named(spark, tmp_path):
    write(tmp_path / "a.csv", [["1", "x\ny", ""]])
    with pytest.raises(ValueError, match="LOCATION"):
        read_stock_raw(spark, str(tmp_path / "a.csv"))


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rows_go_on_over_batches(size):
    """Two splits of one file: a header and three rows, the last of which ends in the second split."""
    lines = [(0, "id,name"), (0, '1,"a'), (0, 'b"'), (0, "2,c"), (0, '3,"d'), (9, "e"), (9, 'f"'), (9, "4,g")]
    rows = [{"f": "x.csv", "b": b, "i": i, "value": v, "odd": v.count('"') % 2, "earlier": int(b > 0), "header": None if b else "id,name"}
            for i, (b, v) in enumerate(lines)]
    schema = pa.schema({"f": pa.string(), "b": pa.int64(), "i": pa.int64(), "value": pa.string(), "odd": pa.int32(),
                        "earlier": pa.int64(), "header": pa.string()})
    batches = [pa.RecordBatch.from_pylist(rows[k:k + size], schema) for k in range(0, len(rows), size)]
    got = [tuple(r.values())[1:] for part in put_together(iter(batches)) for r in part.to_pylist()]
    assert got == [(0, 1, '1,"a\nb"', True, True), (0, 3, "2,c", True, True), (0, 4, '3,"d', True, False),
                   (9, 5, 'e\nf"', False, True), (9, 7, "4,g", True, True)]
