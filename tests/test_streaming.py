"""Streamed transaction summaries: exact final results and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from shelfwise.operators.scoring import item_cluster_signals
from shelfwise.sources.ingest import load_cluster_map, load_txn
from shelfwise.streaming import partials
from shelfwise.streaming import reference_sql as stream_sql
from shelfwise.streaming import txn_stream as ts
from shelfwise.operators.segmentation.reference_sql import STORE_TXN_PROFILE_SQL


def _split_feed(tables_dir: str, parts: int) -> tuple[str, list[str]]:
    """Cut txn_lines into ``parts`` files in feed order; returns (folder, file paths)."""
    table = pq.read_table(os.path.join(tables_dir, "txn_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-")
    staged = tempfile.mkdtemp(prefix="feed-staged-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return folder, paths


def _release(folder: str, paths: list[str]) -> None:
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _expected(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW txn_lines AS SELECT * FROM "
                f"read_parquet('{os.path.join(tables_dir, 'txn_lines.parquet')}')")
    return con.execute(sql).df()


def test_store_profile_survives_a_restart_with_late_files(spark, tables_small):
    folder, parts = _split_feed(tables_small, 4)
    paths = ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-"))
    _release(folder, parts[:2])
    ts.run_store_profile(spark, ts.line_stream(spark, folder, max_files_per_trigger=1), paths)
    # a new query over the same checkpoint: earlier files are not counted again
    _release(folder, parts[2:])
    got = ts.run_store_profile(spark, ts.line_stream(spark, folder, max_files_per_trigger=1),
                               paths)
    assert_same_rows(got, _expected(tables_small, STORE_TXN_PROFILE_SQL))
    again = ts.run_store_profile(spark, ts.line_stream(spark, folder), paths)
    assert_same_rows(again, _expected(tables_small, STORE_TXN_PROFILE_SQL))


def test_dedup_and_day_spend_are_exact_across_batches(spark, tables_small):
    folder, parts = _split_feed(tables_small, 3)
    _release(folder, parts)
    dedup = ts.run_dedup(spark, ts.line_stream(spark, folder, max_files_per_trigger=1),
                         ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-")))
    assert_same_rows(dedup, _expected(tables_small, stream_sql.DISTINCT_LINES_SQL))
    days = ts.run_store_day_spend(spark, ts.line_stream(spark, folder, max_files_per_trigger=1),
                                  ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-")))
    assert_same_rows(days, _expected(tables_small, stream_sql.STORE_DAY_SPEND_SQL))


def test_late_lines_follow_delivery_across_batches_and_a_restart(spark, tables_small, monkeypatch):
    """Files are delivered against the order of their names, in two runs; stretches are short."""
    monkeypatch.setattr(ts.late_in_batch, "__defaults__", (50,))
    folder, parts = _split_feed(tables_small, 4)
    delivered = parts[::-1]
    for i, path in enumerate(delivered):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    paths = ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-"))
    _release(folder, delivered[:2])
    ts.run_late_lines(spark, ts.line_stream(spark, folder), paths)
    _release(folder, delivered[2:])
    late = ts.run_late_lines(spark, ts.line_stream(spark, folder, max_files_per_trigger=1), paths)
    plain = _late_one_by_one(pq.read_table(p).to_pylist() for p in delivered)
    got = Counter((r.tpnd, r.store_id, r.transaction_uid, r.lateness_seconds) for r in late.collect())
    assert plain and got == plain


def _late_one_by_one(files) -> Counter:
    newest, late = {}, Counter()
    for row in (row for rows in files for row in rows):
        store, ts_ = row["store_id"], row["txn_ts"]
        if store is None or ts_ is None:
            continue
        behind = (newest.get(store, ts_) - ts_).total_seconds()
        if behind > ts.DEFAULT_ALLOWED_LATENESS_SECONDS:
            late[row["tpnd"], store, row["transaction_uid"], behind] += 1
        newest[store] = max(newest.get(store, ts_), ts_)
    return late


def test_summaries_of_many_batches_are_read_from_few_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 3)
    totals = partials.Summary("k string, n bigint", keys=("k",), values=("n",))
    root = str(tmp_path)
    for batch in range(11):
        partials.add_batch(root, totals, spark.createDataFrame([("a", 1), (f"b{batch % 2}", batch)], totals.schema), batch)
    read = lambda **kw: {r.k: r.n for r in partials.read_summary(spark, root, totals, **kw).collect()}
    assert len(partials.finished_folders(spark, root)) == 3  # batches 0-8, 9 and 10
    assert read() == {"a": 11, "b0": 30, "b1": 25}
    assert read(before=8) == {"a": 8, "b0": 12, "b1": 16}
    # a batch replayed after a stop counts once, and a merge that a stop left unfinished is not used
    partials.add_batch(root, totals, spark.createDataFrame([("a", 1), ("b0", 10)], totals.schema), 10)
    (tmp_path / "level-2" / "0" / "_SUCCESS").unlink()
    assert len(partials.finished_folders(spark, root)) == 5
    assert read() == {"a": 11, "b0": 30, "b1": 25}
    assert partials.read_summary(spark, f"{root}/none", totals).count() == 0


def test_item_signals_and_day_spend_survive_a_restart(spark, tables_small):
    folder, parts = _split_feed(tables_small, 4)
    cmap = load_cluster_map(spark, f"{tables_small}/store_segments.parquet")
    items, days = (ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-")) for _ in range(2))
    for released in (parts[:2], parts[2:]):
        _release(folder, released)
        stream = ts.line_stream(spark, folder, max_files_per_trigger=1)
        signals = ts.run_item_cluster_signals(spark, stream, cmap, items)
        spend = ts.run_store_day_spend(spark, stream, days)
    assert_same_rows(spend, _expected(tables_small, stream_sql.STORE_DAY_SPEND_SQL))
    assert_same_rows(signals, item_cluster_signals(load_txn(spark, f"{tables_small}/txn_lines.parquet"), cmap).toPandas())


def test_velocity_triggers_survive_a_restart_and_repeated_lines(spark, tables_medium):
    folder, parts = _split_feed(tables_medium, 3)
    paths = ts.StreamPaths.under(tempfile.mkdtemp(prefix="stream-"))
    _release(folder, parts[1:])
    ts.run_velocity_triggers(spark, ts.line_stream(spark, folder, max_files_per_trigger=1), paths)
    _release(folder, parts[:1])
    os.link(parts[2], os.path.join(folder, "sent-again.parquet"))
    got = ts.run_velocity_triggers(spark, ts.line_stream(spark, folder), paths)
    expected = _expected(tables_medium, stream_sql.VELOCITY_TRIGGERS_SQL)
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_folder_table_streams_like_one_file(spark, tables_small, tmp_path):
    lines = spark.read.parquet(f"{tables_small}/txn_lines.parquet")
    lines.repartition(4).write.parquet(f"{tmp_path}/txn_lines.parquet")
    key = lambda df: sorted((r.store_id, str(r.day), r.lines, r.baskets) for r in df.collect() if r.day)
    assert key(ts.store_day_spend(spark, str(tmp_path))) == key(ts.store_day_spend(spark, tables_small))
    with pytest.raises(FileNotFoundError):
        ts.store_day_spend(spark, f"{tmp_path}/missing")


def test_day_sums_keep_no_batch_in_memory(spark, tables_small, monkeypatch):
    def kept(*_):
        raise AssertionError("a batch can be larger than memory")
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.persist", kept)
    assert ts.store_day_spend(spark, tables_small).count() > 0
