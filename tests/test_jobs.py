"""Whole jobs: CSV inputs, quarantine split, and the fitted daily run."""

from __future__ import annotations

import os
import tempfile

import pytest

from builders import raw_stock
from compare import assert_same_rows
from shelfwise.operators.inventory import STOCK_NEEDED
from shelfwise.plans import feed_queries, jobs, pricing_queries
from shelfwise.plans.inputs import Feeds
from shelfwise.sources.ingest import load_stock, load_txn


def _as_csv(spark, tables_dir: str, name: str) -> str:
    path = tempfile.mkdtemp(prefix="csv-") + f"/{name}.csv"
    spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).coalesce(1) \
        .write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    return path


def test_csv_stock_reads_like_parquet(spark, tables_small):
    csv = _as_csv(spark, tables_small, "stock_snapshot")
    from_csv = load_stock(spark, csv).drop("row_ord")
    expected = feed_queries.stock_ingest(spark, tables_small).toPandas()
    assert_same_rows(from_csv, expected)


def test_csv_txn_reads_like_parquet(spark, tables_small):
    csv = _as_csv(spark, tables_small, "txn_lines")
    from_csv = load_txn(spark, csv).drop("row_ord")
    expected = feed_queries.txn_ingest(spark, tables_small).toPandas()
    assert_same_rows(from_csv, expected)


def test_missing_required_column_is_named(spark):
    path = tempfile.mkdtemp(prefix="bad-") + "/stock.parquet"
    spark.createDataFrame([("1", 1)], "ITEM string, LOCATION bigint").write.parquet(path)
    with pytest.raises(ValueError, match="lasted_price"):
        load_stock(spark, path)


def test_quarantine_writes_clean_and_bad_rows_apart(spark, tables_small):
    out = tempfile.mkdtemp(prefix="quarantine-")
    bad = jobs.stock_quarantine_job(spark, os.path.join(tables_small, "stock_snapshot.parquet"),
                                    f"{out}/clean", f"{out}/bad")
    clean = spark.read.parquet(f"{out}/clean")
    total = spark.read.parquet(os.path.join(tables_small, "stock_snapshot.parquet")).count()
    assert bad.count() > 0 and clean.count() + bad.count() == total
    assert_same_rows(bad, feed_queries.stock_quarantine(spark, tables_small).toPandas())


def test_fitted_daily_run_equals_a_run_with_its_saved_map(spark, tables_small):
    feeds = Feeds.in_folder(tables_small)
    fitted = jobs.run_daily(spark, Feeds(feeds.stock, feeds.txn, None, feeds.elasticity),
                            tempfile.mkdtemp(prefix="run-"))
    assert fitted.cluster_map_path is not None
    with_map = jobs.run_daily(spark, Feeds(feeds.stock, feeds.txn, fitted.cluster_map_path,
                                           feeds.elasticity), tempfile.mkdtemp(prefix="run-"))
    assert fitted.count == with_map.count
    assert_same_rows(fitted.recommendations, with_map.recommendations.toPandas())


def test_rerun_leaves_one_copy_of_the_date(spark, tables_small):
    out = tempfile.mkdtemp(prefix="run-")
    feeds = Feeds.in_folder(tables_small)
    first = jobs.run_daily(spark, feeds, out)
    second = jobs.run_daily(spark, feeds, out)
    assert first.count == second.count == second.recommendations.count()
    expected = pricing_queries.price_recommendations(spark, tables_small).count()
    assert second.count == expected


def test_run_without_elasticity_source_uses_the_default(spark, tables_small):
    feeds = Feeds.in_folder(tables_small)
    run = jobs.run_daily(spark, Feeds(feeds.stock, feeds.txn, feeds.segments, None),
                         tempfile.mkdtemp(prefix="run-"))
    got = {r[0] for r in run.recommendations.select("elasticity_coeff").distinct().collect()}
    assert run.count > 0 and got == {-1.2}


def test_feeds_of_a_spreadsheet_export(spark, tmp_path):
    """Store ids with a decimal point, line breaks in names, and only the needed columns."""
    header = sorted(STOCK_NEEDED)
    values = {"ITEM": "tea", "LOCATION": "101.0", "SUBCLASS": '"Black\ntea"', "DOH": "3"}
    stock_csv, lines_csv = tmp_path / "stock.csv", tmp_path / "lines.csv"
    stock_csv.write_text(",".join(header) + "\n" + ",".join(values.get(c, "5") for c in header) + "\n")
    lines_csv.write_text("tpnd,store_id,transaction_uid,discount_amt,cc_flag,total_net_spend_amt\n"
                         "tea,101.0,1,0,cc,2.5\ntea,101.5,2,0,cc,2.5\n")
    row = load_stock(spark, str(stock_csv), required=STOCK_NEEDED).collect()
    assert [(r["store_id"], r["subclass"], r["item_name"]) for r in row] == [(101, "Black\ntea", None)]
    lines = load_txn(spark, str(lines_csv)).collect()
    assert {r["transaction_uid"]: r["store_id"] for r in lines} == {"1": 101, "2": None}


def test_quarantine_without_the_incident_column(spark, tmp_path):
    path = str(tmp_path / "stock.parquet")
    raw_stock(spark, [{"DOH": "soon"}, {"DOH": "1e999"}, {}]).drop("incident_zoh", "row_ord").write.parquet(path)
    bad = jobs.stock_quarantine_job(spark, path, str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert [r["bad_columns"] for r in bad.collect()] == [["DOH"], ["DOH"]]
