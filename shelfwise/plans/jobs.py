"""Whole jobs: read the feeds, run the stages, write the outputs.

``run_daily`` is the daily pricing run. With a saved cluster map it keeps
elasticity keys valid across runs; without one it fits fresh clusters and
saves that map next to the output so the next run can reuse it. Outputs are
written under an output folder:

``<out>/store_clusters.parquet``             the map this run used (when fitted)
``<out>/recommendations/calendar_date=<d>``  the date's recommendations, replaced on rerun
``<out>/unreadable_store_ids/calendar_date=<d>``  store ids of the feeds that are no whole numbers

The ``*_job`` functions are the stage entry points that read their inputs
from files and write one table each. The functions taking
``(spark, tables_dir)`` run a job over a tables folder into a fresh folder
under the session's checkpoint folder and return what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import Segmentation
from shelfwise.operators import inventory as inv
from shelfwise.operators import learning
from shelfwise.operators import pricing as pr
from shelfwise.operators import scoring as sc
from shelfwise.operators.pricing.clearance import clearance_markdowns
from shelfwise.plans.inputs import DEFAULT_CALENDAR_DATE, Feeds, Inputs, new_work_dir
from shelfwise.plans.pricing_queries import recommendations
from shelfwise.plans.segment_queries import as_cluster_map
from shelfwise.operators import quality as qa
from shelfwise.operators import segmentation as seg
from shelfwise.sources import sinks
from shelfwise.sources.feeds import read_raw, unreadable_ids
from shelfwise.sources.ingest import load_cluster_map, load_elasticity, load_stock, load_txn


@dataclass(frozen=True)
class RunResult:
    """What a daily run wrote: the date's recommendations, read back, and their count.

    ``unreadable_store_ids`` lists store ids of the feeds that are no whole
    numbers (feed, id, rows). Their rows count for no store.
    """

    recommendations: DataFrame
    count: int
    cluster_map_path: str | None
    output_path: str
    unreadable_store_ids: DataFrame


def recommendations_path(out_dir: str, calendar_date: str) -> str:
    return f"{out_dir.rstrip('/')}/recommendations/calendar_date={calendar_date}"


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read one date's recommendations with their declared schema."""
    return spark.read.schema(pr.RECOMMENDATION_DDL).parquet(path).select(
        *pr.RECOMMENDATION_COLUMNS)


def run_daily(spark: SparkSession, feeds: Feeds, out_dir: str,
              calendar_date: str = DEFAULT_CALENDAR_DATE, db_url: str | None = None,
              segmentation: Segmentation = Segmentation()) -> RunResult:
    """The daily pricing run.

    Uses ``feeds.segments`` as the saved cluster map when given (validated);
    otherwise fits clusters and saves the map under ``out_dir``. Validates
    the elasticity source, replaces the date's Parquet output, appends to
    ``pricing.price_recommendations`` when ``db_url`` is given, and reports
    the number of recommendations.
    """
    # Only clustering needs the stores' formats and regions.
    src = Inputs(spark, feeds, pr.STOCK_NEEDED if feeds.segments else None)
    map_path = None
    if feeds.segments:
        cmap = src.cluster_map()
    else:
        map_path = f"{out_dir.rstrip('/')}/store_clusters.parquet"
        fitted = seg.store_clusters(src.stock(), src.txn(), segmentation)
        sinks.write_parquet_replace(fitted, map_path)
        cmap = as_cluster_map(spark.read.parquet(map_path))
    recs = recommendations(src, calendar_date, cmap)
    path = recommendations_path(out_dir, calendar_date)
    sinks.write_parquet_replace(recs, path)
    written = read_recommendations(spark, path)
    if db_url:
        sinks.append_jdbc(written, db_url)
    unreadable = f"{out_dir.rstrip('/')}/unreadable_store_ids/calendar_date={calendar_date}"
    sinks.write_parquet_replace(
        unreadable_ids(spark, feeds.stock, "LOCATION").withColumn("feed", F.lit("stock"))
        .unionByName(unreadable_ids(spark, feeds.txn, "store_id").withColumn("feed", F.lit("transactions")))
        .select("feed", "id", "rows"), unreadable)
    return RunResult(written, written.count(), map_path, path, spark.read.parquet(unreadable))


def stock_quarantine_job(spark: SparkSession, stock_path: str, clean_out: str,
                         quarantine_out: str) -> DataFrame:
    """Write clean stock rows and rows with junk number fields to separate folders.

    Returns the quarantined rows as written (item, store and the bad field names).
    """
    raw = read_raw(spark, stock_path)
    clean, bad = qa.split_quarantine(raw)
    sinks.write_parquet_replace(clean, clean_out)
    sinks.write_parquet_replace(
        bad.select(F.col("ITEM").alias("item_id"), F.col("LOCATION").alias("store_id"),
                   "bad_columns", *[c for c in bad.columns if c not in ("bad_columns",)]),
        quarantine_out)
    return spark.read.parquet(quarantine_out).select("item_id", "store_id", "bad_columns")


def store_segmentation_job(spark: SparkSession, stock_path: str, txn_path: str,
                           map_out: str, segmentation: Segmentation = Segmentation()) -> DataFrame:
    """Fit store clusters from stock and lines and save the map; returns the saved map."""
    fitted = seg.store_clusters(load_stock(spark, stock_path), load_txn(spark, txn_path),
                                segmentation)
    sinks.write_parquet_replace(fitted, map_out)
    return spark.read.parquet(map_out)


def kvi_scoring_job(spark: SparkSession, stock_path: str, txn_path: str, map_path: str,
                    scores_out: str) -> DataFrame:
    """Score items against a saved, validated cluster map and write the scores."""
    cmap = load_cluster_map(spark, map_path)
    scores = sc.kvi_scores(load_stock(spark, stock_path), load_txn(spark, txn_path), cmap)
    sinks.write_parquet_replace(scores, scores_out)
    return spark.read.parquet(scores_out)


def inventory_rules_job(spark: SparkSession, stock_path: str, flags_out: str) -> DataFrame:
    """Flag every stock row and write the flags table."""
    flags = inv.inventory_flags(load_stock(spark, stock_path, required=inv.STOCK_NEEDED))
    sinks.write_parquet_replace(flags, flags_out)
    return spark.read.parquet(flags_out)


def clearance_job(spark: SparkSession, stock_path: str, map_path: str, elasticity_path: str,
                  markdowns_out: str) -> DataFrame:
    """Mark down overstocked items as deep as their stock needs and write the markdowns, replacing earlier ones."""
    stock = load_stock(spark, stock_path, required=inv.STOCK_NEEDED)
    markdowns = clearance_markdowns(stock, load_cluster_map(spark, map_path), load_elasticity(spark, elasticity_path))
    sinks.write_parquet_replace(markdowns, markdowns_out)
    return spark.read.parquet(markdowns_out)


def elasticity_fit_job(spark: SparkSession, txn_path: str, map_path: str, elasticity_out: str) -> DataFrame:
    """Fit elasticities from past lines and write them; ``elasticity_out``, ending in .parquet, then serves pricing runs."""
    fitted = learning.elasticity_fit(load_txn(spark, txn_path), load_cluster_map(spark, map_path))
    sinks.write_parquet_replace(fitted, elasticity_out)
    return spark.read.parquet(elasticity_out)


# ------------------------------------------------- runs over a tables folder


def daily_price_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run with freshly fitted clusters; returns the written recommendations."""
    feeds = Feeds.in_folder(tables_dir)
    feeds = Feeds(stock=feeds.stock, txn=feeds.txn, segments=None, elasticity=feeds.elasticity)
    return run_daily(spark, feeds, new_work_dir(spark, "daily-run")).recommendations


def daily_price_run_with_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run with the saved cluster map; returns the written recommendations."""
    return run_daily(spark, Feeds.in_folder(tables_dir),
                     new_work_dir(spark, "daily-run-map")).recommendations


def store_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmentation entry point over a tables folder; returns the saved map."""
    feeds = Feeds.in_folder(tables_dir)
    out = new_work_dir(spark, "segmentation") + "/store_clusters.parquet"
    return store_segmentation_job(spark, feeds.stock, feeds.txn, out)


def kvi_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring entry point over a tables folder; returns the written scores."""
    feeds = Feeds.in_folder(tables_dir)
    out = new_work_dir(spark, "scoring") + "/kvi_scores"
    return kvi_scoring_job(spark, feeds.stock, feeds.txn, feeds.segments, out)


def inventory_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory entry point over a tables folder; returns the written flags."""
    feeds = Feeds.in_folder(tables_dir)
    out = new_work_dir(spark, "inventory") + "/inventory_flags"
    return inventory_rules_job(spark, feeds.stock, out)


def clearance_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearance entry point over a tables folder; returns the written markdowns."""
    feeds = Feeds.in_folder(tables_dir)
    out = new_work_dir(spark, "clearance") + "/markdowns"
    return clearance_job(spark, feeds.stock, feeds.segments, feeds.elasticity, out)


def elasticity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elasticity entry point over a tables folder; returns the written coefficients."""
    feeds = Feeds.in_folder(tables_dir)
    out = new_work_dir(spark, "elasticity") + "/elasticity_coeffs.parquet"
    return elasticity_fit_job(spark, feeds.txn, feeds.segments, out)


def stock_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the stock export into clean and quarantined rows; returns the quarantined."""
    out = new_work_dir(spark, "quarantine")
    return stock_quarantine_job(spark, Feeds.in_folder(tables_dir).stock, f"{out}/clean",
                                f"{out}/quarantined")


def recommendations_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the recommendations to a Parquet folder and read them back."""
    out = new_work_dir(spark, "recommendations") + "/recommendations"
    sinks.write_parquet_replace(recommendations(Inputs.in_folder(spark, tables_dir)), out)
    return read_recommendations(spark, out)


def derby_url(folder: str) -> str:
    """URL of an embedded database living in ``folder``, reachable by this process only."""
    return f"jdbc:derby:{folder.removeprefix('file:')}/pricing_db;create=true"


def recommendations_db_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the recommendations to ``pricing.price_recommendations`` in a fresh
    embedded database and return the rows the table gained."""
    url = derby_url(new_work_dir(spark, "pricing-db"))
    sinks.append_jdbc(recommendations(Inputs.in_folder(spark, tables_dir)), url)
    return sinks.read_jdbc(spark, url).select(*pr.RECOMMENDATION_COLUMNS)


def publish_recommendations(spark: SparkSession, recs: DataFrame, history_path: str,
                            calendar_date: str) -> DataFrame:
    """Replace one date's rows in the history folder; returns that date's published rows."""
    sinks.publish_date(recs, history_path, calendar_date)
    return sinks.read_published(spark, history_path, pr.RECOMMENDATION_DDL,
                                calendar_date).select(*pr.RECOMMENDATION_COLUMNS)


def recommendation_publish_upsert(spark: SparkSession, tables_dir: str,
                                  calendar_date: str = DEFAULT_CALENDAR_DATE) -> DataFrame:
    """Publish the run's recommendations into a date-partitioned history folder."""
    history = new_work_dir(spark, "published") + "/price_history"
    recs = recommendations(Inputs.in_folder(spark, tables_dir), calendar_date)
    return publish_recommendations(spark, recs, history, calendar_date)
