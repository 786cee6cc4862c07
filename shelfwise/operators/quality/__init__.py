"""Data-quality checks on the feeds, run before prices are trusted.

The feeds are dirty in known ways: stock keys sent twice, junk in number
fields, transaction lines re-sent, sales of items a store does not stock,
stores missing from the saved cluster map, and elasticity keys listed twice
or unreachable. Each check reports the affected keys so they can be fixed at
the source. All of them aggregate before they join, so a hot item or store
is folded map-side rather than shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import is_bad_number, nan_to_null
from shelfwise.operators.sizing import map_side
from shelfwise.sources.feeds import ROW_ORD
from shelfwise.sources.ingest import STOCK_NUMBERS, ClusterMap

TXN_LINE_COLUMNS = ["tpnd", "store_id", "transaction_uid", "discount_amt", "cc_flag",
                    "total_net_spend_amt", "txn_ts"]


def stock_duplicate_keys(raw_stock: DataFrame) -> DataFrame:
    """(item, store) keys sent more than once, and how many distinct versions they have.

    ``raw_stock`` is the export with all its columns. Versions compare every
    column as text, null equal to null. Identical copies are folded first,
    with a map-side partial step, so even a key sent millions of times reaches
    the per-key step as one row per distinct version.
    """
    cols = [c for c in raw_stock.columns if c != ROW_ORD]
    as_text = raw_stock.select(*[F.col(f"`{c}`").cast("string").alias(c) if c != "LOCATION"
                                 else F.col(c) for c in cols])
    versions = as_text.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("ITEM", "LOCATION")
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
            .where(F.col("row_count") >= 2)
            .select(F.col("ITEM").alias("item_id"), F.col("LOCATION").alias("store_id"),
                    "row_count", "version_count"))


def bad_number_columns(raw_stock: DataFrame) -> DataFrame:
    """Every raw stock row with ``bad_columns``: its number fields holding non-numbers.

    A field is bad when its text is present, not blank and not a decimal
    number; ``NaN`` is bad. Names are listed in ascending order. A column the
    export lacks has no bad fields.
    """
    names = sorted(STOCK_NUMBERS.keys() & set(raw_stock.columns))
    flagged = F.filter(F.array(*[F.when(is_bad_number(F.col(f"`{c}`")), F.lit(c))
                                 for c in names]),
                       lambda x: x.isNotNull())
    return raw_stock.withColumn("bad_columns", flagged)


def stock_quarantine(raw_stock: DataFrame) -> DataFrame:
    """Stock rows with at least one bad number field, repeats kept."""
    return (bad_number_columns(raw_stock).where(F.size("bad_columns") > 0)
            .select(F.col("ITEM").alias("item_id"), F.col("LOCATION").alias("store_id"),
                    "bad_columns"))


def split_quarantine(raw_stock: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``bad_columns``) of the raw export."""
    marked = bad_number_columns(raw_stock)
    return (marked.where(F.size("bad_columns") == 0).drop("bad_columns"),
            marked.where(F.size("bad_columns") > 0))


def txn_duplicate_lines(raw_txn: DataFrame) -> DataFrame:
    """Lines delivered more than once: equal in all seven columns, null = null, NaN = NaN."""
    return (raw_txn.groupBy(*TXN_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def txn_unstocked_items(stock: DataFrame, txn: DataFrame) -> DataFrame:
    """Items sold in a store that has no stock row for them, with lines and spend.

    Lines are first reduced to one row per (store, item), so the anti-join
    sees distinct pairs only.
    """
    sold = (txn.where(F.col("store_id").isNotNull())
            .groupBy("store_id", "item_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.coalesce(F.sum(nan_to_null("spend")), F.lit(0.0)).alias("spend")))
    stocked = stock.select("store_id", "item_id").distinct()
    return sold.join(stocked, ["store_id", "item_id"], "left_anti")


def store_activity(stock: DataFrame, txn: DataFrame) -> DataFrame:
    """Per trading store: stock rows and transaction lines (0 when none)."""
    s = (stock.where(F.col("store_id").isNotNull()).groupBy("store_id")
         .agg(F.count(F.lit(1)).alias("stock_rows")))
    t = (txn.where(F.col("store_id").isNotNull()).groupBy("store_id")
         .agg(F.count(F.lit(1)).alias("txn_lines")))
    return (s.join(t, "store_id", "full")
            .select("store_id",
                    F.coalesce("stock_rows", F.lit(0)).cast("long").alias("stock_rows"),
                    F.coalesce("txn_lines", F.lit(0)).cast("long").alias("txn_lines")))


def stores_without_segment(stock: DataFrame, txn: DataFrame, cmap: ClusterMap) -> DataFrame:
    """Trading stores the saved map does not cover; they score in cluster -1."""
    mapped = map_side(cmap, cmap.df.select("store_id"))
    return store_activity(stock, txn).join(mapped, "store_id", "left_anti")


def elasticity_conflicts(rows: DataFrame) -> DataFrame:
    """Elasticity keys listed more than once, the distinct values seen and the value kept.

    ``rows`` are the typed elasticity rows with feed order. Distinct values
    are counted as sent, null and ``NaN`` each counting as one value; the
    kept value reads ``NaN`` as null.
    """
    return (rows.groupBy("item_id", "store_cluster_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct("coeff_as_sent")).alias("distinct_values"),
                 F.max_by("elasticity_coeff", ROW_ORD).alias("kept_coeff"))
            .where(F.col("row_count") >= 2))


def elasticity_orphans(rows: DataFrame, stock: DataFrame, cmap: ClusterMap) -> DataFrame:
    """Elasticity keys that can never match: unknown cluster, unknown item text, or both."""
    keys = rows.select("item_id", "store_cluster_id").distinct()
    clusters = map_side(cmap, cmap.df.select("store_cluster_id").distinct()
                        .withColumn("_known_c", F.lit(True)))
    items = stock.select("item_id").distinct().withColumn("_known_i", F.lit(True))
    j = (keys.join(clusters, "store_cluster_id", "left")
         .join(items, "item_id", "left"))
    bad_c = F.col("_known_c").isNull()
    bad_i = F.col("_known_i").isNull()
    reason = (F.when(bad_c & bad_i, F.lit("cluster|item"))
              .when(bad_c, F.lit("cluster")).when(bad_i, F.lit("item")))
    return (j.where(bad_c | bad_i)
            .select("item_id", "store_cluster_id", reason.alias("reason")))
