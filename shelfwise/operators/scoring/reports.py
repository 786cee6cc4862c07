"""Views of the KVI scores that category managers watch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.flags import is_legacy_kvi
from shelfwise.functions.numbers import nan_to_null


def kvi_tier_mix(scores: DataFrame) -> DataFrame:
    """Rows, distinct items and mean score per (cluster, tier)."""
    return (scores.groupBy("store_cluster_id", "kvi_tier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("item_id").alias("items"),
                 F.avg("kvi_score").alias("mean_score")))


def super_kvi_list(scores: DataFrame) -> DataFrame:
    """Per cluster, the items that are Super KVI in at least one of its stores."""
    return (scores.where(F.col("kvi_tier") == "Super KVI")
            .groupBy("store_cluster_id", "item_id")
            .agg(F.count_distinct("store_id").alias("stores"),
                 F.max("kvi_score").alias("max_score")))


def legacy_kvi_comparison(score_rows: DataFrame) -> DataFrame:
    """Rows per (legacy list flag, dynamic tier), the flag taken from the scored row."""
    return (score_rows.groupBy(is_legacy_kvi("legacy_kvi").alias("legacy_kvi"), "kvi_tier")
            .agg(F.count(F.lit(1)).alias("rows")))


def items_without_sales(scores: DataFrame, item_cluster_signals: DataFrame) -> DataFrame:
    """Scored rows whose item sold no line in the store's cluster."""
    keys = item_cluster_signals.select("item_id", "store_cluster_id")
    return (scores.join(keys, ["item_id", "store_cluster_id"], "left_anti")
            .select("item_id", "store_id", "store_cluster_id"))


def elasticity_coverage(lookup: DataFrame) -> DataFrame:
    """Per cluster: scored rows, rows with a listed elasticity, listed rows with a null value."""
    listed = F.col("listed")
    return (lookup.groupBy("store_cluster_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(listed.cast("long")).alias("listed_rows"),
                 F.sum((listed & F.col("elasticity_coeff").isNull()).cast("long"))
                 .alias("null_rows")))


def kvi_tier_moves(history: DataFrame, from_date: str | None = None,
                   to_date: str | None = None) -> DataFrame:
    """Items whose KVI tier differs between two published dates, by default the latest two.

    Of several rows for an item, store and date the one with the highest score
    counts (a missing score lowest, ties to the last tier by name). Items
    published on one date only, and rows without a tier, have not moved.
    """
    if from_date is None or to_date is None:
        dates = [r[0] for r in history.select("calendar_date").where("calendar_date is not null")
                 .distinct().orderBy(F.desc("calendar_date")).limit(2).collect()]
        # With fewer than two dates both ends are equal or null, and nothing has moved.
        from_date = from_date or (dates[-1] if dates else None)
        to_date = to_date or (dates[0] if dates else None)
    date = F.col("calendar_date")
    ranked = F.struct(nan_to_null("kvi_score").alias("score"), F.col("kvi_tier").alias("tier"))
    best = (history.where(date.isin(from_date, to_date) & F.col("kvi_tier").isNotNull())
            .groupBy("item", "location")
            .agg(F.max(F.when(date == F.lit(from_date), ranked)).alias("f"),
                 F.max(F.when(date == F.lit(to_date), ranked)).alias("t")))
    return best.where(F.col("f.tier") != F.col("t.tier")).select(
        "item", "location", F.col("f.tier").alias("from_tier"), F.col("t.tier").alias("to_tier"),
        F.col("f.score").alias("from_score"), F.col("t.score").alias("to_score"))
