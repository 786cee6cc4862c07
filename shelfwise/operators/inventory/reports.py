"""Summaries of the inventory flags for merchandisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.inventory import CAPPED_SUFFIX, HOLD, MARKDOWN


def markdown_candidates(flags: DataFrame) -> DataFrame:
    """Which items to mark down in which store, how deep and why (distinct rows)."""
    return (flags.where(F.col("inventory_flag") == MARKDOWN)
            .select("item_id", "store_id", "markdown_pct", "trigger_reason").distinct())


def markdown_summary_by_reason(flag_rows: DataFrame) -> DataFrame:
    """Markdown rows, distinct items and mean depth per (region, reason)."""
    return (flag_rows.where(F.col("inventory_flag") == MARKDOWN)
            .groupBy("region", "trigger_reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("item_id").alias("items"),
                 F.avg("markdown_pct").alias("mean_markdown")))


def cannibal_guard_summary(flags: DataFrame) -> DataFrame:
    """Per store: markdown rows and how many of them the sibling guard capped."""
    capped = F.col("trigger_reason").endswith(CAPPED_SUFFIX).cast("long")
    return (flags.where(F.col("inventory_flag") == MARKDOWN)
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("markdown_rows"), F.sum(capped).alias("capped_rows")))


def replenish_holds(flag_rows: DataFrame) -> DataFrame:
    """Rows held at price because stock runs out with nothing on order."""
    return (flag_rows.where(F.col("inventory_flag") == HOLD)
            .select("item_id", "store_id", "doh", "avail_stock"))
