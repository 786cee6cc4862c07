"""Checks and summaries over the recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import Pricing
from shelfwise.operators.inventory import MARKDOWN
from shelfwise.operators.pricing import tier_weight


def below_cost(rows: DataFrame) -> DataFrame:
    """Recommendations that end below a positive unit cost: the band beat the margin."""
    return (rows.where((F.col("cost") > 0.0) & (F.col("recommended_price") < F.col("cost")))
            .select(F.col("item_id").alias("item"), F.col("store_id").alias("location"),
                    "current_price", "recommended_price", "cost"))


def price_change_summary(recs: DataFrame) -> DataFrame:
    """Per store: rises, cuts, unchanged prices and the mean relative change."""
    rec, cur = F.col("recommended_price"), F.col("current_price")
    return (recs.groupBy("location")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((rec > cur).cast("long")).alias("raised"),
                 F.sum((rec < cur).cast("long")).alias("lowered"),
                 F.sum((rec == cur).cast("long")).alias("unchanged"),
                 F.avg((rec - cur) / cur).alias("mean_change")))


def markdown_dilution(rows: DataFrame) -> DataFrame:
    """Requested markdown depth against the cut actually recommended."""
    return (rows.where(F.col("inventory_flag") == MARKDOWN)
            .select(F.col("item_id").alias("item"), F.col("store_id").alias("location"),
                    "trigger_reason", "markdown_pct",
                    (1.0 - F.col("recommended_price") / F.col("current_price"))
                    .alias("effective_cut")))


def recommendation_fanout(recs: DataFrame) -> DataFrame:
    """(item, store) pairs with more than one recommendation, from repeated stock keys."""
    return (recs.groupBy("item", "location")
            .agg(F.count(F.lit(1)).alias("recommendations"),
                 F.count_distinct("recommended_price").alias("distinct_prices"))
            .where(F.col("recommendations") >= 2))


def recommendation_explain(rows: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Why each price is what it is: the three signal prices, the tier's weights,
    the unclamped blend, and which band edge (``lower``, ``upper`` or ``none``)
    decided the recommendation."""
    blended, lo, hi = F.col("blended"), F.col("price_lower_bound"), F.col("price_upper_bound")
    clamp = (F.when(blended < lo, F.lit("lower")).when(blended > hi, F.lit("upper"))
             .otherwise(F.lit("none")))
    tier = F.col("kvi_tier")
    return rows.select(
        "calendar_date", F.col("item_id").alias("item"), F.col("store_id").alias("location"),
        "kvi_tier", "current_price", "inventory_flag", "markdown_pct", "elasticity_coeff",
        "p_demand", "p_margin", "p_category",
        tier_weight(tier, 0, params).alias("w_demand"),
        tier_weight(tier, 1, params).alias("w_margin"),
        tier_weight(tier, 2, params).alias("w_category"),
        "blended", "price_lower_bound", "price_upper_bound", clamp.alias("clamped_to"),
        "recommended_price")
