"""Clearance: the smallest markdown that brings an overstocked item's stock back to its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import InventoryRules, Pricing
from shelfwise.functions.numbers import cents
from shelfwise.operators.inventory import MARKDOWN, inventory_triggers, with_sibling_test
from shelfwise.operators.pricing import with_elasticity
from shelfwise.operators.scoring import attach_cluster
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.sources.ingest import ClusterMap

# Least and greatest markdown per reason.
DEPTHS: dict[str, tuple[float, float]] = {
    "clearance": (0.20, 0.40),
    "zero_sales_risk": (0.15, 0.25),
    "perishable_overstock": (0.10, 0.20),
    "seasonal_ramp_down": (0.05, 0.15),
}
CLEARANCE_COLUMNS = ["item_id", "store_id", "trigger_reason", "price", "markdown_pct", "markdown_price", "doh_after"]


def _depth(side: int) -> Column:
    return F.coalesce(*[F.when(F.col("trigger_reason") == reason, F.lit(depths[side]))
                        for reason, depths in DEPTHS.items()])


def days_after_cut(cut: Column, doh: Column, elasticity: Column) -> Column:
    """Days on hand once demand has answered to a price cut: they shrink as sales speed up."""
    return doh * F.pow(1.0 - cut, -elasticity)


def markdown_needed(doh: Column, target: Column, elasticity: Column, least: Column, most: Column) -> Column:
    """The smallest cut between ``least`` and ``most`` that brings ``doh`` to ``target`` or below, else ``most``.

    Where demand does not rise with a lower price, a deeper cut is of no use and the least one is taken.
    """
    falling = F.when(elasticity < 0.0, elasticity)
    solved = 1.0 - F.pow(target / F.when(doh > 0.0, doh), -1.0 / falling)
    return (F.when(falling.isNull() | (days_after_cut(least, doh, elasticity) <= target), least)
            .when((doh > 0.0) & (target > 0.0), F.least(F.greatest(solved, least), most))
            .otherwise(most))


def clearance_markdowns(stock: DataFrame, cmap: ClusterMap, elasticity: DataFrame,
                        rules: InventoryRules = InventoryRules(), params: Pricing = Pricing()) -> DataFrame:
    """A markdown for every stock row that an inventory rule marks down and that has a price; repeats are kept.

    A similar full-price item in the same subclass and store caps the markdown, as in the inventory flags.
    """
    rows = with_sibling_test(inventory_triggers(stock, rules), rules).where(
        (F.col("inventory_flag") == MARKDOWN) & (F.col("price") > 0.0))
    rows = with_elasticity(attach_cluster(rows, cmap), checked_broadcast(elasticity), params)
    e = F.coalesce("elasticity_coeff", F.lit(params.default_elasticity))
    needed = markdown_needed(F.col("doh"), F.col("expected_doh"), e, _depth(0), _depth(1))
    return (rows.withColumn("markdown_pct", needed)
            .withColumn("markdown_pct", F.when(F.col("has_full_price_sibling"), F.least(
                "markdown_pct", F.lit(rules.sibling_cap))).otherwise(F.col("markdown_pct")))
            .withColumn("_reduced", F.col("price") * (1.0 - F.col("markdown_pct")))
            .withColumns({"markdown_price": cents("_reduced"),
                          "doh_after": days_after_cut(F.col("markdown_pct"), F.col("doh"), e)})
            .select(*CLEARANCE_COLUMNS))
