"""Inventory rules: which stock rows need a markdown or a price hold, and why.

Five rules are tried per stock row, first match winning. A markdown deeper
than the cap is then limited when a similar full-price item sits in the same
subclass and store, so a markdown does not cannibalise its siblings.

The sibling test is an existence question over a price band. Instead of
pairing rows, eligible prices are summarised per (subclass, store, price
bucket) and each marked-down row checks the few buckets its band reaches;
see ``with_sibling_test``. No pairs are formed and no (subclass, store)
group, however large, is held by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import InventoryRules
from shelfwise.functions.flags import is_discontinued, is_perishable
from shelfwise.functions.numbers import or_default
from shelfwise.operators.sizing import checked_broadcast, materialise
from shelfwise.sources.feeds import ROW_ORD

MARKDOWN = "markdown"
HOLD = "hold"
OK = "ok"
CAPPED_SUFFIX = "|cannibal_capped"

TRIGGER_COLUMNS = ["item_id", "store_id", "subclass", "price", "velocity_trend",
                   "inventory_flag", "markdown_pct", "trigger_reason"]
# Columns of the stock export without which the rules cannot run.
STOCK_NEEDED = frozenset({
    "ITEM", "LOCATION", "SUBCLASS", "lasted_price", "AVAIL_STOCK_Cost_Value", "AVG_DAILY_SALES_365",
    "AVG_DAILY_SALES_13WK", "DOH", "Expected_DOH", "AVAIL_STOCK_VOLUME", "SOH_On_Order_QTY",
    "SHELFLIFEDUR"})
FLAG_COLUMNS = ["item_id", "store_id", "inventory_flag", "markdown_pct", "trigger_reason",
                "velocity_trend", "doh", "expected_doh", "cost"]


def _z(c: str) -> Column:
    return or_default(c, 0.0)


def _outcome(flag: str, depth: float, reason: str) -> Column:
    return F.struct(F.lit(flag).alias("f"), F.lit(float(depth)).alias("m"),
                    F.lit(reason).alias("r"))


def velocity_trend(sales_13wk: Column, sales_365: Column) -> Column:
    """``(v13 - v365) / v365``, or 0 when ``v365`` is 0."""
    return F.when(sales_365 == 0.0, F.lit(0.0)).otherwise((sales_13wk - sales_365) / sales_365)


def inventory_triggers(stock: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """Apply the five rules to every typed stock row (repeats kept).

    Missing numbers count as 0 here, so a row without days on hand can
    trigger a hold. Returns the trigger columns plus the row's region, the
    rule inputs the pricing stage needs, and ``row_ord``.
    """
    doh, exp_doh = _z("doh"), _z("expected_doh")
    stock_units, on_order = _z("avail_stock"), _z("on_order_qty")
    life, incident = _z("shelf_life_days"), _z("zero_sales_incident")
    trend = velocity_trend(_z("sales_13wk"), _z("sales_365"))
    perishable = is_perishable("perishable")
    discontinued = is_discontinued("provision_status")
    life_share = life * rules.perishable_life_share

    result = (
        F.when((doh > exp_doh * rules.clearance_doh_ratio) & discontinued,
               _outcome(MARKDOWN, rules.clearance_depth, "clearance"))
        .when((incident == 1.0) & (stock_units > 0.0),
              _outcome(MARKDOWN, rules.zero_sales_depth, "zero_sales_risk"))
        .when(perishable & (doh > life_share) & (life_share > 0.0),
              _outcome(MARKDOWN, rules.perishable_depth, "perishable_overstock"))
        .when((exp_doh > rules.seasonal_expected_doh)
              & (F.col("velocity_trend") < rules.seasonal_trend),
              _outcome(MARKDOWN, rules.seasonal_depth, "seasonal_ramp_down"))
        .when((doh < rules.replenish_doh) & (on_order == 0.0) & (stock_units > 0.0),
              _outcome(HOLD, 0.0, "replenish_signal"))
        .otherwise(_outcome(OK, 0.0, ""))
    )
    return (
        stock
        .withColumns({"velocity_trend": trend})
        .withColumn("_rule", result)
        .select(
            "item_id", "store_id", "subclass",
            _z("price").alias("price"),
            "velocity_trend",
            F.col("_rule.f").alias("inventory_flag"),
            F.col("_rule.m").alias("markdown_pct"),
            F.col("_rule.r").alias("trigger_reason"),
            "region",
            doh.alias("doh"),
            exp_doh.alias("expected_doh"),
            _z("cost").alias("cost"),
            stock_units.alias("avail_stock"),
            ROW_ORD,
        )
    )


def markdown_items(triggers: DataFrame) -> DataFrame:
    """Distinct items marked down by any rule in any store.

    Such an item never counts as a full-price sibling, in any store.
    """
    return triggers.where(F.col("inventory_flag") == MARKDOWN).select("item_id").distinct()


def sibling_candidates(stock: DataFrame) -> DataFrame:
    """Stock rows that can be compared as siblings: non-null subclass and store.

    Price is the shelf price, missing as 0. Repeats are kept.
    """
    return (stock.where(F.col("subclass").isNotNull() & F.col("store_id").isNotNull())
            .select("subclass", "store_id", "item_id", _z("price").alias("price")))


def price_bucket(x: Column, band: float) -> Column:
    """Monotone bucket index of a price, narrower than the sibling band everywhere.

    Below 1 the band is absolute, so buckets are two thirds of it wide; from 1
    up it is relative, so buckets grow by a factor ``sqrt(1 + band)``.
    """
    if band <= 0:
        raise ValueError("the sibling band must be above 0")
    width = band * 2 / 3
    return F.when(x < 1.0, F.floor(x / width)).otherwise(
        F.floor(F.log(x) / (math.log1p(band) / 2)) + math.ceil(1 / width)).cast("long")


def full_price_rows(triggers: DataFrame) -> DataFrame:
    """Rows that can be a sibling: a known item marked down nowhere, with a price, subclass and store."""
    named = (F.col("item_id").isNotNull() & F.col("subclass").isNotNull()
             & F.col("store_id").isNotNull() & (F.col("price") != 0.0))
    return triggers.where(named).join(checked_broadcast(markdown_items(triggers)), "item_id",
                                      "left_anti")


def with_sibling_test(triggers: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """Add ``has_full_price_sibling`` to every trigger row.

    A sibling is a row of the same store and non-null subclass, another item,
    a non-zero price, an item marked down nowhere, and
    ``abs(sibling - price) / max(price, 1) <= band``. Only markdown rows can
    be true; a marked-down item is never eligible, so "another item" holds by
    construction.

    Eligible prices are summarised per (subclass, store, price bucket) as a
    count, minimum and maximum, with map-side partial aggregation. Buckets
    are narrower than the band, so an eligible price in the row's own bucket
    is always a sibling; in a bucket wholly below (above) the row's price the
    nearest candidate is the bucket maximum (minimum), and the test is monotone
    in the distance, so checking that one value is exact. Each markdown row
    probes only the few buckets its band reaches: an equi-join with at most
    one summary row per key, no pairs and no group held by one task.

    The rows are written once, since the marked items, the summary, the probes
    and the result all read them; the stock behind them is so read only once.
    """
    triggers = materialise(triggers, "triggers")
    keyed = F.col("subclass").isNotNull() & F.col("store_id").isNotNull()
    price = F.col("price")

    def bucket(x: Column) -> Column:
        return price_bucket(x, rules.sibling_band)

    summary = (full_price_rows(triggers)
               .groupBy("subclass", "store_id", bucket(price).alias("_bucket"))
               .agg(F.min("price").alias("_lo"), F.max("price").alias("_hi")))

    # A row without an item id cannot tell whether a sibling is another item.
    is_markdown = F.col("inventory_flag") == MARKDOWN
    reach = F.greatest(price, F.lit(1.0)) * rules.sibling_band
    probes = triggers.where(is_markdown & keyed & F.col("item_id").isNotNull()).select(
        ROW_ORD, "subclass", "store_id", "price", bucket(price).alias("_own"),
        F.explode(F.sequence(bucket(price - reach) - 1,
                             bucket(price + reach) + 1)).alias("_bucket"))

    def within(q: Column) -> Column:
        return F.abs(q - price) / F.greatest(price, F.lit(1.0)) <= rules.sibling_band

    own, probe = F.col("_own"), F.col("_bucket")
    hit = ((probe == own)
           | ((probe < own) & within(F.col("_hi")))
           | ((probe > own) & within(F.col("_lo"))))
    found = (probes.join(summary, ["subclass", "store_id", "_bucket"])
             .where(hit).select(ROW_ORD).distinct()
             .withColumn("_found", F.lit(True)))

    markdowns = (triggers.where(is_markdown).join(found, ROW_ORD, "left")
                 .withColumn("has_full_price_sibling",
                             F.coalesce(F.col("_found"), F.lit(False)) & keyed)
                 .drop("_found"))
    others = triggers.where(~is_markdown).withColumn("has_full_price_sibling", F.lit(False))
    return markdowns.unionByName(others)


def full_price_siblings(triggers: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """One row per markdown trigger row with the result of its sibling test."""
    return (with_sibling_test(triggers, rules)
            .where(F.col("inventory_flag") == MARKDOWN)
            .select("item_id", "store_id", "subclass", "price", "trigger_reason",
                    "has_full_price_sibling"))


def apply_sibling_cap(tested: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """Cap markdowns deeper than the cap where a full-price sibling exists."""
    capped = F.col("has_full_price_sibling") & (F.col("markdown_pct") > rules.sibling_cap)
    return tested.withColumns({
        "trigger_reason": F.when(capped, F.concat(F.col("trigger_reason"), F.lit(CAPPED_SUFFIX)))
        .otherwise(F.col("trigger_reason")),
        "markdown_pct": F.when(capped, F.lit(rules.sibling_cap)).otherwise(F.col("markdown_pct")),
    })


def inventory_flag_rows(stock: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """Final flags with every helper column kept (region, row order, rule inputs)."""
    return apply_sibling_cap(with_sibling_test(inventory_triggers(stock, rules), rules), rules)


def markdown_cap_source(stock: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """For each capped markdown, the nearest full-price sibling price at or below and at or above its own.

    Prices are reduced to the distinct ones of each subclass and store before
    they are put in order, so copies of a price and repeated rows cost nothing.
    A side without a sibling inside the band is null.
    """
    key = ["subclass", "store_id", "price"]
    triggers = inventory_triggers(stock, rules)
    capped = apply_sibling_cap(with_sibling_test(triggers, rules), rules).where(
        F.col("trigger_reason").endswith(CAPPED_SUFFIX))
    offers = full_price_rows(triggers).select(*key, F.col("price").alias("_offer"))
    prices = offers.unionByName(capped.select(*key), allowMissingColumns=True).groupBy(*key).agg(
        F.max("_offer").alias("_offer"))
    by_price = Window.partitionBy("subclass", "store_id").orderBy("price")
    below = by_price.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = by_price.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    price = F.col("price")

    def in_band(q: Column) -> Column:
        return F.when(F.abs(q - price) / F.greatest(price, F.lit(1.0)) <= rules.sibling_band, q)

    nearest = prices.select(
        *key, in_band(F.last("_offer", ignorenulls=True).over(below)).alias("lower_sibling_price"),
        in_band(F.first("_offer", ignorenulls=True).over(above)).alias("upper_sibling_price"))
    return capped.join(nearest, key).select(
        "item_id", "store_id", "subclass", "trigger_reason", "price", "lower_sibling_price",
        "upper_sibling_price")


def inventory_flags(stock: DataFrame, rules: InventoryRules = InventoryRules()) -> DataFrame:
    """Final flag, markdown depth and reason per stock row; row count is kept."""
    return inventory_flag_rows(stock, rules).select(*FLAG_COLUMNS)
