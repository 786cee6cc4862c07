"""What past sales teach: price elasticities, how a price cut moves the demand for similar items, and what
published price runs did to sales.

All start from daily or weekly sums, which every task makes of its own lines
first, so the item on a tenth of all lines is no burden. Days are UTC days
whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.scoring import attach_cluster
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.session import WorkTables
from shelfwise.sources.ingest import ClusterMap

MIN_WEEKS = 8
# Least spread of the logarithm of the relative price, below which a slope means nothing.
MIN_PRICE_SPREAD = 0.01
EFFECT_DAYS = 14
# Subclasses with more items than this are compared in parts, each by its own task.
PART_ITEMS = 200


def epoch_day(ts: str) -> Column:
    """Whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(ts) / 86_400).cast("long")


def weekly_demand(txn: DataFrame, cmap: ClusterMap) -> DataFrame:
    """Per item, cluster and UTC week from Monday: ``x``, the log of the price paid relative to list, and ``y``, of demand.

    Lines carry no quantity, so demand is what the goods would have cost at list price.
    """
    lines = attach_cluster(txn.where((F.col("spend") > 0.0) & F.col("txn_ts").isNotNull()), cmap)
    discount = F.greatest(F.coalesce("discount_amt", F.lit(0.0)), F.lit(0.0))
    # The first Monday came four days after the first epoch day.
    week = F.floor((epoch_day("txn_ts") + 3) / 7)
    sums = lines.groupBy("item_id", "store_cluster_id", week.alias("week")).agg(
        F.sum(F.col("spend") + discount).alias("_listed"), F.sum(discount).alias("_discount"))
    return sums.select("item_id", "store_cluster_id", "week", F.log("_listed").alias("y"),
                       F.log(1.0 - F.col("_discount") / F.col("_listed")).alias("x"))


def elasticity_fit(txn: DataFrame, cmap: ClusterMap, min_weeks: int = MIN_WEEKS,
                   min_price_spread: float = MIN_PRICE_SPREAD) -> DataFrame:
    """Price elasticity per item and store cluster: the least-squares slope of log demand on log price over weeks.

    Keys with too few weeks, or whose price hardly moved, are left out and take
    the default later on. Positive slopes stay. The columns are those that the
    elasticity source is read by.
    """
    return (weekly_demand(txn, cmap).groupBy(F.col("item_id").alias("tpnd"), "store_cluster_id")
            .agg(F.round(F.regr_slope("y", "x"), 4).alias("elasticity_coeff"), F.count(F.lit(1)).alias("weeks"),
                 (F.max("x") - F.min("x")).alias("_spread"))
            .where((F.col("weeks") >= min_weeks) & (F.col("_spread") >= min_price_spread)).drop("_spread"))


def _slope(points: Column) -> Column:
    """Least-squares slope, with intercept, over an array of (x, y)."""
    total = lambda f: F.aggregate(points, F.lit(0.0), lambda t, p: t + f(p))
    n, x, y = F.size(points), total(lambda p: p.x), total(lambda p: p.y)
    return (n * total(lambda p: p.x * p.y) - x * y) / (n * total(lambda p: p.x * p.x) - x * x)


def cross_price_effects(txn: DataFrame, candidates: DataFrame, cmap: ClusterMap, min_weeks: int = MIN_WEEKS,
                        min_price_spread: float = MIN_PRICE_SPREAD, part_items: int = PART_ITEMS) -> DataFrame:
    """How far the demand for a sibling follows the price of an item, per store cluster.

    Siblings are items of one subclass among ``candidates`` (subclass, item_id).
    ``cross_elasticity`` is the slope of the sibling's log demand on the item's
    log price over the weeks in which both sold: above 0, the sibling sells less
    when the item gets cheaper. Pairs with too few such weeks, or over which the
    item's price hardly moved, are left out.

    Lines are summed up to one short series per item and cluster before items
    meet, so what is compared grows with the catalogue and not with sales. The
    items of a large subclass are dealt to several parts, each of which meets
    all siblings.
    """
    tables = WorkTables(txn.sparkSession, "cross-prices")
    shelves = candidates.where(F.col("subclass").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "subclass").distinct()
    shelves = tables.save(shelves, "shelves")
    subclasses = shelves.groupBy("item_id").agg(F.collect_set("subclass").alias("subclasses"))
    weeks = weekly_demand(txn, cmap).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    series = (weeks.groupBy("item_id", "store_cluster_id")
              .agg(F.collect_list(F.struct("week", "x", "y")).alias("weeks"), (F.max("x") - F.min("x")).alias("spread"))
              .where(F.size("weeks") >= min_weeks).join(subclasses, "item_id"))
    series = tables.save(series, "series")

    parts = checked_broadcast(shelves.groupBy("subclass").agg(F.ceil(F.count(F.lit(1)) / part_items).alias("parts"))
                              .where("parts > 1"))
    shelved = (series.withColumn("subclass", F.explode("subclasses")).join(parts, "subclass", "left")
               .withColumn("parts", F.coalesce("parts", F.lit(1))))
    items = shelved.where(F.col("spread") >= min_price_spread).select(
        "subclass", "store_cluster_id", F.pmod(F.xxhash64("item_id"), F.col("parts")).alias("part"), "item_id", "weeks", "subclasses")
    # The sibling's demand is laid out week by week from its first, so that a week is found by its place.
    by_week = F.map_from_entries(F.transform("weeks", lambda w: F.struct(w.week, w.y)))
    first, last = (end(F.transform("weeks", lambda w: w.week)) for end in (F.array_min, F.array_max))
    siblings = shelved.select(
        "subclass", "store_cluster_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("item_id").alias("sibling_id"), F.col("subclasses").alias("other_subclasses"), first.alias("first"),
        F.transform(F.sequence(first, last), lambda w: by_week[w]).alias("demand"))
    both = F.filter(F.transform("weeks", lambda w: F.struct(
        w.x.alias("x"), F.get("demand", (w.week - F.col("first")).cast("int")).alias("y"))), lambda p: p.y.isNotNull())
    # Items that share several subclasses meet in the first of them only.
    meet = ((F.col("item_id") != F.col("sibling_id"))
            & (F.col("subclass") == F.array_min(F.array_intersect("subclasses", "other_subclasses"))))
    pairs = items.join(siblings, ["subclass", "store_cluster_id", "part"]).where(meet).select(
        "item_id", "sibling_id", "store_cluster_id", both.alias("points")).where(F.size("points") >= min_weeks)
    prices = F.transform("points", lambda p: p.x)
    return tables.finish(
        pairs.where(F.array_max(prices) - F.array_min(prices) >= min_price_spread)
        .select("item_id", "sibling_id", "store_cluster_id", F.round(_slope(F.col("points")), 4).alias("cross_elasticity"),
                F.size("points").cast("long").alias("weeks")))


def price_moves(history: DataFrame) -> DataFrame:
    """Per date, item and store with a clear tier and direction: (calendar_date, item_id, store_id, kvi_tier, price_change)."""
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    old, new = known("current_price"), known("recommended_price")
    change = (F.when(new > old, "raised").when(new < old, "lowered").when(new == old, "unchanged"))
    agree = lambda c: (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
    return (history.withColumn("price_change", change)
            .groupBy("calendar_date", F.col("item").alias("item_id"), F.col("location").alias("store_id"))
            .agg(F.min("kvi_tier").alias("kvi_tier"), F.min("price_change").alias("price_change"),
                 (agree("kvi_tier") & agree("price_change")).alias("_clear"))
            .where("_clear").drop("_clear"))


def published_price_effect(history: DataFrame, txn: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Lines and spend in the ``days`` before and from each published run, by tier and direction of the price change.

    Periods of several runs may overlap. Instead of copying a line into each,
    daily sums per item and store are run up over time, and every period is the
    difference between the totals at its two ends. An item in a store has at
    most one row per day and run, so no task holds more than that of any.
    """
    key = ["item_id", "store_id"]
    moves = price_moves(history)
    day = F.datediff(F.col("calendar_date").try_cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    ends = moves.select(*moves.columns, F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), (day + shift).alias("day")) for i, shift in enumerate((-days, 0, days))])).alias("end"))
    ends = ends.select(*moves.columns, "end.at", "end.day")
    sold = (txn.where(F.col("txn_ts").isNotNull()).groupBy(*key, epoch_day("txn_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("_spend")))
    # On the same day an end comes before the sales, which so belong to the period it starts.
    so_far = Window.partitionBy(*key).orderBy("day", F.col("at").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    totals = ends.unionByName(sold, allowMissingColumns=True).select(
        *moves.columns, "at", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("_lines", "_spend")])
    total = lambda c, at: F.max(F.when(F.col("at") == at, F.col(c)))
    periods = totals.where(F.col("at").isNotNull()).groupBy(*key, "calendar_date", "kvi_tier", "price_change").agg(*[
        (total(c, at + 1) - total(c, at)).alias(f"{name}_{side}")
        for name, c in (("lines", "_lines"), ("spend", "_spend")) for at, side in enumerate(("before", "after"))])
    sums = ["lines_before", "lines_after", "spend_before", "spend_after"]
    return periods.groupBy("calendar_date", "kvi_tier", "price_change").agg(
        F.count(F.lit(1)).alias("pairs"), *[F.sum(c).alias(c) for c in sums])
