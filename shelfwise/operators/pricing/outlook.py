"""Before a price run is published: what it would do to sales, and which single price suits the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import Pricing

# Stock columns of a pair's first row that the forecast reads beside the pricing rows.
FORECAST_NEEDS = {"units_now": "sales_13wk", "unit_cost": "cost"}


def price_run_forecast(rows: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Daily revenue and profit per store and KVI tier, at today's and at the recommended prices.

    ``rows`` are pricing rows with ``units_now`` and ``unit_cost``. Where a
    stock key sent twice has several recommendations, the lowest counts.
    Demand answers to the relative price change by the item's elasticity.
    Goods without a known cost add to revenue only.
    """
    pair = ["item_id", "store_id", "kvi_tier", "current_price", "elasticity_coeff", *FORECAST_NEEDS]
    prices = (rows.groupBy(*pair).agg(F.min("recommended_price").alias("_new"))
              .where(F.col("_new") != 0.0))
    now, new = F.col("current_price"), F.col("_new")
    units = F.greatest(F.coalesce("units_now", F.lit(0.0)), F.lit(0.0))
    e = F.coalesce("elasticity_coeff", F.lit(params.default_elasticity))
    sold = prices.withColumns({"_units": units, "_units_new": units * F.pow(new / now, e)})
    cost = F.when(F.col("unit_cost") > 0.0, F.col("unit_cost"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    return (sold.groupBy(F.col("store_id").alias("location"), "kvi_tier")
            .agg(F.count(F.lit(1)).alias("items"),
                 total(F.col("_units") * now).alias("revenue_now"),
                 total(F.col("_units_new") * new).alias("revenue_after"),
                 total(F.col("_units") * (now - cost)).alias("profit_now"),
                 total(F.col("_units_new") * (new - cost)).alias("profit_after")))


def online_prices(recs: DataFrame) -> DataFrame:
    """One price per item: of those recommended in some store, the one that most stores' bands allow.

    On a tie, the price closest to all recommendations together wins, then the lower one.

    Stores and prices are never paired. Bands opening and closing and
    recommendations are counted per price in cents; running totals along the
    prices then give the open bands and the distance to all recommendations
    at each price. So a task holds the distinct prices of an item, not its stores.
    """
    in_cents = lambda c: F.round(F.col(c) * 100.0).cast("long")
    bands = recs.select("item", "location", in_cents("price_lower_bound").alias("lo"),
                        in_cents("price_upper_bound").alias("hi")).distinct()
    marks = bands.select("item", F.explode(F.array(
        F.struct(F.col("lo").alias("cents"), F.lit(1).alias("opens"), F.lit(0).alias("closes"), F.lit(0).alias("recs")),
        F.struct(F.col("hi").alias("cents"), F.lit(0).alias("opens"), F.lit(1).alias("closes"), F.lit(0).alias("recs")),
    )).alias("m")).select("item", "m.*")
    wanted = recs.select("item", in_cents("recommended_price").alias("cents"), F.lit(0).alias("opens"),
                         F.lit(0).alias("closes"), F.lit(1).alias("recs"))
    counted = marks.unionByName(wanted).groupBy("item", "cents").agg(
        *[F.sum(c).alias(c) for c in ("opens", "closes", "recs")])

    item = Window.partitionBy("item")
    up_to = item.orderBy("cents").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    price, recs_sum = F.col("cents"), F.col("cents") * F.col("recs")
    # A band still holds at the price it closes on.
    allowed = F.sum("opens").over(up_to) - F.sum("closes").over(up_to) + F.col("closes")
    below, below_sum = F.sum("recs").over(up_to), F.sum(recs_sum).over(up_to)
    distance = (price * below - below_sum) + (F.sum(recs_sum).over(item) - below_sum
                                              - price * (F.sum("recs").over(item) - below))
    best = (counted.select("item", "recs", F.sum("opens").over(item).alias("stores"),
                           F.struct((-allowed).alias("missed"), distance.alias("distance"), price.alias("cents")).alias("rank"))
            .where(F.col("recs") > 0)
            .groupBy("item").agg(F.min("rank").alias("rank"), F.first("stores").alias("stores")))
    return best.select("item", (F.col("rank.cents") / 100.0).alias("online_price"), "stores",
                       (-F.col("rank.missed")).alias("stores_in_band"))
