"""Clearance depths, the forecast of a price run and online prices, against plain searches and worked sums."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwise.operators.pricing.clearance import markdown_needed
from shelfwise.operators.pricing.outlook import online_prices, price_run_forecast


def test_markdown_is_the_smallest_that_reaches_the_target(spark):
    rows = [(doh, target, e) for doh in (-8.0, 0.0, 30.0, 33.0, 90.0) for target in (-9.0, -7.0, 0.0, 30.0)
            for e in (-3.0, -1.2, -0.01, 0.0, 0.5)]
    df = spark.createDataFrame(rows, "doh double, target double, e double")
    got = df.select("*", markdown_needed(F.col("doh"), F.col("target"), F.col("e"), F.lit(0.05), F.lit(0.4)).alias("m")).collect()
    steps = [0.05 + i * 1e-4 for i in range(3501)]
    for r in got:
        reached = [m for m in steps if r.doh * (1 - m) ** -r.e <= r.target]
        plain = 0.05 if r.e >= 0 else min(reached, default=0.4)
        assert math.isclose(r.m, plain, abs_tol=1.01e-4), r


def test_forecast_of_a_price_run(spark):
    rows = spark.createDataFrame([
        ("tea", 1, "Background", 2.0, -1.0, 10.0, 1.0, 4.0), ("tea", 1, "Background", 2.0, -1.0, 10.0, 1.0, 1.0),
        ("jam", 1, "Background", 3.0, None, 5.0, None, 3.0),  # same price, no cost
        ("nut", 1, "Background", 3.0, -2.0, -4.0, 2.0, 6.0),  # returns exceed sales
        ("oil", 1, "Background", 3.0, -2.0, 4.0, 2.0, 0.0)],  # no price left
        "item_id string, store_id long, kvi_tier string, current_price double, elasticity_coeff double, units_now double, "
        "unit_cost double, recommended_price double")
    # Tea: 10 a day at 2.00 become 20 a day at 1.00, its cost.
    assert [tuple(r) for r in price_run_forecast(rows).collect()] == [
        (1, "Background", 3, 20.0 + 15.0, 20.0 + 15.0, 10.0, 0.0)]


def test_online_price_fits_the_most_stores(spark):
    rng = random.Random(5)
    recs = []
    for item in range(40):
        for store in range(rng.choice([1, 2, 9])):
            low = rng.randrange(100, 140)
            high = low + rng.randrange(0, 25)
            recs += [(f"i{item}", store, low / 100, high / 100, rng.randint(low, high) / 100) for _ in range(rng.choice([1, 1, 3]))]
    df = spark.createDataFrame(recs, "item string, location long, price_lower_bound double, price_upper_bound double, recommended_price double")
    expected = {}
    for item in {r[0] for r in recs}:
        own = [r for r in recs if r[0] == item]
        bands = {r[1:4] for r in own}
        fits = lambda p: sum(low <= p <= high for _, low, high in bands)
        away = lambda p: sum(abs(round(p * 100) - round(r[4] * 100)) for r in own)
        best = min({r[4] for r in own}, key=lambda p: (-fits(p), away(p), p))
        expected[item] = (best, len(bands), fits(best))
    assert {r.item: tuple(r)[1:] for r in online_prices(df).collect()} == expected
