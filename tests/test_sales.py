"""Baskets, past sales and similar items: hand-worked cases and comparisons with plain searches."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter
from itertools import product

import pytest

import builders
from feed_tables import duck_views
from shelfwise.operators import baskets, learning
from shelfwise.operators.baskets.reference_sql import KVI_BASKET_PROFIT_SQL
from shelfwise.operators.pricing.similar import long_tail_reference_prices
from shelfwise.plans import jobs, sales_queries
from shelfwise.sources.feeds import table_path
from shelfwise.sources.ingest import load_elasticity


def line(item, store=1, basket="b", spend=1.0, discount=0.0, day=None):
    ts = datetime.datetime(2026, 1, 5, 12, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=day or 0)
    return {"tpnd": item, "store_id": store, "transaction_uid": basket, "total_net_spend_amt": spend,
            "discount_amt": discount, "txn_ts": ts}


@pytest.mark.parametrize("part_items", [3, 1000])
def test_companions_equal_a_plain_count(spark, part_items):
    rng = random.Random(part_items)
    held = {f"b{i}": {f"i{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.choice([2, 4, 50]))} for i in range(200)}
    marked = {f"i{i}" for i in range(0, 60, 3)}
    txn = builders.txn(spark, [line(i, basket=b) for b, items in held.items() for i in items] * 2
                       + [line("i1", store=None), line("i1", basket=None)])
    items = spark.createDataFrame([(i,) for i in marked], "item_id string")
    got = baskets.markdown_companions(txn, items, part_items=part_items).collect()
    pairs = Counter(p for b in held.values() for p in product(b & marked, b - marked))
    count = Counter(i for b in held.values() for i in b)
    assert {(r.item_id, r.companion_id): r.baskets for r in got} == {p: n for p, n in pairs.items() if n >= 5}
    for r in got:
        assert math.isclose(r.lift, r.baskets * 200 / (count[r.item_id] * count[r.companion_id]))


def plain_core_list(baskets_held, k):
    """Each pick by a full count over the baskets that hold no earlier one."""
    picks, still_open = [], [b for b in baskets_held if b]
    while still_open and len(picks) < k:
        count = Counter(i for b in still_open for i in b)
        best = min(count, key=lambda i: (-count[i], i))
        picks.append((best, len(picks) + 1, sum(best in b for b in baskets_held), count[best]))
        still_open = [b for b in still_open if best not in b]
    return picks


@pytest.mark.parametrize("k,candidates", [(200, 1), (200, 3), (7, 16)])
def test_core_list_equals_a_plain_search(spark, k, candidates):
    rng = random.Random(k)
    held = {f"b{i}": {f"i{int(rng.paretovariate(0.5)) % 40}é" for _ in range(rng.choice([1, 2, 3, 30]))} for i in range(150)}
    txn = builders.txn(spark, [line(i, basket=b) for b, items in held.items() for i in items] * 2
                       + [line("i1", store=None), line("i1", basket=None)])
    got = baskets.core_kvi_list(txn, k, candidates).orderBy("pick").collect()
    assert [tuple(r)[:4] for r in got] == plain_core_list(list(held.values()), k)
    assert math.isclose(got[-1].reach, sum(r.new_baskets for r in got) / 150)


def test_core_list_of_the_tables(spark, tables_medium):
    """Also: without baskets there is no list."""
    held = duck_views(tables_medium).execute(
        "SELECT list(DISTINCT tpnd) FROM txn_lines WHERE store_id IS NOT NULL AND transaction_uid IS NOT NULL "
        "GROUP BY store_id, transaction_uid").fetchall()
    got = sales_queries.core_kvi_list(spark, tables_medium).orderBy("pick").collect()
    assert [tuple(r)[:4] for r in got] == plain_core_list([set(items) for items, in held], 101)
    assert baskets.core_kvi_list(builders.txn(spark, [line("tea", basket=None)])).count() == 0


HISTORY = ("calendar_date string, item string, location long, kvi_score double, kvi_tier string, "
           "current_price double, recommended_price double")


def test_basket_profit_is_shared_by_the_kvis(spark):
    # Cost is half the price for every item.
    stock = builders.stock(spark, [{"ITEM": i, "lasted_price": "4", "AVAIL_STOCK_Cost_Value": "2"} for i in ("k1", "k2", "tea")])
    history = spark.createDataFrame([("2026-03-16", "k1", 1, 90.0, "Super KVI", 1.0, 1.0), ("2026-03-16", "k2", 1, 60.0, "Traffic Driver", 1.0, 1.0),
                                     ("2026-03-02", "tea", 1, 90.0, "Super KVI", 1.0, 1.0)], HISTORY)
    txn = builders.txn(spark, [
        line("k1", basket="a", spend=4.0), line("k2", basket="a", spend=2.0, discount=2.0), line("tea", basket="a", spend=8.0),
        line("k1", basket="b", spend=4.0), line("tea", basket="b", spend=-4.0), line("new", basket="b", spend=9.0),
        line("tea", basket="c", spend=4.0), line("k1", basket=None, spend=4.0)])
    got = {r.item: (r.baskets, r.own_profit, r.credited_profit) for r in baskets.kvi_basket_profit(txn, stock, history).collect()}
    # Basket a earns 4 on tea, shared by two; b loses 2 on returned tea and earns nothing on an item without a cost.
    assert got == {"k1": (2, 4.0, 2.0 - 2.0), "k2": (1, 0.0, 2.0)}


def test_lines_meet_their_costs_without_sending_them_to_every_task(spark, tables_small, capsys):
    sales_queries.kvi_basket_profit(spark, tables_small).explain()
    assert "SortMergeJoin [item_id" in capsys.readouterr().out


def test_credited_profit_adds_up(spark, tables_medium):
    """What KVIs are credited with is the profit of all other lines in baskets that hold a KVI."""
    total = duck_views(tables_medium).execute(
        KVI_BASKET_PROFIT_SQL.split("own AS (")[0].rstrip().rstrip(",") + " SELECT sum(rest) FROM baskets WHERE n > 0").fetchone()[0]
    rows = sales_queries.kvi_basket_profit(spark, tables_medium).collect()
    assert math.isclose(sum(r.credited_profit for r in rows), total, rel_tol=1e-9)


def test_a_line_counts_for_every_period_it_is_in(spark):
    history = spark.createDataFrame([
        ("2026-01-19", "tea", 1, 1.0, "Background", 2.0, 3.0), ("2026-01-26", "tea", 1, 1.0, "Background", 3.0, 3.0),
        ("2026-01-26", "jam", 1, 1.0, "Background", 3.0, 2.0), ("2026-01-26", "jam", 1, 1.0, "Background", 3.0, 4.0)], HISTORY)
    # Days count from 2026-01-05: the first run is on day 14, the second on day 21.
    txn = builders.txn(spark, [line("tea", day=d, spend=float(2**i)) for i, d in enumerate([-1, 0, 13, 14, 27, 28, 35])]
                       + [line("tea", store=2, day=14)])
    got = {r.calendar_date: tuple(r)[1:] for r in learning.published_price_effect(history, txn).collect()}
    assert got == {"2026-01-19": ("Background", "raised", 1, 2, 2, 2.0 + 4.0, 8.0 + 16.0),
                   "2026-01-26": ("Background", "unchanged", 1, 2, 2, 4.0 + 8.0, 16.0 + 32.0)}


def test_fitted_slope_is_the_one_the_sales_follow(spark):
    # Demand at list price follows price ** -2 exactly; one item has too few weeks, one a constant price.
    cuts = [0.0, 0.1, 0.2, 0.3, 0.05, 0.15, 0.25, 0.4]
    def sales(item, cuts):
        for week, cut in enumerate(cuts):
            listed = 100 * (1 - cut) ** -2
            yield line(item, spend=listed * (1 - cut), discount=listed * cut, day=7 * week + 6)
    txn = builders.txn(spark, [*sales("tea", cuts), *sales("few", cuts[:7]), *sales("flat", [0.1] * 9), line("tea", spend=-5.0)])
    got = learning.elasticity_fit(txn, builders.cluster_map(spark, [(1, 3)])).collect()
    assert [tuple(r) for r in got] == [("tea", 3, -2.0, 8)]


@pytest.mark.parametrize("part_items", [1, 200])
def test_sibling_demand_follows_the_price(spark, part_items):
    # Demand for jam follows the price of tea squared; tea itself sells evenly, and milk stands on another shelf.
    cuts = [0.0, 0.1, 0.2, 0.3, 0.05, 0.15, 0.25, 0.4]
    rows = []
    for week, cut in enumerate(cuts):
        rows += [line("tea", spend=100 * (1 - cut), discount=100 * cut, day=7 * week), line("milk", spend=5.0 + week, day=7 * week),
                 line("jam", spend=50 * (1 - cut) ** 2, day=7 * week + 3)]
    rows += [line("jam", spend=9.0, day=70), line("tea", store=2, day=0)]
    # Tea and jam share two subclasses and are still one pair.
    shelves = spark.createDataFrame([("a", "tea"), ("b", "tea"), ("a", "jam"), ("b", "jam"), ("c", "milk"), (None, "milk"), (None, "tea")],
                                    "subclass string, item_id string")
    got = learning.cross_price_effects(builders.txn(spark, rows), shelves, builders.cluster_map(spark, [(1, 3)]), part_items=part_items)
    assert [tuple(r) for r in got.collect()] == [("tea", "jam", 3, 2.0, 8)]


def test_pricing_reads_the_fitted_elasticities(spark, tables_medium, tmp_path):
    out = str(tmp_path / "elasticity_coeffs.parquet")
    written = jobs.elasticity_fit_job(spark, table_path(tables_medium, "txn_lines"), table_path(tables_medium, "store_segments"), out)
    loaded = {(r.item_id, r.store_cluster_id): r.elasticity_coeff for r in load_elasticity(spark, out).collect()}
    assert loaded and loaded == {(r.tpnd, r.store_cluster_id): r.elasticity_coeff for r in written.collect()}


@pytest.mark.parametrize("few_offers", [0, 50, 1000])
def test_most_similar_priced_item(spark, few_offers):
    rng = random.Random(2)
    words = "Oat oat BISCUITS plain dark choc mini big red é".split()
    def name():
        return " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 4, 7, 30]))) + rng.choice(["", " " + " ".join(f"w{i}" for i in range(9))])
    rows = [(f"i{i}", name(), 1 + i % 2, rng.choice(["a", "a", None]), rng.choice([0.0, 1.0, 2.0, None]), float(rng.randrange(3)),
             rng.choice(["Long-tail", "Background", "Super KVI"])) for i in range(300)]
    df = spark.createDataFrame(rows, "item_id string, item_name string, store_id long, subclass string, price double, kvi_score double, kvi_tier string")
    sets = {r[0]: set(r[1].lower().split()) for r in rows}
    expected = {}
    for item, _, store, sub, price, _, tier in rows:
        if tier == "Long-tail":
            found = [(-len(sets[item] & sets[o]) / len(sets[item] | sets[o]), -score, o, p) for o, _, s, b, p, score, t in rows
                     if t != "Long-tail" and (p or 0) > 0 and s == store and b == sub and sub and sets[item] & sets[o]]
            likeness, _, match, match_price = min(found, default=(None, None, None, None))
            expected[item] = (price, match, likeness and -likeness, match_price)
    got = {r.item_id: (r.price, r.match_item_id, r.similarity, r.reference_price) for r in long_tail_reference_prices(df, few_offers).collect()}
    assert got == expected
