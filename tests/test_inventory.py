"""Inventory rules, the first-match order and the sibling guard."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from builders import one, stock
from shelfwise.config import InventoryRules
from shelfwise.operators import inventory as inv

RULE_CASES = [
    ({"DOH": "6.5", "SOH_On_Order_QTY": "0"}, "hold", 0.0, "replenish_signal"),
    ({"DOH": "36.5", "Provision_status": "Discontinue"}, "markdown", 0.30, "clearance"),
    ({"incident_zoh": "1"}, "markdown", 0.20, "zero_sales_risk"),
    # four days of stock with nothing on order also meet the hold rule; the markdown wins
    ({"PERISHABLE_FLAG": "1", "SHELFLIFEDUR": "5", "DOH": "4", "SOH_On_Order_QTY": "0"},
     "markdown", 0.15, "perishable_overstock"),
    ({"Expected_DOH": "46", "AVG_DAILY_SALES_13WK": "3"}, "markdown", 0.10, "seasonal_ramp_down"),
    ({"DOH": "3"}, "ok", 0.0, ""),
]


@pytest.mark.parametrize("change,flag,depth,reason", RULE_CASES)
def test_each_rule(spark, change, flag, depth, reason):
    got = one(inv.inventory_flags(stock(spark, [change])))
    assert (got["inventory_flag"], got["markdown_pct"], got["trigger_reason"]) == (flag, depth,
                                                                                   reason)


def test_missing_days_on_hand_count_as_zero_and_can_hold(spark):
    got = one(inv.inventory_flags(stock(spark, [{"DOH": "NA", "SOH_On_Order_QTY": "0"}])))
    assert got["inventory_flag"] == "hold" and got["doh"] == 0.0


def test_clearance_capped_by_full_price_sibling(spark):
    rows = [{"DOH": "50", "Provision_status": "Discontinue"},
            {"ITEM": "P-200", "lasted_price": "43"}]
    got = one(inv.inventory_flags(stock(spark, rows)), item_id="P-100")
    assert got["markdown_pct"] == 0.10
    assert got["trigger_reason"] == "clearance|cannibal_capped"


def _sibling(spark, marked_price, sibling_rows, subclass="Plain biscuits"):
    rows = [{"DOH": "60", "Provision_status": "Discontinue", "lasted_price": marked_price,
             "SUBCLASS": subclass}] + sibling_rows
    trig = inv.inventory_triggers(stock(spark, rows))
    return one(inv.full_price_siblings(trig), item_id="P-100")["has_full_price_sibling"]


def test_sibling_marked_down_in_another_store_disqualifies_it_everywhere(spark):
    rows = [{"ITEM": "P-200", "lasted_price": "100", "DOH": "10"},
            {"ITEM": "P-200", "LOCATION": 2, "incident_zoh": "1"}]
    assert _sibling(spark, "100", rows) is False


@pytest.mark.parametrize("price,expected", [("115", True), ("85", True), ("115.01", False),
                                            ("0", False)])
def test_sibling_band_edges(spark, price, expected):
    assert _sibling(spark, "100", [{"ITEM": "P-200", "lasted_price": price, "DOH": "10"}]) \
        is expected


def test_band_is_absolute_below_one(spark):
    assert _sibling(spark, "0.5", [{"ITEM": "P-200", "lasted_price": "0.6", "DOH": "10"}]) is True
    assert _sibling(spark, "0.5", [{"ITEM": "P-200", "lasted_price": "0.7", "DOH": "10"}]) is False


def test_null_subclass_has_no_siblings(spark):
    rows = [{"ITEM": "P-200", "lasted_price": "100", "DOH": "10", "SUBCLASS": None}]
    assert _sibling(spark, "100", rows, subclass=None) is False


def test_hold_items_count_as_full_price(spark):
    assert _sibling(spark, "100", [{"ITEM": "P-200", "lasted_price": "101", "DOH": "3",
                                    "SOH_On_Order_QTY": "0"}]) is True


@pytest.mark.parametrize("band", [0.05, 0.15, 0.30])
def test_agrees_with_pairwise_rule_on_random_groups(spark, band):
    rules = InventoryRules(sibling_band=band)
    rng = random.Random(11)
    rows = []
    for i in range(400):
        rows.append({
            "ITEM": rng.choice([None, *(f"I{i}" for i in range(60))]), "LOCATION": rng.randint(1, 3),
            "SUBCLASS": rng.choice(["A", "B", None]),
            "lasted_price": rng.choice(["0", "-1", "0.4", "1e999", str(rng.randint(1, 40) / 4),
                                        str(rng.randint(1, 200))]),
            "DOH": str(rng.randint(1, 80)), "Expected_DOH": str(rng.randint(10, 60)),
            "Provision_status": rng.choice(["Current", "Discontinue"]),
        })
    trig = inv.inventory_triggers(stock(spark, rows))
    got = inv.full_price_siblings(trig, rules).toPandas()
    t = trig.select("item_id", "store_id", "subclass", "price", "inventory_flag").toPandas()
    marked = set(t.loc[t.inventory_flag == "markdown", "item_id"])
    expected = []
    for _, r in t[t.inventory_flag == "markdown"].iterrows():
        if pd.isna(r.subclass) or pd.isna(r.item_id):
            expected.append(False)
            continue
        c = t[(t.store_id == r.store_id) & (t.subclass == r.subclass) & (t.item_id != r.item_id)
              & (t.price != 0) & ~t.item_id.isin(marked) & t.item_id.notna()]
        expected.append(bool(((c.price - r.price).abs() / max(r.price, 1.0) <= band).any()))
    assert sorted(got.has_full_price_sibling.tolist()) == sorted(expected)
    assert got.has_full_price_sibling.sum() == sum(expected)


def test_flags_keep_every_row_including_repeats(spark):
    rows = [{"ITEM": "P-100"}, {"ITEM": "P-100"}, {"ITEM": "P-200", "SUBCLASS": None}]
    assert inv.inventory_flags(stock(spark, rows)).count() == 3


def test_bucketed_test_agrees_with_pairwise_rule_at_band_edges(spark):
    rng = random.Random(5)
    rows = []
    for g in range(40):
        p = rng.choice([rng.uniform(-2, 1), rng.uniform(0.8, 1.3), rng.uniform(1, 500)])
        reach = 0.15 * max(p, 1.0)
        rows.append({"ITEM": f"M{g}", "LOCATION": 1, "SUBCLASS": f"G{g}", "lasted_price": repr(p),
                     "DOH": "60", "Expected_DOH": "30", "Provision_status": "Discontinue"})
        for j, q in enumerate([p + reach, p - reach, p + reach * 1.0000001,
                               p - reach * 0.9999999, p + rng.uniform(-2, 2) * reach]):
            rows.append({"ITEM": f"S{g}-{j}", "LOCATION": 1, "SUBCLASS": f"G{g}",
                         "lasted_price": repr(q), "DOH": "10"})
    trig = inv.inventory_triggers(stock(spark, rows))
    got = {r["item_id"]: r["has_full_price_sibling"]
           for r in inv.full_price_siblings(trig).collect()}
    t = trig.select("item_id", "subclass", "price", "inventory_flag").toPandas()
    for _, r in t[t.inventory_flag == "markdown"].iterrows():
        c = t[(t.subclass == r.subclass) & (t.inventory_flag != "markdown") & (t.price != 0)]
        want = bool(((c.price - r.price).abs() / max(r.price, 1.0) <= 0.15).any())
        assert got[r.item_id] == want, (r.item_id, r.price)


def test_cap_source_names_the_nearest_price_on_each_side(spark):
    clearance = {"DOH": "50", "Provision_status": "Discontinue"}
    rows = [clearance | {"ITEM": "both"}, clearance | {"ITEM": "both"},
            *({"ITEM": f"near {p}", "lasted_price": p} for p in ("35", "38", "41.5", "45", "60")),
            clearance | {"ITEM": "above", "SUBCLASS": "Tea"},
            {"ITEM": "same price", "SUBCLASS": "Tea"},
            {"ITEM": None, "SUBCLASS": "Tea", "lasted_price": "39"},
            clearance | {"ITEM": "alone", "SUBCLASS": "Salt"}]
    got = [(r["item_id"], r["price"], r["lower_sibling_price"], r["upper_sibling_price"])
           for r in inv.markdown_cap_source(stock(spark, rows)).collect()]
    assert sorted(got) == [("above", 40.0, 40.0, 40.0)] + [("both", 40.0, 38.0, 41.5)] * 2
