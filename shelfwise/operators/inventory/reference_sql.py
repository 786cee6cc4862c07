"""Reference SQL (DuckDB) stating what the inventory queries return.

The sibling test is written as a plain correlated ``EXISTS`` over all
candidates, the direct statement of the rule, so it checks the sort-based
form the Spark operator uses.
"""

from __future__ import annotations

from shelfwise.sources.reference_sql import STOCK_TYPED_CTE

_RULE_INPUTS = (
    "rin AS (SELECT row_ord, item_id, item_name, store_id, subclass, region, "
    "coalesce(price, 0e0) AS price, coalesce(doh, 0e0) AS doh, "
    "coalesce(expected_doh, 0e0) AS expected_doh, coalesce(cost, 0e0) AS cost, "
    "coalesce(avail_stock, 0e0) AS avail_stock, coalesce(on_order_qty, 0e0) AS on_order, "
    "coalesce(shelf_life_days, 0e0) AS life, coalesce(zero_sales_incident, 0e0) AS incident, "
    "CASE WHEN coalesce(sales_365, 0e0) = 0e0 THEN 0e0 ELSE "
    "(coalesce(sales_13wk, 0e0) - coalesce(sales_365, 0e0)) / coalesce(sales_365, 0e0) END "
    "AS velocity_trend, "
    "coalesce(trim(perishable) IN ('1', 'Y', 'True', 'true', 'TRUE'), false) AS is_perishable, "
    "coalesce(lower(provision_status) IN ('discontinue', 'discontinued'), false) AS is_disc "
    "FROM stock_t)"
)


def _case(values: tuple[str, str, str, str, str, str]) -> str:
    clearance, zero, perish, seasonal, hold, ok = values
    return (
        "CASE WHEN doh > expected_doh * 1.5e0 AND is_disc THEN " + clearance
        + " WHEN incident = 1e0 AND avail_stock > 0e0 THEN " + zero
        + " WHEN is_perishable AND doh > life * 0.6e0 AND life * 0.6e0 > 0e0 THEN " + perish
        + " WHEN expected_doh > 45e0 AND velocity_trend < -0.15e0 THEN " + seasonal
        + " WHEN doh < 7e0 AND on_order = 0e0 AND avail_stock > 0e0 THEN " + hold
        + " ELSE " + ok + " END"
    )


_TRIGGERS = (
    "trig AS MATERIALIZED (SELECT *, "
    + _case(("'markdown'",) * 4 + ("'hold'", "'ok'")) + " AS inventory_flag, "
    + _case(("0.30e0", "0.20e0", "0.15e0", "0.10e0", "0e0", "0e0")) + " AS markdown_pct, "
    + _case(("'clearance'", "'zero_sales_risk'", "'perishable_overstock'",
             "'seasonal_ramp_down'", "'replenish_signal'", "''")) + " AS trigger_reason "
    "FROM rin)"
)

_SIBLINGS = (
    "mk AS MATERIALIZED (SELECT DISTINCT item_id FROM trig WHERE inventory_flag = 'markdown'), "
    "cand AS MATERIALIZED (SELECT subclass, store_id, item_id, price FROM trig "
    "WHERE subclass IS NOT NULL AND store_id IS NOT NULL), "
    "sib AS MATERIALIZED (SELECT t.*, (t.inventory_flag = 'markdown' AND t.subclass IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM cand c WHERE c.store_id = t.store_id "
    "AND c.subclass = t.subclass AND c.item_id <> t.item_id AND c.price <> 0e0 "
    "AND c.item_id NOT IN (SELECT item_id FROM mk) "
    "AND abs(c.price - t.price) / greatest(t.price, 1e0) <= 0.15e0)) AS has_sib FROM trig t), "
    "flags AS MATERIALIZED (SELECT * REPLACE ("
    "CASE WHEN has_sib AND markdown_pct > 0.10e0 THEN 0.10e0 ELSE markdown_pct END "
    "AS markdown_pct, "
    "CASE WHEN has_sib AND markdown_pct > 0.10e0 THEN trigger_reason || '|cannibal_capped' "
    "ELSE trigger_reason END AS trigger_reason) FROM sib)"
)

# CTEs over stock_t ending in trig (rule outcome per stock row) and flags (after the guard).
INVENTORY_TAIL_CTES = f"{_RULE_INPUTS}, {_TRIGGERS}, {_SIBLINGS}"
INVENTORY_CTES = f"{STOCK_TYPED_CTE}, {INVENTORY_TAIL_CTES}"

INVENTORY_TRIGGERS_SQL = (
    f"WITH {INVENTORY_CTES} SELECT item_id, store_id, subclass, price, velocity_trend, "
    "inventory_flag, markdown_pct, trigger_reason FROM trig"
)

MARKDOWN_ITEMS_SQL = f"WITH {INVENTORY_CTES} SELECT item_id FROM mk"

SIBLING_CANDIDATES_SQL = f"WITH {INVENTORY_CTES} SELECT subclass, store_id, item_id, price FROM cand"

FULL_PRICE_SIBLINGS_SQL = (
    f"WITH {INVENTORY_CTES} SELECT item_id, store_id, subclass, price, trigger_reason, "
    "has_sib AS has_full_price_sibling FROM sib WHERE inventory_flag = 'markdown'"
)

INVENTORY_FLAGS_SQL = (
    f"WITH {INVENTORY_CTES} SELECT item_id, store_id, inventory_flag, markdown_pct, "
    "trigger_reason, velocity_trend, doh, expected_doh, cost FROM flags"
)

MARKDOWN_CANDIDATES_SQL = (
    f"WITH {INVENTORY_CTES} SELECT DISTINCT item_id, store_id, markdown_pct, trigger_reason "
    "FROM flags WHERE inventory_flag = 'markdown'"
)

MARKDOWN_SUMMARY_BY_REASON_SQL = (
    f"WITH {INVENTORY_CTES} SELECT region, trigger_reason, count(*) AS rows, "
    "count(DISTINCT item_id) AS items, avg(markdown_pct) AS mean_markdown FROM flags "
    "WHERE inventory_flag = 'markdown' GROUP BY region, trigger_reason"
)

CANNIBAL_GUARD_SUMMARY_SQL = (
    f"WITH {INVENTORY_CTES} SELECT store_id, count(*) AS markdown_rows, "
    "CAST(sum(CASE WHEN ends_with(trigger_reason, '|cannibal_capped') THEN 1 ELSE 0 END) "
    "AS BIGINT) AS capped_rows FROM flags WHERE inventory_flag = 'markdown' GROUP BY store_id"
)

REPLENISH_HOLDS_SQL = (
    f"WITH {INVENTORY_CTES} SELECT item_id, store_id, doh, avail_stock FROM flags "
    "WHERE inventory_flag = 'hold'"
)

MARKDOWN_CAP_SOURCE_SQL = f"""
WITH {INVENTORY_CTES},
offers AS (SELECT * FROM cand WHERE price <> 0e0 AND item_id NOT IN (SELECT item_id FROM mk)),
capped AS (SELECT *, row_number() OVER () AS n FROM flags
           WHERE ends_with(trigger_reason, '|cannibal_capped'))
SELECT any_value(c.item_id) AS item_id, any_value(c.store_id) AS store_id,
       any_value(c.subclass) AS subclass, any_value(c.trigger_reason) AS trigger_reason,
       any_value(c.price) AS price, max(o.price) FILTER (o.price <= c.price) AS lower_sibling_price,
       min(o.price) FILTER (o.price >= c.price) AS upper_sibling_price
FROM capped c JOIN offers o ON o.store_id = c.store_id AND o.subclass = c.subclass
    AND o.item_id <> c.item_id AND abs(o.price - c.price) / greatest(c.price, 1e0) <= 0.15e0
GROUP BY c.n
"""
