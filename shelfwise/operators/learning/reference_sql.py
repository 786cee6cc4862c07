"""Reference SQL (DuckDB) stating what the queries on past sales return."""

from __future__ import annotations

_DISCOUNT = "CASE WHEN discount_amt > 0 AND NOT isnan(discount_amt) THEN discount_amt ELSE 0 END"

_WEEKS_CTE = f"""lines AS (SELECT tpnd, coalesce(m.store_cluster_id, -1) AS store_cluster_id, total_net_spend_amt AS s,
    {_DISCOUNT} AS d, date_trunc('week', CAST(txn_ts AS TIMESTAMP)) AS week
    FROM txn_lines t LEFT JOIN store_segments m ON t.store_id = m.store_id
    WHERE total_net_spend_amt > 0 AND NOT isnan(total_net_spend_amt)),
weeks AS (SELECT tpnd, store_cluster_id, week, ln(sum(s + d)) AS y, ln(1 - sum(d) / sum(s + d)) AS x
    FROM lines GROUP BY ALL)"""

ELASTICITY_FIT_SQL = f"""
WITH {_WEEKS_CTE}
SELECT tpnd, store_cluster_id, round(regr_slope(y, x), 4) AS elasticity_coeff, count(*) AS weeks
FROM weeks GROUP BY ALL HAVING count(*) >= 8 AND max(x) - min(x) >= 0.01
"""

CROSS_PRICE_EFFECTS_SQL = f"""
WITH {_WEEKS_CTE},
siblings AS (SELECT DISTINCT a.ITEM AS item_id, b.ITEM AS sibling_id
    FROM (SELECT DISTINCT ITEM, SUBCLASS FROM stock_snapshot) a JOIN (SELECT DISTINCT ITEM, SUBCLASS FROM stock_snapshot) b
    ON a.SUBCLASS = b.SUBCLASS AND a.ITEM <> b.ITEM)
SELECT item_id, sibling_id, a.store_cluster_id, round(regr_slope(b.y, a.x), 4) AS cross_elasticity, count(*) AS weeks
FROM siblings JOIN weeks a ON a.tpnd = item_id
JOIN weeks b ON b.tpnd = sibling_id AND b.store_cluster_id = a.store_cluster_id AND b.week = a.week
GROUP BY ALL HAVING count(*) >= 8 AND max(a.x) - min(a.x) >= 0.01
"""

PUBLISHED_PRICE_EFFECT_SQL = """
WITH moves AS (SELECT *, CASE WHEN isnan(recommended_price) OR isnan(current_price) THEN NULL
    WHEN recommended_price > current_price THEN 'raised' WHEN recommended_price < current_price THEN 'lowered'
    WHEN recommended_price = current_price THEN 'unchanged' END AS change FROM recommendation_history),
clear AS (SELECT calendar_date, item, location, min(kvi_tier) AS kvi_tier, min(change) AS price_change
    FROM moves GROUP BY ALL HAVING count(kvi_tier) = count(*) AND count(change) = count(*)
    AND count(DISTINCT kvi_tier) = 1 AND count(DISTINCT change) = 1),
lines AS (SELECT tpnd, store_id, CAST(CAST(txn_ts AS TIMESTAMP) AS DATE) AS day,
    CASE WHEN isnan(total_net_spend_amt) THEN 0 ELSE coalesce(total_net_spend_amt, 0) END AS s FROM txn_lines),
sides AS (SELECT c.*, l.s, l.day < CAST(c.calendar_date AS DATE) AS earlier
    FROM clear c LEFT JOIN lines l ON c.item = l.tpnd AND c.location = l.store_id
    AND l.day >= CAST(c.calendar_date AS DATE) - 14 AND l.day < CAST(c.calendar_date AS DATE) + 14)
SELECT calendar_date, kvi_tier, price_change, count(DISTINCT (item, location)) AS pairs,
    count(*) FILTER (earlier) AS lines_before, count(*) FILTER (NOT earlier) AS lines_after,
    coalesce(sum(s) FILTER (earlier), 0e0) AS spend_before, coalesce(sum(s) FILTER (NOT earlier), 0e0) AS spend_after
FROM sides GROUP BY ALL
"""
