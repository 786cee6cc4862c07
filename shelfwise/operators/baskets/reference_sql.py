"""Reference SQL (DuckDB) stating what the basket queries return."""

from __future__ import annotations

from shelfwise.operators.inventory.reference_sql import MARKDOWN_ITEMS_SQL
from shelfwise.sources.reference_sql import STOCK_TYPED_CTE

MARKDOWN_COMPANIONS_SQL = f"""
WITH marked AS MATERIALIZED ({MARKDOWN_ITEMS_SQL}),
held AS MATERIALIZED (SELECT DISTINCT store_id, transaction_uid, tpnd FROM txn_lines
    WHERE store_id IS NOT NULL AND transaction_uid IS NOT NULL),
counts AS (SELECT tpnd, count(*) AS b FROM held GROUP BY ALL),
pairs AS (SELECT m.tpnd AS item_id, c.tpnd AS companion_id, count(*) AS baskets
    FROM held m JOIN held c USING (store_id, transaction_uid)
    WHERE m.tpnd IN (SELECT item_id FROM marked) AND c.tpnd NOT IN (SELECT item_id FROM marked WHERE item_id IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 5)
SELECT p.item_id, p.companion_id, p.baskets,
    CAST(p.baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT store_id, transaction_uid FROM held))
    / (CAST(a.b AS DOUBLE) * c.b) AS lift
FROM pairs p JOIN counts a ON p.item_id = a.tpnd JOIN counts c ON p.companion_id = c.tpnd
"""

KVI_BASKET_PROFIT_SQL = f"""
WITH {STOCK_TYPED_CTE},
first_stock AS (SELECT item_id, store_id, cost, price FROM stock_t
    QUALIFY row_number() OVER (PARTITION BY item_id, store_id ORDER BY row_ord) = 1),
kvis AS (SELECT DISTINCT item, location FROM recommendation_history
    WHERE kvi_tier IN ('Super KVI', 'Traffic Driver')
    AND calendar_date = (SELECT max(calendar_date) FROM recommendation_history)),
lines AS (SELECT *, total_net_spend_amt AS s,
    CASE WHEN discount_amt > 0 AND NOT isnan(discount_amt) THEN discount_amt ELSE 0 END
    * CASE WHEN total_net_spend_amt < 0 THEN -1 ELSE 1 END AS d
    FROM txn_lines WHERE store_id IS NOT NULL AND transaction_uid IS NOT NULL),
earned AS MATERIALIZED (SELECT t.store_id, t.transaction_uid, t.tpnd, k.item IS NOT NULL AS kvi,
    CASE WHEN s IS NULL OR isnan(s) OR coalesce(f.cost, 0) <= 0 OR coalesce(f.price, 0) <= 0 THEN 0
    ELSE s - (s + d) * f.cost / f.price END AS profit
    FROM lines t LEFT JOIN first_stock f ON t.tpnd = f.item_id AND t.store_id = f.store_id
    LEFT JOIN kvis k ON t.tpnd = k.item AND t.store_id = k.location),
baskets AS (SELECT store_id, transaction_uid, sum(CASE WHEN kvi THEN 0 ELSE profit END) AS rest,
    count(DISTINCT CASE WHEN kvi THEN tpnd END) AS n FROM earned GROUP BY ALL),
own AS (SELECT store_id, transaction_uid, tpnd, sum(profit) AS profit FROM earned WHERE kvi GROUP BY ALL)
SELECT tpnd AS item, store_id AS location, count(*) AS baskets, sum(profit) AS own_profit,
    sum(rest / n) AS credited_profit
FROM own JOIN baskets USING (store_id, transaction_uid) GROUP BY ALL
"""
