"""Reference SQL (DuckDB) stating what the data-quality queries return."""

from __future__ import annotations

from shelfwise.functions.numbers import sql_bad

_NUMBER_FIELDS = sorted([
    "lasted_price", "AVAIL_STOCK_Cost_Value", "AVG_DAILY_SALES_365", "AVG_DAILY_SALES_13WK",
    "Unique_Customer", "DOH", "Expected_DOH", "AVAIL_STOCK_VOLUME", "SOH_On_Order_QTY",
    "SHELFLIFEDUR", "incident_zoh",
])

STOCK_DUPLICATE_KEYS_SQL = (
    "WITH v AS (SELECT *, count(*) AS copies FROM stock_snapshot GROUP BY ALL) "
    "SELECT ITEM AS item_id, LOCATION AS store_id, CAST(sum(copies) AS BIGINT) AS row_count, "
    "count(*) AS version_count FROM v GROUP BY ITEM, LOCATION HAVING sum(copies) >= 2"
)

STOCK_QUARANTINE_SQL = (
    "SELECT item_id, store_id, bad_columns FROM (SELECT ITEM AS item_id, LOCATION AS store_id, "
    "list_filter([" + ", ".join(f"CASE WHEN {sql_bad(c)} THEN '{c}' END" for c in _NUMBER_FIELDS)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM stock_snapshot) WHERE len(bad_columns) > 0"
)

TXN_DUPLICATE_LINES_SQL = (
    "SELECT tpnd, store_id, transaction_uid, discount_amt, cc_flag, total_net_spend_amt, txn_ts, "
    "count(*) AS copies FROM txn_lines GROUP BY ALL HAVING count(*) >= 2"
)

TXN_UNSTOCKED_ITEMS_SQL = (
    "SELECT store_id, tpnd AS item_id, count(*) AS line_count, "
    "coalesce(sum(CASE WHEN isnan(total_net_spend_amt) THEN NULL ELSE total_net_spend_amt END), "
    "0e0) AS spend FROM txn_lines t WHERE store_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM stock_snapshot s WHERE s.LOCATION = t.store_id AND s.ITEM = t.tpnd) "
    "GROUP BY store_id, tpnd"
)

STORE_ACTIVITY_CTE = (
    "s AS (SELECT LOCATION AS store_id, count(*) AS n FROM stock_snapshot "
    "WHERE LOCATION IS NOT NULL GROUP BY 1), "
    "t AS (SELECT store_id, count(*) AS n FROM txn_lines WHERE store_id IS NOT NULL GROUP BY 1), "
    "act AS (SELECT coalesce(s.store_id, t.store_id) AS store_id, "
    "coalesce(s.n, 0) AS stock_rows, coalesce(t.n, 0) AS txn_lines "
    "FROM s FULL JOIN t ON s.store_id = t.store_id)"
)

STORES_WITHOUT_SEGMENT_SQL = (
    f"WITH {STORE_ACTIVITY_CTE} SELECT store_id, stock_rows, txn_lines FROM act a "
    "WHERE NOT EXISTS (SELECT 1 FROM store_segments g WHERE g.store_id = a.store_id)"
)

ELASTICITY_CONFLICTS_SQL = (
    "WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rn, tpnd, store_cluster_id, "
    "elasticity_coeff AS raw, CASE WHEN isnan(elasticity_coeff) THEN NULL "
    "ELSE elasticity_coeff END AS c FROM elasticity_coeffs) "
    "SELECT tpnd AS item_id, store_cluster_id, count(*) AS row_count, "
    "count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS distinct_values, "
    "(list(c ORDER BY rn DESC))[1] AS kept_coeff FROM r GROUP BY tpnd, store_cluster_id "
    "HAVING count(*) >= 2"
)

ELASTICITY_ORPHANS_SQL = (
    "WITH k AS (SELECT DISTINCT tpnd, store_cluster_id FROM elasticity_coeffs), "
    "f AS (SELECT tpnd, store_cluster_id, NOT EXISTS (SELECT 1 FROM store_segments g "
    "WHERE g.store_cluster_id = k.store_cluster_id) AS bc, NOT EXISTS (SELECT 1 FROM "
    "stock_snapshot s WHERE s.ITEM = k.tpnd) AS bi FROM k) "
    "SELECT tpnd AS item_id, store_cluster_id, CASE WHEN bc AND bi THEN 'cluster|item' "
    "WHEN bc THEN 'cluster' ELSE 'item' END AS reason FROM f WHERE bc OR bi"
)
