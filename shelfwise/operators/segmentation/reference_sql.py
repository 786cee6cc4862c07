"""Reference SQL (DuckDB) stating what the deterministic segmentation queries return."""

from __future__ import annotations

from shelfwise.sources.reference_sql import CLUSTER_MAP_CTE, STOCK_TYPED_CTE

_FEATURES = ["format_code", "median_daily_sales", "median_price", "unique_items", "avg_basket",
             "loyalty_rate"]

_PROFILES = (
    f"{STOCK_TYPED_CTE}, "
    "sp0 AS (SELECT store_id, "
    "arg_min(store_format, row_ord) FILTER (WHERE store_format IS NOT NULL) AS format_desc, "
    "arg_min(region, row_ord) FILTER (WHERE region IS NOT NULL) AS region, "
    "median(sales_365) AS median_daily_sales, median(price) AS median_price, "
    "count(DISTINCT item_id) AS unique_items FROM stock_t WHERE store_id IS NOT NULL "
    "GROUP BY store_id), "
    "sp AS MATERIALIZED (SELECT *, CAST(CASE format_desc WHEN 'HYPERMARKET' THEN 0 "
    "WHEN 'SUPERMARKET' THEN 1 WHEN 'MINI SUPERMARKET' THEN 2 ELSE 1 END AS INTEGER) "
    "AS format_code FROM sp0), "
    "tp AS MATERIALIZED (SELECT store_id, avg(CASE WHEN isnan(total_net_spend_amt) THEN NULL "
    "ELSE total_net_spend_amt END) AS avg_basket, "
    "avg(CASE WHEN cc_flag = 'cc' THEN 1 ELSE 0 END) AS loyalty_rate, "
    "count(transaction_uid) AS txn_count FROM txn_lines WHERE store_id IS NOT NULL "
    "GROUP BY store_id), "
    "feat AS MATERIALIZED (SELECT sp.store_id, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0e0) AS {c}" for c in _FEATURES)
    + " FROM sp LEFT JOIN tp ON sp.store_id = tp.store_id)"
)

STORE_STOCK_PROFILE_SQL = (
    f"WITH {_PROFILES} SELECT store_id, format_desc, region, median_daily_sales, median_price, "
    "unique_items, format_code FROM sp"
)

STORE_TXN_PROFILE_SQL = f"WITH {_PROFILES} SELECT store_id, avg_basket, loyalty_rate, txn_count FROM tp"

STORE_FEATURES_SQL = f"WITH {_PROFILES} SELECT store_id, {', '.join(_FEATURES)} FROM feat"

STORE_FEATURES_SCALED_SQL = (
    f"WITH {_PROFILES} SELECT store_id, "
    + ", ".join(f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0e0 ELSE ({c} - avg({c}) OVER ()) "
                f"/ stddev_pop({c}) OVER () END AS z_{c}" for c in _FEATURES)
    + " FROM feat"
)

SEGMENT_PROFILE_SQL = (
    f"WITH {CLUSTER_MAP_CTE}, "
    "ss AS (SELECT LOCATION AS store_id, count(*) AS n FROM stock_snapshot GROUP BY 1), "
    "ts AS (SELECT store_id, count(*) AS n FROM txn_lines GROUP BY 1), "
    "a AS (SELECT coalesce(m.store_cluster_id, -1) AS c, count(ss.store_id) AS trading_stores, "
    "sum(ss.n) AS stock_rows FROM ss LEFT JOIN cmap m ON ss.store_id = m.store_id GROUP BY 1), "
    "b AS (SELECT coalesce(m.store_cluster_id, -1) AS c, sum(ts.n) AS txn_lines FROM ts "
    "LEFT JOIN cmap m ON ts.store_id = m.store_id GROUP BY 1), "
    "mp AS (SELECT store_cluster_id AS c, count(*) AS mapped_stores FROM cmap GROUP BY 1), "
    "ids AS (SELECT c FROM mp UNION SELECT c FROM a UNION SELECT c FROM b) "
    "SELECT ids.c AS store_cluster_id, coalesce(mp.mapped_stores, 0) AS mapped_stores, "
    "coalesce(a.trading_stores, 0) AS trading_stores, CAST(coalesce(a.stock_rows, 0) AS BIGINT) "
    "AS stock_rows, CAST(coalesce(b.txn_lines, 0) AS BIGINT) AS txn_lines FROM ids "
    "LEFT JOIN mp ON ids.c = mp.c LEFT JOIN a ON ids.c = a.c LEFT JOIN b ON ids.c = b.c"
)
