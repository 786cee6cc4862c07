"""Reference SQL (DuckDB) stating what the ingestion queries return.

The feeds are expected as views named after their tables. Tests run these
statements next to the Spark queries and compare the results row for row.
Feed order is taken as ``row_number() OVER ()`` of a plain scan.
"""

from __future__ import annotations

from shelfwise.functions.numbers import sql_num

_NUMBERS = {
    "lasted_price": "price",
    "AVAIL_STOCK_Cost_Value": "cost",
    "AVG_DAILY_SALES_365": "sales_365",
    "AVG_DAILY_SALES_13WK": "sales_13wk",
    "Unique_Customer": "unique_customers",
    "DOH": "doh",
    "Expected_DOH": "expected_doh",
    "AVAIL_STOCK_VOLUME": "avail_stock",
    "SOH_On_Order_QTY": "on_order_qty",
    "SHELFLIFEDUR": "shelf_life_days",
    "incident_zoh": "zero_sales_incident",
}

# Typed stock with its feed position, as a CTE named stock_t.
STOCK_TYPED_CTE = (
    "stock_t AS MATERIALIZED (SELECT row_number() OVER () AS row_ord, "
    "ITEM AS item_id, ITEM_NAME AS item_name, LOCATION AS store_id, "
    "FORMAT_DESC AS store_format, region, DIVISION_NAME AS division, "
    "DEPARTMENT_NAME AS department, SECTION_NAME AS section, SUBCLASS AS subclass, "
    + ", ".join(f"{sql_num(src)} AS {dst}" for src, dst in _NUMBERS.items())
    + ", TOP300_KVI AS legacy_kvi, PERISHABLE_FLAG AS perishable, "
    "Provision_status AS provision_status FROM stock_snapshot)"
)

# The saved store map's keys, as a CTE named cmap.
CLUSTER_MAP_CTE = "cmap AS (SELECT store_id, store_cluster_id FROM store_segments)"

# Elasticity, last row per key winning, NaN read as null, as a CTE named el.
ELASTICITY_CTE = (
    "el_raw AS MATERIALIZED (SELECT row_number() OVER () AS rn, tpnd, store_cluster_id, "
    "elasticity_coeff FROM elasticity_coeffs), "
    "el AS (SELECT tpnd AS item_id, store_cluster_id, "
    "CASE WHEN isnan(elasticity_coeff) THEN NULL ELSE elasticity_coeff END AS elasticity_coeff "
    "FROM el_raw QUALIFY row_number() OVER "
    "(PARTITION BY tpnd, store_cluster_id ORDER BY rn DESC) = 1)"
)

STOCK_INGEST_SQL = (
    f"WITH {STOCK_TYPED_CTE} SELECT item_id, item_name, store_id, store_format, region, "
    "division, department, section, subclass, price, cost, sales_365, sales_13wk, "
    "unique_customers, doh, expected_doh, avail_stock, on_order_qty, shelf_life_days, "
    "zero_sales_incident, legacy_kvi, perishable, provision_status FROM stock_t"
)

TXN_INGEST_SQL = (
    "SELECT tpnd AS item_id, store_id, transaction_uid, "
    "CASE WHEN isnan(discount_amt) THEN NULL ELSE discount_amt END AS discount_amt, cc_flag, "
    "CASE WHEN isnan(total_net_spend_amt) THEN NULL ELSE total_net_spend_amt END AS spend, "
    "txn_ts FROM txn_lines"
)

SEGMENT_MAP_INGEST_SQL = "SELECT store_id, store_cluster_id FROM store_segments"

ELASTICITY_LOAD_SQL = f"WITH {ELASTICITY_CTE} SELECT item_id, store_cluster_id, elasticity_coeff FROM el"
