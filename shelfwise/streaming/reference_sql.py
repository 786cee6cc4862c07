"""Reference SQL (DuckDB) for the streamed transaction summaries' final results."""

from __future__ import annotations

DISTINCT_LINES_SQL = (
    "SELECT DISTINCT tpnd, store_id, transaction_uid, discount_amt, cc_flag, "
    "total_net_spend_amt, txn_ts FROM txn_lines"
)

STORE_DAY_SPEND_SQL = (
    "SELECT store_id, CAST(timezone('UTC', txn_ts) AS DATE) AS day, count(*) AS lines, "
    "coalesce(sum(CASE WHEN isnan(total_net_spend_amt) THEN NULL ELSE total_net_spend_amt END), "
    "0e0) AS spend, CAST(sum(CASE WHEN cc_flag = 'cc' THEN 1 ELSE 0 END) AS BIGINT) "
    "AS loyalty_lines, count(DISTINCT transaction_uid) AS baskets FROM txn_lines "
    "WHERE store_id IS NOT NULL GROUP BY ALL"
)

VELOCITY_TRIGGERS_SQL = """
WITH daily AS (SELECT store_id, tpnd AS item_id, CAST(timezone('UTC', txn_ts) AS DATE) AS day, count(DISTINCT transaction_uid) AS n
    FROM txn_lines WHERE store_id IS NOT NULL AND transaction_uid IS NOT NULL GROUP BY ALL),
weeks AS (SELECT a.store_id, a.item_id, a.day, min(b.day) AS first_day,
    CAST(sum(b.n) FILTER (b.day > a.day - 7) AS BIGINT) AS week_baskets,
    CAST(coalesce(sum(b.n) FILTER (b.day <= a.day - 7 AND b.day > a.day - 14), 0) AS BIGINT) AS earlier_baskets
    FROM daily a JOIN daily b ON a.store_id = b.store_id AND a.item_id = b.item_id AND b.day <= a.day GROUP BY ALL)
SELECT store_id, item_id, day, week_baskets, earlier_baskets FROM weeks
WHERE week_baskets >= 10 AND week_baskets >= 2 * earlier_baskets AND first_day <= day - 13
"""
