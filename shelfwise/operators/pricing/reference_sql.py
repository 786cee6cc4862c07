"""Reference SQL (DuckDB) stating what the pricing queries return."""

from __future__ import annotations

from shelfwise.functions.numbers import sql_cents
from shelfwise.operators.inventory.reference_sql import INVENTORY_CTES, INVENTORY_TAIL_CTES
from shelfwise.operators.scoring.reference_sql import LOOKUP_CTES, SCORING_CTES
from shelfwise.sources.reference_sql import CLUSTER_MAP_CTE, ELASTICITY_CTE

RUN_DATE = "2026-04-01"

_WEIGHTS = {  # tier: (demand, margin, category); other tiers take Background's
    "Super KVI": (0.50, 0.31, 0.19),
    "Traffic Driver": (0.45, 0.37, 0.18),
    "Long-tail": (0.20, 0.58, 0.22),
}
_FALLBACK = (0.24, 0.53, 0.23)


def _w(i: int) -> str:
    arms = " ".join(f"WHEN kvi_tier = '{t}' THEN {w[i]}e0" for t, w in _WEIGHTS.items())
    return f"CASE {arms} ELSE {_FALLBACK[i]}e0 END"


_PRICING = (
    "sf AS MATERIALIZED (SELECT k.item_id, k.item_name, k.store_id, "
    "coalesce(k.store_cluster_id, -1) AS store_cluster_id, "
    "coalesce(k.kvi_score, 0e0) AS kvi_score, coalesce(k.kvi_tier, 'Background') AS kvi_tier, "
    "coalesce(k.price, 0e0) AS price, coalesce(f.inventory_flag, 'ok') AS inventory_flag, "
    "coalesce(f.markdown_pct, 0e0) AS markdown_pct, coalesce(f.trigger_reason, '') "
    "AS trigger_reason, coalesce(f.doh, 0e0) AS doh, coalesce(f.expected_doh, 0e0) "
    "AS expected_doh, coalesce(f.cost, 0e0) AS cost, k.elasticity, k.row_ord AS kvi_ord, "
    "f.row_ord AS flag_ord FROM lk k LEFT JOIN flags f "
    "ON k.item_id = f.item_id AND k.store_id = f.store_id), "
    "pb AS MATERIALIZED (SELECT *, price AS p, "
    "price * (1e0 - (1e0 - kvi_score / 100e0) * 0.30e0) AS lo_raw, "
    "price * (1e0 + (1e0 - kvi_score / 100e0) * 0.15e0) AS hi_raw FROM sf WHERE price > 0e0), "
    "pc AS MATERIALIZED (SELECT *, " + sql_cents("lo_raw") + " AS price_lower_bound, "
    + sql_cents("hi_raw") + " AS price_upper_bound, "
    "CASE WHEN inventory_flag = 'markdown' AND markdown_pct > 0e0 THEN "
    "p * (1e0 - least(markdown_pct, abs(elasticity) * 0.15e0)) "
    "WHEN inventory_flag = 'hold' THEN p * 1.02e0 ELSE p END AS p_demand, "
    "CASE WHEN cost > 0e0 THEN greatest(p, cost * 1.20e0) ELSE p END AS p_margin, "
    "CASE WHEN expected_doh > 0e0 AND doh > expected_doh * 1.2e0 THEN p * 0.98e0 ELSE p END "
    "AS p_category FROM pb), "
    f"bl AS MATERIALIZED (SELECT *, {_w(0)} * p_demand + {_w(1)} * p_margin "
    f"+ {_w(2)} * p_category AS blended FROM pc), "
    "cl AS MATERIALIZED (SELECT *, least(greatest(blended, price_lower_bound), "
    "price_upper_bound) AS clamped FROM bl), "
    "rec AS MATERIALIZED (SELECT *, " + sql_cents("clamped") + " AS recommended_price FROM cl)"
)

PRICING_CTES = f"{LOOKUP_CTES}, {INVENTORY_TAIL_CTES}, {_PRICING}"

_REC_COLUMNS = (
    f"'{RUN_DATE}' AS calendar_date, item_id AS item, coalesce(item_name, '') AS item_name, "
    "store_id AS location, store_cluster_id, kvi_score, kvi_tier, p AS current_price, "
    "recommended_price, price_lower_bound, price_upper_bound, trigger_reason, "
    "elasticity AS elasticity_coeff, inventory_flag"
)

SCORED_FLAGS_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id, item_name, store_id, store_cluster_id, kvi_score, "
    "kvi_tier, price, inventory_flag, markdown_pct, trigger_reason, doh, expected_doh, cost "
    "FROM sf"
)

PRICE_BANDS_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id, store_id, kvi_score, p AS current_price, "
    "price_lower_bound, price_upper_bound FROM rec"
)

PRICE_COMPONENTS_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id, store_id, p AS current_price, "
    "elasticity AS elasticity_coeff, p_demand, p_margin, p_category FROM rec"
)

BLENDED_PRICES_SQL = f"WITH {PRICING_CTES} SELECT item_id, store_id, kvi_tier, blended FROM rec"

PRICE_RECOMMENDATIONS_SQL = f"WITH {PRICING_CTES} SELECT {_REC_COLUMNS} FROM rec"

BELOW_COST_RECOMMENDATIONS_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id AS item, store_id AS location, p AS current_price, "
    "recommended_price, cost FROM rec WHERE cost > 0e0 AND recommended_price < cost"
)

PRICE_CHANGE_SUMMARY_SQL = (
    f"WITH {PRICING_CTES} SELECT store_id AS location, count(*) AS rows, "
    "CAST(sum(CASE WHEN recommended_price > p THEN 1 ELSE 0 END) AS BIGINT) AS raised, "
    "CAST(sum(CASE WHEN recommended_price < p THEN 1 ELSE 0 END) AS BIGINT) AS lowered, "
    "CAST(sum(CASE WHEN recommended_price = p THEN 1 ELSE 0 END) AS BIGINT) AS unchanged, "
    "avg((recommended_price - p) / p) AS mean_change FROM rec GROUP BY store_id"
)

MARKDOWN_DILUTION_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id AS item, store_id AS location, trigger_reason, "
    "markdown_pct, 1e0 - recommended_price / p AS effective_cut FROM rec "
    "WHERE inventory_flag = 'markdown'"
)

RECOMMENDATION_FANOUT_SQL = (
    f"WITH {PRICING_CTES} SELECT item_id AS item, store_id AS location, "
    "count(*) AS recommendations, count(DISTINCT recommended_price) AS distinct_prices "
    "FROM rec GROUP BY item_id, store_id HAVING count(*) >= 2"
)

RECOMMENDATION_COUNT_SQL = f"WITH {PRICING_CTES} SELECT count(*) AS recommendations FROM rec"

RECOMMENDATION_PREVIEW_SQL = (
    f"WITH {PRICING_CTES} SELECT {_REC_COLUMNS} FROM rec ORDER BY kvi_ord, flag_ord LIMIT 10"
)

# Compares every long-tail item with every priced one of its subclass and store.
LONG_TAIL_REFERENCE_PRICES_SQL = f"""
WITH {SCORING_CTES},
named AS MATERIALIZED (SELECT *, list_distinct(list_filter(string_split(lower(item_name), ' '), lambda w: w <> '')) AS words FROM kvi),
pairs AS (SELECT a.item_id, a.store_id, b.item_id AS match_item_id, b.kvi_score, b.price AS reference_price,
    len(list_intersect(a.words, b.words)) AS n, len(a.words) + len(b.words) AS total
    FROM named a JOIN named b ON a.store_id = b.store_id AND a.subclass = b.subclass
    WHERE a.kvi_tier = 'Long-tail' AND b.kvi_tier <> 'Long-tail' AND b.price > 0),
best AS (SELECT *, n / (total - n) AS similarity FROM pairs WHERE n > 0 QUALIFY row_number() OVER
    (PARTITION BY item_id, store_id ORDER BY n / (total - n) DESC, kvi_score DESC, match_item_id) = 1)
SELECT k.item_id, k.store_id, k.price, b.match_item_id, b.similarity, b.reference_price
FROM kvi k LEFT JOIN best b ON k.item_id = b.item_id AND k.store_id = b.store_id WHERE k.kvi_tier = 'Long-tail'
"""

CLEARANCE_RUN_SQL = f"""
WITH {INVENTORY_CTES}, {CLUSTER_MAP_CTE}, {ELASTICITY_CTE},
marked AS (SELECT s.*, coalesce(e.elasticity_coeff, -1.2e0) AS e,
    CASE trigger_reason WHEN 'clearance' THEN 0.2e0 WHEN 'zero_sales_risk' THEN 0.15e0 WHEN 'perishable_overstock' THEN 0.1e0 ELSE 0.05e0 END AS lo,
    CASE trigger_reason WHEN 'clearance' THEN 0.4e0 WHEN 'zero_sales_risk' THEN 0.25e0 WHEN 'perishable_overstock' THEN 0.2e0 ELSE 0.15e0 END AS hi
    FROM sib s LEFT JOIN cmap m ON s.store_id = m.store_id
    LEFT JOIN el e ON e.item_id = s.item_id AND e.store_cluster_id = coalesce(m.store_cluster_id, -1)
    WHERE inventory_flag = 'markdown' AND price > 0e0),
needed AS (SELECT *, CASE WHEN e >= 0e0 OR doh * pow(1e0 - lo, -e) <= expected_doh THEN lo
    WHEN doh * pow(1e0 - hi, -e) > expected_doh THEN hi
    ELSE 1e0 - exp(ln(expected_doh / doh) / -e) END AS m FROM marked),
cut AS (SELECT *, CASE WHEN has_sib THEN least(m, 0.1e0) ELSE m END AS pct FROM needed),
reduced AS (SELECT *, price * (1e0 - pct) AS x FROM cut)
SELECT item_id, store_id, trigger_reason, price, pct AS markdown_pct, {sql_cents("x")} AS markdown_price,
    doh * pow(1e0 - pct, -e) AS doh_after FROM reduced
"""

PRICE_RUN_FORECAST_SQL = f"""
WITH {PRICING_CTES},
pairs AS (SELECT item_id, store_id, min(recommended_price) AS new FROM rec GROUP BY ALL HAVING min(recommended_price) <> 0),
sold AS (SELECT p.store_id, coalesce(k.kvi_tier, 'Background') AS kvi_tier, k.price AS old, p.new,
    greatest(coalesce(k.sales_13wk, 0e0), 0e0) AS u, CASE WHEN k.cost > 0 THEN k.cost END AS cost,
    greatest(coalesce(k.sales_13wk, 0e0), 0e0) * pow(p.new / k.price, coalesce(k.elasticity, -1.2e0)) AS v
    FROM pairs p JOIN lk k ON p.item_id = k.item_id AND p.store_id IS NOT DISTINCT FROM k.store_id)
SELECT store_id AS location, kvi_tier, count(*) AS items, sum(u * old) AS revenue_now, sum(v * new) AS revenue_after,
    coalesce(sum(u * (old - cost)), 0e0) AS profit_now, coalesce(sum(v * (new - cost)), 0e0) AS profit_after
FROM sold GROUP BY ALL
"""

# Compares every recommended price of an item with every store's band.
ONLINE_PRICES_SQL = f"""
WITH {PRICING_CTES},
bands AS (SELECT DISTINCT item_id, store_id, price_lower_bound AS lo, price_upper_bound AS hi FROM rec),
choices AS (SELECT DISTINCT item_id, recommended_price AS price FROM rec),
fit AS (SELECT c.item_id, c.price, count(*) AS stores, count(*) FILTER (c.price BETWEEN b.lo AND b.hi) AS stores_in_band
    FROM choices c JOIN bands b ON b.item_id = c.item_id GROUP BY ALL),
away AS (SELECT c.item_id, c.price, sum(CAST(round(abs(c.price - r.recommended_price) * 100) AS BIGINT)) AS distance
    FROM choices c JOIN rec r ON r.item_id = c.item_id GROUP BY ALL)
SELECT item_id AS item, price AS online_price, stores, stores_in_band FROM fit JOIN away USING (item_id, price)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY stores_in_band DESC, distance, price) = 1
"""
