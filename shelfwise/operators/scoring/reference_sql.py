"""Reference SQL (DuckDB) stating what the KVI scoring queries return."""

from __future__ import annotations

from shelfwise.sources.reference_sql import CLUSTER_MAP_CTE, ELASTICITY_CTE, STOCK_TYPED_CTE

_SIGNALS = (
    "sig AS MATERIALIZED (SELECT s.*, coalesce(m.store_cluster_id, -1) AS store_cluster_id, "
    "coalesce(s.sales_13wk, 0e0) * 0.6e0 + coalesce(s.sales_365, 0e0) * 0.4e0 "
    "AS velocity_combined, coalesce(s.unique_customers, 0e0) AS uc, "
    "coalesce(s.doh, 999e0) AS doh_s, coalesce(s.avail_stock, 0e0) AS stock_s, "
    "CASE WHEN upper(s.legacy_kvi) = 'Y' THEN 10e0 ELSE 0e0 END AS kvi_bonus "
    "FROM stock_t s LEFT JOIN cmap m ON s.store_id = m.store_id)"
)

_ITEM_CLUSTER = (
    "ics AS MATERIALIZED (SELECT t.tpnd AS item_id, "
    "coalesce(m.store_cluster_id, -1) AS store_cluster_id, "
    "count(t.transaction_uid) AS purchase_freq, "
    "avg(CASE WHEN t.discount_amt > 0 AND NOT isnan(t.discount_amt) THEN 1 ELSE 0 END) "
    "AS discount_rate, "
    "avg(CASE WHEN t.cc_flag = 'cc' THEN 1 ELSE 0 END) AS loyalty_share "
    "FROM txn_lines t LEFT JOIN cmap m ON t.store_id = m.store_id GROUP BY ALL)"
)


def _mm(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 0e0 ELSE ({x} - {lo}) / ({hi} - {lo}) END"


_COMPONENTS = (
    "comp AS MATERIALIZED (SELECT g.*, coalesce(CAST(i.purchase_freq AS DOUBLE), 0e0) AS pf, "
    "coalesce(i.discount_rate, 0.5e0) AS dr FROM sig g LEFT JOIN ics i "
    "ON g.item_id = i.item_id AND g.store_cluster_id = i.store_cluster_id), "
    "ext AS (SELECT store_cluster_id, min(velocity_combined) AS lo_v, max(velocity_combined) AS hi_v, "
    "min(uc) AS lo_u, max(uc) AS hi_u, min(pf) AS lo_f, max(pf) AS hi_f, "
    "min(dr) AS lo_d, max(dr) AS hi_d FROM comp GROUP BY store_cluster_id), "
    "scaled AS MATERIALIZED (SELECT c.*, "
    + _mm("c.velocity_combined", "e.lo_v", "e.hi_v") + " AS velocity_score, "
    + _mm("c.uc", "e.lo_u", "e.hi_u") + " AS breadth_score, "
    + _mm("c.pf", "e.lo_f", "e.hi_f") + " AS frequency_score, "
    "1e0 - (" + _mm("c.dr", "e.lo_d", "e.hi_d") + ") AS discount_inv_score "
    "FROM comp c JOIN ext e ON c.store_cluster_id = e.store_cluster_id), "
    "scored AS MATERIALIZED (SELECT *, round_even(least(greatest((velocity_score * 0.35e0 "
    "+ breadth_score * 0.25e0 + frequency_score * 0.20e0 + discount_inv_score * 0.20e0) "
    "* 100e0 + kvi_bonus, 0e0), 100e0) * 100e0, 0) / 100e0 AS kvi_score FROM scaled), "
    "tiered AS MATERIALIZED (SELECT *, CASE WHEN kvi_score <= 20e0 THEN 'Long-tail' "
    "WHEN kvi_score <= 50e0 THEN 'Background' WHEN kvi_score <= 80e0 THEN 'Traffic Driver' "
    "ELSE 'Super KVI' END AS kvi_tier FROM scored), "
    "kvi AS MATERIALIZED (SELECT * FROM tiered QUALIFY row_number() OVER "
    "(PARTITION BY item_id, store_id ORDER BY row_ord) = 1)"
)

# CTE chain: sig (stock signals), ics (item x cluster), scaled, kvi (one row per key).
SCORING_CTES = f"{STOCK_TYPED_CTE}, {CLUSTER_MAP_CTE}, {_SIGNALS}, {_ITEM_CLUSTER}, {_COMPONENTS}"

# kvi rows with the elasticity lookup, as a CTE named lk.
LOOKUP_CTES = (
    f"{SCORING_CTES}, {ELASTICITY_CTE}, "
    "lk AS MATERIALIZED (SELECT k.*, CASE WHEN e.item_id IS NULL THEN -1.2e0 "
    "ELSE e.elasticity_coeff END AS elasticity, e.item_id IS NOT NULL AS listed "
    "FROM kvi k LEFT JOIN el e ON k.item_id = e.item_id "
    "AND k.store_cluster_id = e.store_cluster_id)"
)

_SCORE_SELECT = (
    "SELECT item_id, item_name, store_id, store_cluster_id, kvi_score, kvi_tier, "
    "velocity_combined, uc AS unique_customers, doh_s AS doh, stock_s AS avail_stock, price, "
    "division, department, section FROM kvi"
)

STOCK_SIGNALS_SQL = (
    f"WITH {SCORING_CTES} SELECT item_id, store_id, velocity_combined, uc AS unique_customers, "
    "doh_s AS doh, stock_s AS avail_stock, kvi_bonus FROM sig"
)

ITEM_CLUSTER_SIGNALS_SQL = (
    f"WITH {SCORING_CTES} SELECT item_id, store_cluster_id, purchase_freq, discount_rate, "
    "loyalty_share FROM ics"
)

KVI_COMPONENTS_SQL = (
    f"WITH {SCORING_CTES} SELECT item_id, store_id, store_cluster_id, pf AS purchase_freq, "
    "dr AS discount_rate, velocity_score, breadth_score, frequency_score, discount_inv_score "
    "FROM scaled"
)

KVI_SCORES_SQL = f"WITH {SCORING_CTES} {_SCORE_SELECT}"

KVI_TIER_MIX_SQL = (
    f"WITH {SCORING_CTES} SELECT store_cluster_id, kvi_tier, count(*) AS rows, "
    "count(DISTINCT item_id) AS items, avg(kvi_score) AS mean_score FROM kvi "
    "GROUP BY store_cluster_id, kvi_tier"
)

SUPER_KVI_LIST_SQL = (
    f"WITH {SCORING_CTES} SELECT store_cluster_id, item_id, count(DISTINCT store_id) AS stores, "
    "max(kvi_score) AS max_score FROM kvi WHERE kvi_tier = 'Super KVI' "
    "GROUP BY store_cluster_id, item_id"
)

LEGACY_KVI_COMPARISON_SQL = (
    f"WITH {SCORING_CTES} SELECT coalesce(upper(legacy_kvi) = 'Y', false) AS legacy_kvi, "
    "kvi_tier, count(*) AS rows FROM kvi GROUP BY ALL"
)

ITEMS_WITHOUT_SALES_SQL = (
    f"WITH {SCORING_CTES} SELECT k.item_id, k.store_id, k.store_cluster_id FROM kvi k "
    "WHERE NOT EXISTS (SELECT 1 FROM ics i WHERE i.item_id = k.item_id "
    "AND i.store_cluster_id = k.store_cluster_id)"
)

ELASTICITY_LOOKUP_SQL = (
    f"WITH {LOOKUP_CTES} SELECT item_id, store_id, store_cluster_id, "
    "elasticity AS elasticity_coeff, listed FROM lk"
)

ELASTICITY_COVERAGE_SQL = (
    f"WITH {LOOKUP_CTES} SELECT store_cluster_id, count(*) AS rows, "
    "CAST(sum(CASE WHEN listed THEN 1 ELSE 0 END) AS BIGINT) AS listed_rows, "
    "CAST(sum(CASE WHEN listed AND elasticity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows "
    "FROM lk GROUP BY store_cluster_id"
)

KVI_TIER_MOVES_SQL = """
WITH dates AS (SELECT DISTINCT calendar_date AS d FROM recommendation_history ORDER BY d DESC LIMIT 2),
best AS (
    SELECT calendar_date AS d, item, location, kvi_tier AS tier,
           CASE WHEN isnan(kvi_score) THEN NULL ELSE kvi_score END AS score
    FROM recommendation_history WHERE kvi_tier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY calendar_date, item, location ORDER BY score DESC NULLS LAST, tier DESC) = 1)
SELECT t.item, t.location, f.tier AS from_tier, t.tier AS to_tier,
       f.score AS from_score, t.score AS to_score
FROM best f JOIN best t USING (item, location)
WHERE f.d = (SELECT min(d) FROM dates) AND t.d = (SELECT max(d) FROM dates) AND f.tier <> t.tier
"""
