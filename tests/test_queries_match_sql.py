"""Every fully determined query equals its reference SQL on the small and odd tables.

The odd tables carry nulls, repeated rows and repeated keys on purpose.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from feed_tables import data_root, duck_views
from shelfwise.operators.baskets import reference_sql as basket_sql
from shelfwise.operators.inventory import reference_sql as inventory_sql
from shelfwise.operators.learning import reference_sql as learning_sql
from shelfwise.operators.pricing import reference_sql as pricing_sql
from shelfwise.operators.quality import reference_sql as quality_sql
from shelfwise.operators.scoring import reference_sql as scoring_sql
from shelfwise.operators.segmentation import reference_sql as segmentation_sql
from shelfwise.plans import feed_queries, jobs, pricing_queries, sales_queries, segment_queries
from shelfwise.sources import reference_sql as feed_sql

CASES = [
    (feed_queries.stock_ingest, feed_sql.STOCK_INGEST_SQL),
    (feed_queries.txn_ingest, feed_sql.TXN_INGEST_SQL),
    (feed_queries.segment_map_ingest, feed_sql.SEGMENT_MAP_INGEST_SQL),
    (feed_queries.elasticity_load, feed_sql.ELASTICITY_LOAD_SQL),
    (feed_queries.stock_duplicate_keys, quality_sql.STOCK_DUPLICATE_KEYS_SQL),
    (feed_queries.stock_quarantine, quality_sql.STOCK_QUARANTINE_SQL),
    (feed_queries.txn_duplicate_lines, quality_sql.TXN_DUPLICATE_LINES_SQL),
    (feed_queries.txn_unstocked_items, quality_sql.TXN_UNSTOCKED_ITEMS_SQL),
    (feed_queries.stores_without_segment, quality_sql.STORES_WITHOUT_SEGMENT_SQL),
    (feed_queries.elasticity_conflicts, quality_sql.ELASTICITY_CONFLICTS_SQL),
    (feed_queries.elasticity_orphans, quality_sql.ELASTICITY_ORPHANS_SQL),
    (pricing_queries.inventory_triggers, inventory_sql.INVENTORY_TRIGGERS_SQL),
    (pricing_queries.markdown_items, inventory_sql.MARKDOWN_ITEMS_SQL),
    (pricing_queries.sibling_candidates, inventory_sql.SIBLING_CANDIDATES_SQL),
    (pricing_queries.full_price_siblings, inventory_sql.FULL_PRICE_SIBLINGS_SQL),
    (pricing_queries.inventory_flags, inventory_sql.INVENTORY_FLAGS_SQL),
    (pricing_queries.markdown_candidates, inventory_sql.MARKDOWN_CANDIDATES_SQL),
    (pricing_queries.markdown_summary_by_reason, inventory_sql.MARKDOWN_SUMMARY_BY_REASON_SQL),
    (pricing_queries.cannibal_guard_summary, inventory_sql.CANNIBAL_GUARD_SUMMARY_SQL),
    (pricing_queries.markdown_cap_source, inventory_sql.MARKDOWN_CAP_SOURCE_SQL),
    (pricing_queries.replenish_holds, inventory_sql.REPLENISH_HOLDS_SQL),
    (pricing_queries.stock_signals, scoring_sql.STOCK_SIGNALS_SQL),
    (pricing_queries.item_cluster_signals, scoring_sql.ITEM_CLUSTER_SIGNALS_SQL),
    (pricing_queries.kvi_components, scoring_sql.KVI_COMPONENTS_SQL),
    (pricing_queries.kvi_scores, scoring_sql.KVI_SCORES_SQL),
    (pricing_queries.kvi_tier_mix, scoring_sql.KVI_TIER_MIX_SQL),
    (pricing_queries.kvi_tier_moves, scoring_sql.KVI_TIER_MOVES_SQL),
    (pricing_queries.super_kvi_list, scoring_sql.SUPER_KVI_LIST_SQL),
    (pricing_queries.legacy_kvi_comparison, scoring_sql.LEGACY_KVI_COMPARISON_SQL),
    (pricing_queries.items_without_sales, scoring_sql.ITEMS_WITHOUT_SALES_SQL),
    (pricing_queries.elasticity_coverage, scoring_sql.ELASTICITY_COVERAGE_SQL),
    (pricing_queries.elasticity_lookup, scoring_sql.ELASTICITY_LOOKUP_SQL),
    (pricing_queries.scored_flags, pricing_sql.SCORED_FLAGS_SQL),
    (pricing_queries.price_bands, pricing_sql.PRICE_BANDS_SQL),
    (pricing_queries.price_components, pricing_sql.PRICE_COMPONENTS_SQL),
    (pricing_queries.blended_prices, pricing_sql.BLENDED_PRICES_SQL),
    (pricing_queries.price_recommendations, pricing_sql.PRICE_RECOMMENDATIONS_SQL),
    (pricing_queries.below_cost_recommendations, pricing_sql.BELOW_COST_RECOMMENDATIONS_SQL),
    (pricing_queries.price_change_summary, pricing_sql.PRICE_CHANGE_SUMMARY_SQL),
    (pricing_queries.markdown_dilution, pricing_sql.MARKDOWN_DILUTION_SQL),
    (pricing_queries.recommendation_fanout, pricing_sql.RECOMMENDATION_FANOUT_SQL),
    (pricing_queries.recommendation_count, pricing_sql.RECOMMENDATION_COUNT_SQL),
    (pricing_queries.long_tail_reference_prices, pricing_sql.LONG_TAIL_REFERENCE_PRICES_SQL),
    (pricing_queries.price_run_forecast, pricing_sql.PRICE_RUN_FORECAST_SQL),
    (pricing_queries.online_prices, pricing_sql.ONLINE_PRICES_SQL),
    (jobs.clearance_run, pricing_sql.CLEARANCE_RUN_SQL),
    (pricing_queries.recommendation_preview, pricing_sql.RECOMMENDATION_PREVIEW_SQL),
    (segment_queries.store_stock_profile, segmentation_sql.STORE_STOCK_PROFILE_SQL),
    (segment_queries.store_txn_profile, segmentation_sql.STORE_TXN_PROFILE_SQL),
    (segment_queries.store_features, segmentation_sql.STORE_FEATURES_SQL),
    (segment_queries.store_features_scaled, segmentation_sql.STORE_FEATURES_SCALED_SQL),
    (segment_queries.segment_profile, segmentation_sql.SEGMENT_PROFILE_SQL),
    (sales_queries.markdown_companions, basket_sql.MARKDOWN_COMPANIONS_SQL),
    (sales_queries.kvi_basket_profit, basket_sql.KVI_BASKET_PROFIT_SQL),
    (sales_queries.published_price_effect, learning_sql.PUBLISHED_PRICE_EFFECT_SQL),
    (sales_queries.cross_price_effects, learning_sql.CROSS_PRICE_EFFECTS_SQL),
    (jobs.elasticity_fit, learning_sql.ELASTICITY_FIT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    expected = duck_views(folder).execute(sql).df()
    assert_same_rows(query(spark, folder), expected,
                     ordered=query is pricing_queries.recommendation_preview)
