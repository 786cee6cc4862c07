"""Batch queries over a tables folder: inventory, scoring and pricing.

Each function takes a Spark session and the folder holding the feeds and
returns a DataFrame. Building a pricing query already checks the store map and
the elasticity source, and writes the bounded tables its joins share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import inventory as inv
from shelfwise.operators import pricing as pr
from shelfwise.operators import scoring as sc
from shelfwise.operators.inventory import reports as inv_reports
from shelfwise.operators.pricing import reports as pr_reports
from shelfwise.operators.pricing import outlook, similar
from shelfwise.operators.scoring import reports as sc_reports
from shelfwise.operators.sizing import materialise
from shelfwise.plans.inputs import DEFAULT_CALENDAR_DATE, Inputs
from shelfwise.sources.feeds import ROW_ORD, table_path
from shelfwise.sources.ingest import ClusterMap


# ---------------------------------------------------------------- inventory


def inventory_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five inventory rules on every stock row, before the sibling guard."""
    stock = Inputs.in_folder(spark, tables_dir).stock()
    return inv.inventory_triggers(stock).select(*inv.TRIGGER_COLUMNS)


def markdown_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items any rule marks down in any store."""
    stock = Inputs.in_folder(spark, tables_dir).stock()
    return inv.markdown_items(inv.inventory_triggers(stock))


def sibling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock projected to (subclass, store, item, price) sibling candidates."""
    return inv.sibling_candidates(Inputs.in_folder(spark, tables_dir).stock())


def full_price_siblings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marked-down row: is a similar full-price item in the same subclass and store?"""
    stock = Inputs.in_folder(spark, tables_dir).stock()
    return inv.full_price_siblings(inv.inventory_triggers(stock))


def inventory_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final inventory flag per stock row, markdowns capped by the sibling guard."""
    return inv.inventory_flags(Inputs.in_folder(spark, tables_dir).stock())


def markdown_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items to mark down in which store, how deep and why."""
    return inv_reports.markdown_candidates(inventory_flags(spark, tables_dir))


def markdown_summary_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdowns per region and reason."""
    rows = inv.inventory_flag_rows(Inputs.in_folder(spark, tables_dir).stock())
    return inv_reports.markdown_summary_by_reason(rows)


def cannibal_guard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, markdown rows and those the sibling guard capped."""
    return inv_reports.cannibal_guard_summary(inventory_flags(spark, tables_dir))


def markdown_cap_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capped markdown, the nearest full-price sibling price on each side."""
    return inv.markdown_cap_source(Inputs.in_folder(spark, tables_dir).stock())


def replenish_holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held at price because stock is about to run out."""
    rows = inv.inventory_flag_rows(Inputs.in_folder(spark, tables_dir).stock())
    return inv_reports.replenish_holds(rows)


# ---------------------------------------------------------------- scoring


def stock_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring inputs per stock row."""
    return sc.stock_signals(Inputs.in_folder(spark, tables_dir).stock())


def item_cluster_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase signals per item and saved store cluster."""
    src = Inputs.in_folder(spark, tables_dir)
    return sc.item_cluster_signals(src.txn(), src.cluster_map())


def kvi_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KVI signals scaled within each saved cluster."""
    src = Inputs.in_folder(spark, tables_dir)
    return sc.kvi_components(src.stock(), src.txn(), src.cluster_map())


def kvi_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KVI score and tier per item and store, against the saved cluster map."""
    src = Inputs.in_folder(spark, tables_dir)
    return sc.kvi_scores(src.stock(), src.txn(), src.cluster_map())


def kvi_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean score per cluster and tier."""
    return sc_reports.kvi_tier_mix(kvi_scores(spark, tables_dir))


def super_kvi_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster, the items that are Super KVI somewhere in it."""
    return sc_reports.super_kvi_list(kvi_scores(spark, tables_dir))


def kvi_tier_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose KVI tier changed between the two latest published dates."""
    history = spark.read.parquet(table_path(tables_dir, "recommendation_history"))
    return sc_reports.kvi_tier_moves(history)


def legacy_kvi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy static KVI list against the dynamic tiers."""
    src = Inputs.in_folder(spark, tables_dir)
    rows = sc.score_rows(src.stock(), src.txn(), src.cluster_map())
    return sc_reports.legacy_kvi_comparison(rows)


def items_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows whose score rests on the no-sales defaults."""
    src = Inputs.in_folder(spark, tables_dir)
    cmap = src.cluster_map()
    txn = src.txn()
    scores = sc.kvi_scores(src.stock(), txn, cmap)
    return sc_reports.items_without_sales(scores, sc.item_cluster_signals(txn, cmap))


def long_tail_reference_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per long-tail item and store, the price of the most similar item that sells enough to price."""
    src = Inputs.in_folder(spark, tables_dir)
    rows = sc.score_rows(src.stock(), src.txn(), src.cluster_map(), extra=["subclass"])
    return similar.long_tail_reference_prices(rows)


def _scores_with_elasticity(src: Inputs, cmap: ClusterMap | None = None,
                            extra: Mapping[str, str] | None = None) -> DataFrame:
    """``extra`` names further columns and the stock columns they are taken from."""
    cmap = cmap or src.cluster_map()
    extra = extra or {}
    stock = src.stock().withColumns({name: F.col(source) for name, source in extra.items()})
    rows = sc.score_rows(stock, src.txn(), cmap, elasticity=src.elasticity(), extra=list(extra))
    return pr.normalise_elasticity(rows)


def elasticity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elasticity per scored row, or the default -1.2 when the key is not listed."""
    src = Inputs.in_folder(spark, tables_dir)
    return _scores_with_elasticity(src).select(*pr.LOOKUP_COLUMNS)


def elasticity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster, how many scored rows find a listed elasticity."""
    src = Inputs.in_folder(spark, tables_dir)
    return sc_reports.elasticity_coverage(_scores_with_elasticity(src))


# ---------------------------------------------------------------- pricing


def scored_flag_rows(src: Inputs, cmap: ClusterMap | None = None,
                     extra: Mapping[str, str] | None = None) -> DataFrame:
    """Scores (with elasticity) joined to inventory flags, defaults filled.

    Stock is read and typed once; scaling, scores and flags read the typed rows.
    """
    src.keep_stock()
    scores = _scores_with_elasticity(src, cmap, extra)
    flags = inv.inventory_flag_rows(src.stock())
    return pr.scored_flags(scores, flags)


def scored_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pricing input: scores and flags per item and store."""
    return scored_flag_rows(Inputs.in_folder(spark, tables_dir)).select(*pr.SCORED_FLAG_COLUMNS)


def pricing_rows(src: Inputs, calendar_date: str = DEFAULT_CALENDAR_DATE,
                 cmap: ClusterMap | None = None, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Every pricing column for each priced row."""
    return pr.pricing_rows(scored_flag_rows(src, cmap, extra), calendar_date)


def price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed price band per priced row."""
    return pricing_rows(Inputs.in_folder(spark, tables_dir)).select(*pr.BAND_COLUMNS)


def price_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand, margin and category prices per priced row."""
    return pricing_rows(Inputs.in_folder(spark, tables_dir)).select(*pr.COMPONENT_COLUMNS)


def blended_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier-weighted blend of the three prices."""
    return pricing_rows(Inputs.in_folder(spark, tables_dir)).select(*pr.BLEND_COLUMNS)


def recommendations(src: Inputs, calendar_date: str = DEFAULT_CALENDAR_DATE,
                    cmap: ClusterMap | None = None) -> DataFrame:
    """Published recommendation columns for a run."""
    return pr.recommendation_columns(pricing_rows(src, calendar_date, cmap))


def price_recommendations(spark: SparkSession, tables_dir: str,
                          calendar_date: str = DEFAULT_CALENDAR_DATE) -> DataFrame:
    """Bounded, explained recommended price per priced item and store."""
    return recommendations(Inputs.in_folder(spark, tables_dir), calendar_date)


def below_cost_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations that end below unit cost."""
    return pr_reports.below_cost(pricing_rows(Inputs.in_folder(spark, tables_dir)))


def price_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, rises, cuts and holds of the recommended prices."""
    return pr_reports.price_change_summary(price_recommendations(spark, tables_dir))


def markdown_dilution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested markdown depth against the recommended cut."""
    return pr_reports.markdown_dilution(pricing_rows(Inputs.in_folder(spark, tables_dir)))


def recommendation_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-store pairs with several recommendations."""
    return pr_reports.recommendation_fanout(price_recommendations(spark, tables_dir))


def recommendation_explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal prices, weights, blend and deciding band edge behind each recommendation."""
    return pr_reports.recommendation_explain(pricing_rows(Inputs.in_folder(spark, tables_dir)))


def price_run_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and profit per store and tier before and after the recommended prices."""
    rows = pricing_rows(Inputs.in_folder(spark, tables_dir), extra=outlook.FORECAST_NEEDS)
    return outlook.price_run_forecast(rows)


def online_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One web price per item that fits the price bands of the most stores."""
    return outlook.online_prices(materialise(price_recommendations(spark, tables_dir), "recommendations"))


def recommendation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of recommendations, fan-out included, as one row."""
    return price_recommendations(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("recommendations"))


def recommendation_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` recommendations in stock feed order."""
    rows = pricing_rows(Inputs.in_folder(spark, tables_dir))
    first = rows.orderBy(F.col(ROW_ORD), F.col("flag_ord")).limit(n)
    return pr.recommendation_columns(first)
