"""Price recommendation: a bounded, explained price per item and store.

Scores and inventory flags meet on (item, store). Each priced row gets three
candidate prices (demand, margin, category), blended with weights set by its
KVI tier, and the blend is clamped into a band that narrows as the KVI score
rises. Money is rounded to cents on the exact binary value of each double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import FALLBACK_TIER, Pricing
from shelfwise.functions.numbers import cents
from shelfwise.operators.inventory import HOLD, MARKDOWN, OK
from shelfwise.operators.inventory import STOCK_NEEDED as RULES_NEED
from shelfwise.sources.feeds import ROW_ORD

# Columns of the stock export without which prices cannot be recommended.
STOCK_NEEDED = RULES_NEED | {"Unique_Customer", "TOP300_KVI"}

SCORED_FLAG_COLUMNS = ["item_id", "item_name", "store_id", "store_cluster_id", "kvi_score",
                       "kvi_tier", "price", "inventory_flag", "markdown_pct", "trigger_reason",
                       "doh", "expected_doh", "cost"]
LOOKUP_COLUMNS = ["item_id", "store_id", "store_cluster_id", "elasticity_coeff", "listed"]
BAND_COLUMNS = ["item_id", "store_id", "kvi_score", "current_price", "price_lower_bound",
                "price_upper_bound"]
COMPONENT_COLUMNS = ["item_id", "store_id", "current_price", "elasticity_coeff", "p_demand",
                     "p_margin", "p_category"]
BLEND_COLUMNS = ["item_id", "store_id", "kvi_tier", "blended"]
RECOMMENDATION_COLUMNS = ["calendar_date", "item", "item_name", "location", "store_cluster_id",
                          "kvi_score", "kvi_tier", "current_price", "recommended_price",
                          "price_lower_bound", "price_upper_bound", "trigger_reason",
                          "elasticity_coeff", "inventory_flag"]
RECOMMENDATION_DDL = (
    "calendar_date string, item string, item_name string, location bigint, "
    "store_cluster_id bigint, kvi_score double, kvi_tier string, current_price double, "
    "recommended_price double, price_lower_bound double, price_upper_bound double, "
    "trigger_reason string, elasticity_coeff double, inventory_flag string")


def with_elasticity(scores: DataFrame, elasticity: DataFrame,
                    params: Pricing = Pricing()) -> DataFrame:
    """Attach the listed coefficient for (item, cluster), or the default.

    A listed key keeps its value even when that value is null; ``listed``
    tells the two apart. Item ids match as exact text.
    """
    el = elasticity.select("item_id", "store_cluster_id", "elasticity_coeff",
                           F.lit(True).alias("elasticity_listed"))
    return normalise_elasticity(scores.join(el, ["item_id", "store_cluster_id"], "left"), params)


def normalise_elasticity(df: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Turn the joined ``elasticity_listed`` marker into the lookup result."""
    listed = F.coalesce(F.col("elasticity_listed"), F.lit(False))
    return (df.withColumns({
        "elasticity_coeff": F.when(listed, F.col("elasticity_coeff"))
        .otherwise(F.lit(params.default_elasticity)),
        "listed": listed,
    }).drop("elasticity_listed"))


def scored_flags(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Scores joined to inventory flags on (item, store), with defaults.

    A stock key sent twice has one score but two flag rows, so it yields two
    rows here (fan-out). A score without flags is ``ok`` with zeros.
    Extra columns of ``scores`` (elasticity, feed order) are carried along;
    the flags' feed order is kept as ``flag_ord``.

    Written as an inner join plus the scores whose key has no flags (an
    anti-join against the distinct flag keys), rather than one left join:
    AQE can split a key that has very many flag rows across tasks in an inner
    join, and the distinct keys fold repeated copies map-side.
    """
    f = flags.select("item_id", "store_id", "inventory_flag", "markdown_pct", "trigger_reason",
                     F.col("doh").alias("_flag_doh"), "expected_doh", "cost",
                     *([F.col(ROW_ORD).alias("flag_ord")] if ROW_ORD in flags.columns else []))
    s = scores.drop("doh")
    matched = s.join(f, ["item_id", "store_id"], "inner")
    flag_keys = flags.select("item_id", "store_id").distinct()
    unmatched = s.join(flag_keys, ["item_id", "store_id"], "left_anti")
    for name, dtype in f.dtypes:
        if name not in ("item_id", "store_id"):
            unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    j = matched.unionByName(unmatched)
    return j.withColumns({
        "price": F.coalesce(F.col("price"), F.lit(0.0)),
        "kvi_score": F.coalesce(F.col("kvi_score"), F.lit(0.0)),
        "kvi_tier": F.coalesce(F.col("kvi_tier"), F.lit(FALLBACK_TIER)),
        "store_cluster_id": F.coalesce(F.col("store_cluster_id"), F.lit(-1).cast("long")),
        "inventory_flag": F.coalesce(F.col("inventory_flag"), F.lit(OK)),
        "markdown_pct": F.coalesce(F.col("markdown_pct"), F.lit(0.0)),
        "trigger_reason": F.coalesce(F.col("trigger_reason"), F.lit("")),
        "doh": F.coalesce(F.col("_flag_doh"), F.lit(0.0)),
        "expected_doh": F.coalesce(F.col("expected_doh"), F.lit(0.0)),
        "cost": F.coalesce(F.col("cost"), F.lit(0.0)),
    }).drop("_flag_doh")


def priced(df: DataFrame) -> DataFrame:
    """Rows with a positive current price; the only rows that get a recommendation."""
    return df.where(F.col("price") > 0.0).withColumn("current_price", F.col("price"))


def with_bands(df: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Band ``[p(1 - flex*down), p(1 + flex*up)]`` in cents, ``flex = 1 - score/100``."""
    flex = 1.0 - F.col("kvi_score") / 100.0
    p = F.col("current_price")
    return (df.withColumns({"_lo_raw": p * (1.0 - flex * params.band_down),
                            "_hi_raw": p * (1.0 + flex * params.band_up)})
              .withColumns({"price_lower_bound": cents("_lo_raw"),
                            "price_upper_bound": cents("_hi_raw")})
              .drop("_lo_raw", "_hi_raw"))


def with_components(df: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Demand, margin and category prices.

    Demand: a markdown cuts by its depth, capped at ``abs(e) * 0.15`` (a null
    ``e`` leaves it uncapped); a hold lifts by 2%. Margin: at least 20% over a
    positive unit cost; only one input of the blend. Category: 2% off when
    days on hand exceed 1.2 times the target.
    """
    p, m, e = F.col("current_price"), F.col("markdown_pct"), F.col("elasticity_coeff")
    cut = F.least(m, F.abs(e) * params.elasticity_cap_factor)
    demand = (F.when((F.col("inventory_flag") == MARKDOWN) & (m > 0.0), p * (1.0 - cut))
              .when(F.col("inventory_flag") == HOLD, p * params.hold_lift)
              .otherwise(p))
    margin = (F.when(F.col("cost") > 0.0, F.greatest(p, F.col("cost") * params.margin_over_cost))
              .otherwise(p))
    category = (F.when((F.col("expected_doh") > 0.0)
                       & (F.col("doh") > F.col("expected_doh") * params.category_doh_ratio),
                       p * params.category_factor)
                .otherwise(p))
    return df.withColumns({"p_demand": demand, "p_margin": margin, "p_category": category})


def tier_weight(tier: Column, idx: int, params: Pricing = Pricing()) -> Column:
    """Blend weight ``idx`` (0 demand, 1 margin, 2 category) of a tier; unknown tiers fall back."""
    fallback = params.tier_weights[FALLBACK_TIER][idx]
    expr = None
    for name, weights in params.tier_weights.items():
        if name == FALLBACK_TIER:
            continue
        expr = (F.when(tier == name, F.lit(weights[idx])) if expr is None
                else expr.when(tier == name, F.lit(weights[idx])))
    return expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)


def with_blend(df: DataFrame, params: Pricing = Pricing()) -> DataFrame:
    """Tier-weighted sum of demand, margin and category prices, in that order."""
    tier = F.col("kvi_tier")
    blended = (tier_weight(tier, 0, params) * F.col("p_demand")
               + tier_weight(tier, 1, params) * F.col("p_margin")
               + tier_weight(tier, 2, params) * F.col("p_category"))
    return df.withColumn("blended", blended)


def with_recommendation(df: DataFrame, calendar_date: str) -> DataFrame:
    """Clamp the blend into the band and round to cents."""
    clamped = F.least(F.greatest(F.col("blended"), F.col("price_lower_bound")),
                      F.col("price_upper_bound"))
    return (df.withColumn("_clamped", clamped)
              .withColumns({"recommended_price": cents("_clamped"),
                            "calendar_date": F.lit(calendar_date)})
              .drop("_clamped"))


def pricing_rows(scored: DataFrame, calendar_date: str, params: Pricing = Pricing()) -> DataFrame:
    """All pricing columns for every priced scored-flag row."""
    rows = priced(scored)
    rows = with_bands(rows, params)
    rows = with_components(rows, params)
    rows = with_blend(rows, params)
    return with_recommendation(rows, calendar_date)


def recommendation_columns(rows: DataFrame) -> DataFrame:
    """Project pricing rows onto the published recommendation columns."""
    return rows.select(
        "calendar_date",
        F.col("item_id").alias("item"),
        F.coalesce(F.col("item_name"), F.lit("")).alias("item_name"),
        F.col("store_id").alias("location"),
        "store_cluster_id", "kvi_score", "kvi_tier", "current_price", "recommended_price",
        "price_lower_bound", "price_upper_bound", "trigger_reason", "elasticity_coeff",
        "inventory_flag",
    )
