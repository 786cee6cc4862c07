"""KVI scoring: how strongly each item shapes shoppers' price perception per store.

Four signals per stock row (sales velocity, customer breadth, purchase
frequency and how rarely the item sells on discount) are min-max scaled
within the store's cluster, weighted into a 0-100 score and cut into tiers.

Plan shape: transaction lines are reduced to one row per (item, cluster)
with partial aggregation before any join, so a hot item is combined map-side.
The per-cluster extremes are a tiny aggregate joined back by broadcast; a
window partitioned by cluster would push all stock through a handful of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import KviScoring
from shelfwise.functions.flags import is_legacy_kvi, is_loyalty
from shelfwise.functions.numbers import clip, or_default, round_half_even_2
from shelfwise.operators.sizing import checked_broadcast, map_side
from shelfwise.sources.feeds import ROW_ORD
from shelfwise.sources.ingest import ClusterMap

UNASSIGNED_CLUSTER = -1
TIERS = ["Long-tail", "Background", "Traffic Driver", "Super KVI"]

SIGNAL_COLUMNS = ["item_id", "store_id", "velocity_combined", "unique_customers", "doh",
                  "avail_stock", "kvi_bonus"]
ITEM_CLUSTER_COLUMNS = ["item_id", "store_cluster_id", "purchase_freq", "discount_rate",
                        "loyalty_share"]
COMPONENT_COLUMNS = ["item_id", "store_id", "store_cluster_id", "purchase_freq",
                     "discount_rate", "velocity_score", "breadth_score", "frequency_score",
                     "discount_inv_score"]
SCORE_COLUMNS = ["item_id", "item_name", "store_id", "store_cluster_id", "kvi_score",
                 "kvi_tier", "velocity_combined", "unique_customers", "doh", "avail_stock",
                 "price", "division", "department", "section"]


def attach_cluster(df: DataFrame, cmap: ClusterMap, store_col: str = "store_id") -> DataFrame:
    """Add ``store_cluster_id``: the store's cluster, or -1 when unlisted or null.

    The map has one row per store, so its size is bounded by the store count;
    it is broadcast when its validated row count is small.
    """
    m = map_side(cmap, cmap.df.select(F.col("store_id").alias("_map_store"),
                                      F.col("store_cluster_id").alias("_map_cluster")))
    out = df.join(m, F.col(store_col) == F.col("_map_store"), "left")
    return (out.withColumn("store_cluster_id",
                           F.coalesce(F.col("_map_cluster"), F.lit(UNASSIGNED_CLUSTER).cast("long")))
            .drop("_map_store", "_map_cluster"))


def signal_columns(params: KviScoring = KviScoring()) -> list[Column]:
    """Scoring inputs of a typed stock row."""
    return [
        (or_default("sales_13wk", 0.0) * params.w_sales_13wk
         + or_default("sales_365", 0.0) * params.w_sales_365).alias("velocity_combined"),
        or_default("unique_customers", 0.0).alias("unique_customers"),
        or_default("doh", params.missing_doh).alias("doh"),
        or_default("avail_stock", 0.0).alias("avail_stock"),
        F.when(is_legacy_kvi("legacy_kvi"), F.lit(params.legacy_bonus))
        .otherwise(F.lit(0.0)).alias("kvi_bonus"),
    ]


def stock_signals(stock: DataFrame, params: KviScoring = KviScoring()) -> DataFrame:
    """Per stock row: combined velocity, customers, days on hand, stock and legacy bonus."""
    return stock.select("item_id", "store_id", *signal_columns(params))


def item_cluster_signals(txn: DataFrame, cmap: ClusterMap) -> DataFrame:
    """Per (item, cluster): line count, discounted share and loyalty share.

    Counts are of lines, repeats and late lines included; ``purchase_freq``
    counts lines that carry a transaction id.
    """
    lines = attach_cluster(txn.select("item_id", "store_id", "transaction_uid",
                                      "discount_amt", "cc_flag"), cmap)
    discounted = F.coalesce(F.col("discount_amt") > 0.0, F.lit(False)).cast("int")
    return (lines.groupBy("item_id", "store_cluster_id")
            .agg(F.count("transaction_uid").alias("purchase_freq"),
                 F.avg(discounted).alias("discount_rate"),
                 F.avg(is_loyalty("cc_flag").cast("int")).alias("loyalty_share")))


def _minmax(x: str) -> Column:
    lo, hi = F.col(f"_lo_{x}"), F.col(f"_hi_{x}")
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(x) - lo) / (hi - lo))


def component_rows(stock: DataFrame, txn: DataFrame, cmap: ClusterMap,
                   params: KviScoring = KviScoring(),
                   elasticity: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Every stock row with its cluster, raw signals and scaled components.

    Keeps the stock text columns, ``row_ord`` and ``extra`` stock columns for later stages. When an
    elasticity table is given it is attached in the same (item, cluster) join
    stage, with ``elasticity_listed`` telling a listed key from the default.

    The item x cluster signals and the elasticity table are keyed by (item,
    cluster), so they grow with the catalogue rather than with sales. Each is
    computed once and checkpointed (the per-row join and the per-cluster
    extremes both read them), and its row count decides whether the join
    broadcasts it or shuffles.
    """
    rows = attach_cluster(
        stock.select("item_id", "item_name", "store_id", "division", "department", "section",
                     F.col("price").alias("price"), "legacy_kvi", ROW_ORD, *extra,
                     *signal_columns(params)),
        cmap)
    signals = checked_broadcast(item_cluster_signals(txn, cmap).drop("loyalty_share"))
    rows = rows.join(signals, ["item_id", "store_cluster_id"], "left")
    if elasticity is not None:
        el = checked_broadcast(elasticity.select("item_id", "store_cluster_id",
                                                 "elasticity_coeff",
                                                 F.lit(True).alias("elasticity_listed")))
        rows = rows.join(el, ["item_id", "store_cluster_id"], "left")
    rows = rows.withColumns({
        "purchase_freq": F.coalesce(F.col("purchase_freq").cast("double"),
                                    F.lit(params.default_frequency)),
        "discount_rate": F.coalesce(F.col("discount_rate"),
                                    F.lit(params.default_discount_rate)),
    })

    signals4 = ["velocity_combined", "unique_customers", "purchase_freq", "discount_rate"]
    extremes = rows.groupBy("store_cluster_id").agg(
        *[F.min(c).alias(f"_lo_{c}") for c in signals4],
        *[F.max(c).alias(f"_hi_{c}") for c in signals4])
    # One row per cluster id, so broadcasting it is bounded by the cluster count.
    rows = rows.join(F.broadcast(extremes), "store_cluster_id", "left")
    rows = rows.withColumns({
        "velocity_score": _minmax("velocity_combined"),
        "breadth_score": _minmax("unique_customers"),
        "frequency_score": _minmax("purchase_freq"),
        "discount_inv_score": 1.0 - _minmax("discount_rate"),
    })
    return rows.drop(*[f"_{b}_{c}" for b in ("lo", "hi") for c in signals4])


def kvi_components(stock: DataFrame, txn: DataFrame, cmap: ClusterMap,
                   params: KviScoring = KviScoring()) -> DataFrame:
    """The four signals scaled to 0..1 within each cluster, per stock row."""
    return component_rows(stock, txn, cmap, params).select(*COMPONENT_COLUMNS)


def kvi_tier(score: Column, params: KviScoring = KviScoring()) -> Column:
    """Right-closed tiers: a score equal to a cut-off falls in the lower tier."""
    return (F.when(score <= params.long_tail_max, F.lit(TIERS[0]))
            .when(score <= params.background_max, F.lit(TIERS[1]))
            .when(score <= params.traffic_driver_max, F.lit(TIERS[2]))
            .otherwise(F.lit(TIERS[3])))


def with_scores(components: DataFrame, params: KviScoring = KviScoring()) -> DataFrame:
    """Add ``kvi_score`` (0-100, two decimals, ties to even) and ``kvi_tier``."""
    raw = ((F.col("velocity_score") * params.w_velocity
            + F.col("breadth_score") * params.w_breadth
            + F.col("frequency_score") * params.w_frequency
            + F.col("discount_inv_score") * params.w_discount) * 100.0
           + F.col("kvi_bonus"))
    score = round_half_even_2(clip(raw, 0.0, 100.0))
    return components.withColumns({"kvi_score": score, "kvi_tier": kvi_tier(score, params)})


def first_per_key(df: DataFrame, keys: list[str], order_col: str = ROW_ORD) -> DataFrame:
    """Keep the first row of each key in feed order.

    ``min_by`` over the packed row is an aggregate with a map-side partial
    step, so a key re-sent many times is folded inside each task before the
    shuffle; no task ever holds all copies of a hot key.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*")


def score_rows(stock: DataFrame, txn: DataFrame, cmap: ClusterMap,
               params: KviScoring = KviScoring(),
               elasticity: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """One scored row per (item, store): the key's first stock row in feed order.

    Every stock row, repeats included, entered the scaling. Keeps ``row_ord``
    (the chosen row's feed position), ``extra`` columns of that row and, when
    given, the elasticity columns.
    """
    scored = with_scores(component_rows(stock, txn, cmap, params, elasticity, extra), params)
    keep = SCORE_COLUMNS + ["legacy_kvi", ROW_ORD, *extra]
    if elasticity is not None:
        keep += ["elasticity_coeff", "elasticity_listed"]
    return first_per_key(scored.select(*keep), ["item_id", "store_id"])


def kvi_scores(stock: DataFrame, txn: DataFrame, cmap: ClusterMap,
               params: KviScoring = KviScoring()) -> DataFrame:
    """KVI score and tier per distinct (item, store)."""
    return score_rows(stock, txn, cmap, params).select(*SCORE_COLUMNS)
