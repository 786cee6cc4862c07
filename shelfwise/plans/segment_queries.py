"""Store segmentation queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import Segmentation
from shelfwise.operators import scoring as sc
from shelfwise.operators import segmentation as seg
from shelfwise.plans.inputs import Inputs
from shelfwise.operators.sizing import materialise
from shelfwise.sources.ingest import MAP_BROADCAST_ROWS, ClusterMap


def store_stock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store profile from stock: format, region, medians, assortment."""
    return seg.store_stock_profile(Inputs.in_folder(spark, tables_dir).stock())


def store_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock profile with sketch-based medians for very large stores."""
    return seg.store_stock_profile(Inputs.in_folder(spark, tables_dir).stock(), approx=True)


def store_txn_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store profile from transaction lines."""
    return seg.store_txn_profile(Inputs.in_folder(spark, tables_dir).txn())


def _features(src: Inputs) -> DataFrame:
    return seg.store_features(seg.store_stock_profile(src.stock()),
                              seg.store_txn_profile(src.txn()))


def store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six clustering features per stocked store."""
    return _features(Inputs.in_folder(spark, tables_dir))


def store_features_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six features standardised across stocked stores."""
    return seg.store_features_scaled(_features(Inputs.in_folder(spark, tables_dir)))


def fitted_cluster_map(src: Inputs, params: Segmentation = Segmentation()) -> DataFrame:
    """Fresh store clusters, cut from their lineage so later stages reuse them."""
    return materialise(seg.store_clusters(src.stock(), src.txn(), params), "store-clusters")


def store_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means store clusters (k = 5, seed 42) on the standardised features."""
    return fitted_cluster_map(Inputs.in_folder(spark, tables_dir))


def as_cluster_map(clusters: DataFrame) -> ClusterMap:
    """A fitted cluster table as a map for scoring; one row per stocked store."""
    df = clusters.select("store_id", F.col("store_cluster_id").cast("long"))
    return ClusterMap(df, df.count())


def kvi_scores_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KVI scores against freshly fitted clusters instead of the saved map."""
    src = Inputs.in_folder(spark, tables_dir)
    cmap = as_cluster_map(fitted_cluster_map(src))
    return sc.kvi_scores(src.stock(), src.txn(), cmap)


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores, stock rows and lines per saved cluster."""
    src = Inputs.in_folder(spark, tables_dir)
    cmap = src.cluster_map()
    return seg.segment_profile(src.stock(), src.txn(), cmap.df,
                               broadcast_map=cmap.rows <= MAP_BROADCAST_ROWS)


def cluster_map_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores per (saved cluster, fitted cluster), to judge if saved elasticities still fit."""
    src = Inputs.in_folder(spark, tables_dir)
    cmap = src.cluster_map()
    return seg.cluster_map_drift(cmap.df, fitted_cluster_map(src),
                                 broadcast_map=cmap.rows <= MAP_BROADCAST_ROWS)
