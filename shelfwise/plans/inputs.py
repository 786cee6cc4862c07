"""Where a run finds its feeds, and where it may write.

A tables folder holds the four feeds as ``stock_snapshot.parquet``,
``txn_lines.parquet``, ``store_segments.parquet`` and
``elasticity_coeffs.parquet``. Jobs write under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.sizing import materialise
from shelfwise.session import checkpoint_root, new_work_dir
from shelfwise.sources.feeds import table_path
from shelfwise.sources.ingest import (
    ClusterMap,
    load_cluster_map,
    load_elasticity,
    load_stock,
    load_txn,
)

STOCK = "stock_snapshot"
TXN = "txn_lines"
SEGMENTS = "store_segments"
ELASTICITY = "elasticity_coeffs"

# Run date stamped on recommendations when a caller gives none.
DEFAULT_CALENDAR_DATE = "2026-04-01"

__all__ = ["Feeds", "Inputs", "checkpoint_root", "new_work_dir", "DEFAULT_CALENDAR_DATE"]


@dataclass(frozen=True)
class Feeds:
    """Paths of one run's inputs."""

    stock: str
    txn: str
    segments: str | None = None
    elasticity: str | None = None

    @classmethod
    def in_folder(cls, tables_dir: str) -> "Feeds":
        return cls(stock=table_path(tables_dir, STOCK), txn=table_path(tables_dir, TXN),
                   segments=table_path(tables_dir, SEGMENTS),
                   elasticity=table_path(tables_dir, ELASTICITY))


class Inputs:
    """Lazily read, typed feeds of one run; each feed is read into one DataFrame
    that every stage shares, so Spark sees one scan per feed."""

    def __init__(self, spark: SparkSession, feeds: Feeds, stock_needed: frozenset[str] | None = None):
        """``stock_needed`` names the stock columns that must be there, by default all but descriptions."""
        self.spark = spark
        self.feeds = feeds
        self._stock_options = {"required": stock_needed} if stock_needed else {}
        self._map: ClusterMap | None = None
        self._stock: DataFrame | None = None
        self._stock_kept = False
        self._txn: DataFrame | None = None
        self._elasticity: DataFrame | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(spark, Feeds.in_folder(tables_dir))

    def stock(self) -> DataFrame:
        if self._stock is None:
            self._stock = load_stock(self.spark, self.feeds.stock, **self._stock_options)
        return self._stock

    def keep_stock(self) -> None:
        """Write the typed stock once, for a run that reads it several times."""
        if not self._stock_kept:
            self._stock, self._stock_kept = materialise(self.stock(), "stock"), True

    def txn(self) -> DataFrame:
        if self._txn is None:
            self._txn = load_txn(self.spark, self.feeds.txn)
        return self._txn

    def cluster_map(self) -> ClusterMap:
        if self._map is None:
            if not self.feeds.segments:
                raise ValueError("no cluster map given")
            self._map = load_cluster_map(self.spark, self.feeds.segments)
        return self._map

    def elasticity(self) -> DataFrame:
        if self._elasticity is None:
            self._elasticity = load_elasticity(self.spark, self.feeds.elasticity)
        return self._elasticity
