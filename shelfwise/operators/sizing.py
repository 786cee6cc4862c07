"""Broadcast only what has a proven size bound.

Tables keyed by item (and cluster) grow with the catalogue, not with sales
or store count, but a catalogue can still be large. ``checked_broadcast``
materialises such a table once as Parquet under the session's checkpoint
folder (cutting its lineage, so every later reader shares one computation
and a lost executor does not recompute it), counts it from the file footers,
and marks it for broadcast only under a row bound; above it the join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir
from shelfwise.sources.ingest import MAP_BROADCAST_ROWS, ClusterMap

# Default row bound for broadcasting an item-level table (a few tens of MB).
ITEM_TABLE_BROADCAST_ROWS = 2_000_000


def materialise(df: DataFrame, name: str = "materialised") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Unlike ``checkpoint()``, which computes its input a second time to write
    it, the input is computed once; readers after this point share the files.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, max_rows: int = ITEM_TABLE_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised, with a broadcast hint when it has at most ``max_rows`` rows."""
    done = materialise(df, "bounded")
    return F.broadcast(done) if done.count() <= max_rows else done


def map_side(cmap: ClusterMap, df: DataFrame | None = None) -> DataFrame:
    """A store-keyed table derived from the validated map, broadcast when the map is small.

    The map has one row per store; its validated row count bounds ``df``.
    """
    side = cmap.df if df is None else df
    return F.broadcast(side) if cmap.rows <= MAP_BROADCAST_ROWS else side
