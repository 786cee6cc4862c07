"""Ingestion and data-quality queries over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import quality as qa
from shelfwise.plans.inputs import ELASTICITY, STOCK, TXN, Inputs
from shelfwise.sources.feeds import ROW_ORD, read_raw, table_path
from shelfwise.sources.ingest import (
    STOCK_TYPED_COLUMNS,
    TXN_TYPED_COLUMNS,
    empty_elasticity,
    read_elasticity_rows,
)


def stock_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock export typed and renamed, every row kept."""
    return Inputs.in_folder(spark, tables_dir).stock().select(*STOCK_TYPED_COLUMNS)


def txn_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines typed and renamed, every line kept."""
    return Inputs.in_folder(spark, tables_dir).txn().select(*TXN_TYPED_COLUMNS)


def segment_map_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved store map's keys, after checking store ids are present and unique."""
    return Inputs.in_folder(spark, tables_dir).cluster_map().df


def elasticity_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elasticity per (item, cluster), the later row winning."""
    return Inputs.in_folder(spark, tables_dir).elasticity()


def stock_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock keys sent more than once and whether the copies disagree."""
    return qa.stock_duplicate_keys(read_raw(spark, table_path(tables_dir, STOCK)))


def stock_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows whose number fields hold text that is not a number."""
    return qa.stock_quarantine(read_raw(spark, table_path(tables_dir, STOCK)))


def txn_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines delivered more than once."""
    return qa.txn_duplicate_lines(read_raw(spark, table_path(tables_dir, TXN)))


def txn_unstocked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold in stores that hold no stock row for them."""
    src = Inputs.in_folder(spark, tables_dir)
    return qa.txn_unstocked_items(src.stock(), src.txn())


def stores_without_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading stores missing from the saved cluster map."""
    src = Inputs.in_folder(spark, tables_dir)
    return qa.stores_without_segment(src.stock(), src.txn(), src.cluster_map())


def _elasticity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_elasticity_rows(spark, table_path(tables_dir, ELASTICITY))
    if rows is None:
        rows = (empty_elasticity(spark)
                .withColumn("coeff_as_sent", F.col("elasticity_coeff"))
                .withColumn(ROW_ORD, F.lit(0).cast("long")))
    return rows


def elasticity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elasticity keys listed twice or more, with the value kept."""
    return qa.elasticity_conflicts(_elasticity_rows(spark, tables_dir))


def elasticity_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elasticity keys that can never match a scored row."""
    src = Inputs.in_folder(spark, tables_dir)
    return qa.elasticity_orphans(_elasticity_rows(spark, tables_dir), src.stock(),
                                 src.cluster_map())

