"""Typed, renamed views of the feeds, and validation of the saved inputs.

Stock numbers arrive as text. ``typed_stock`` reads them leniently (junk is
null) and leaves defaults to the stages that use them, because the stages
disagree: missing days on hand mean 999 in scores but 0 in the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.numbers import nan_to_null, num
from shelfwise.sources.feeds import (
    ELASTICITY_COLUMNS,
    ROW_ORD,
    SEGMENT_COLUMNS,
    apply_schema,
    feed_format,
    read_raw,
    read_stock_raw,
    read_txn_raw,
    with_row_ord,
)

# Raw stock number columns and their names after ingestion.
STOCK_NUMBERS = {
    "lasted_price": "price",
    "AVAIL_STOCK_Cost_Value": "cost",
    "AVG_DAILY_SALES_365": "sales_365",
    "AVG_DAILY_SALES_13WK": "sales_13wk",
    "Unique_Customer": "unique_customers",
    "DOH": "doh",
    "Expected_DOH": "expected_doh",
    "AVAIL_STOCK_VOLUME": "avail_stock",
    "SOH_On_Order_QTY": "on_order_qty",
    "SHELFLIFEDUR": "shelf_life_days",
    "incident_zoh": "zero_sales_incident",
}

STOCK_TEXT = {
    "ITEM": "item_id",
    "ITEM_NAME": "item_name",
    "LOCATION": "store_id",
    "FORMAT_DESC": "store_format",
    "region": "region",
    "DIVISION_NAME": "division",
    "DEPARTMENT_NAME": "department",
    "SECTION_NAME": "section",
    "SUBCLASS": "subclass",
}

STOCK_FLAGS = {
    "TOP300_KVI": "legacy_kvi",
    "PERISHABLE_FLAG": "perishable",
    "Provision_status": "provision_status",
}

STOCK_TYPED_COLUMNS = (
    list(STOCK_TEXT.values()) + list(STOCK_NUMBERS.values()) + list(STOCK_FLAGS.values())
)

TXN_TYPED_COLUMNS = ["item_id", "store_id", "transaction_uid", "discount_amt",
                     "cc_flag", "spend", "txn_ts"]


def typed_stock(raw: DataFrame) -> DataFrame:
    """Stock with renamed columns and numbers read as doubles (missing = null).

    Keeps every row, repeats included, and carries ``row_ord`` along.
    """
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in STOCK_TEXT.items()]
    cols += [num(F.col(f"`{src}`")).alias(dst) for src, dst in STOCK_NUMBERS.items()]
    cols += [F.col(f"`{src}`").alias(dst) for src, dst in STOCK_FLAGS.items()]
    cols.append(F.col(ROW_ORD))
    return raw.select(*cols)


def typed_txn(raw: DataFrame) -> DataFrame:
    """Transaction lines renamed, with ``NaN`` amounts turned into null."""
    return raw.select(
        F.col("tpnd").alias("item_id"),
        "store_id",
        "transaction_uid",
        nan_to_null("discount_amt").alias("discount_amt"),
        "cc_flag",
        nan_to_null("total_net_spend_amt").alias("spend"),
        "txn_ts",
        ROW_ORD,
    )


def load_stock(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Read and type the stock export; ``options`` as for ``read_stock_raw``."""
    return typed_stock(read_stock_raw(spark, path, fmt, **options))


def load_txn(spark: SparkSession, path: str, fmt: str | None = None, **options) -> DataFrame:
    """Read and type the transaction lines; ``options`` as for ``read_txn_raw``."""
    return typed_txn(read_txn_raw(spark, path, fmt, **options))


@dataclass(frozen=True)
class ClusterMap:
    """A validated store-to-cluster map and its row count.

    ``rows`` bounds the map's size; joins broadcast it only when it is small.
    """

    df: DataFrame
    rows: int


# Largest cluster map, in rows, that joins send to every task.
MAP_BROADCAST_ROWS = 2_000_000


def validate_cluster_map(df: DataFrame) -> ClusterMap:
    """Check that store ids are present and unique and cluster ids are present.

    One aggregation over the map; raises ``ValueError`` on a violation.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("store_id").alias("ids"),
        F.count_distinct("store_id").alias("distinct_ids"),
        F.count("store_cluster_id").alias("clusters"),
    ).first()
    if stats["ids"] != stats["n"]:
        raise ValueError("cluster map: store_id is null in "
                         f"{stats['n'] - stats['ids']} row(s)")
    if stats["distinct_ids"] != stats["n"]:
        raise ValueError("cluster map: store_id repeats in "
                         f"{stats['n'] - stats['distinct_ids']} row(s)")
    if stats["clusters"] != stats["n"]:
        raise ValueError("cluster map: store_cluster_id is null in "
                         f"{stats['n'] - stats['clusters']} row(s)")
    return ClusterMap(df, int(stats["n"]))


def load_cluster_map(spark: SparkSession, path: str, fmt: str | None = None) -> ClusterMap:
    """Read a saved store map, keep its two keys and validate them."""
    fmt = feed_format(path, fmt)
    raw = read_raw(spark, path, fmt)
    df = apply_schema(raw, SEGMENT_COLUMNS, "cluster map", keep=())
    return validate_cluster_map(df)


def empty_elasticity(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("store_cluster_id", T.LongType()),
        T.StructField("elasticity_coeff", T.DoubleType()),
    ])
    return spark.createDataFrame([], schema)


def read_elasticity_rows(spark: SparkSession, path: str | None,
                         fmt: str | None = None) -> DataFrame | None:
    """Elasticity rows with declared types and feed order, or None when absent.

    ``elasticity_coeff`` has ``NaN`` read as null; ``coeff_as_sent`` keeps it.

    Raises ``ValueError`` naming the missing columns.
    """
    if not path:
        return None
    fmt = feed_format(path, fmt)
    try:
        raw = read_raw(spark, path, fmt)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    raw = with_row_ord(raw, fmt)
    typed = apply_schema(raw, ELASTICITY_COLUMNS, "elasticity")
    return typed.select(
        F.col("tpnd").alias("item_id"),
        "store_cluster_id",
        nan_to_null("elasticity_coeff").alias("elasticity_coeff"),
        F.col("elasticity_coeff").alias("coeff_as_sent"),
        ROW_ORD,
    )


def load_elasticity(spark: SparkSession, path: str | None,
                    fmt: str | None = None) -> DataFrame:
    """One coefficient per (item, cluster): the value of the key's last row.

    The last row wins even when its coefficient is null or ``NaN`` (read as
    null). Item ids are exact text, so an id that lost its leading zeros is
    another item. No path, or no file, gives an empty table, and every lookup
    then takes the default. A null cluster id is an error.
    """
    rows = read_elasticity_rows(spark, path, fmt)
    if rows is None:
        return empty_elasticity(spark)
    nulls = rows.where(F.col("store_cluster_id").isNull()).limit(1).count()
    if nulls:
        raise ValueError("elasticity: store_cluster_id is null")
    return (rows.groupBy("item_id", "store_cluster_id")
            .agg(F.max_by("elasticity_coeff", ROW_ORD).alias("elasticity_coeff")))
