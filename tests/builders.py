"""Builders of small raw feed tables for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.feeds import ROW_ORD, STOCK_COLUMNS, TXN_COLUMNS
from shelfwise.sources.ingest import typed_stock, typed_txn

STOCK_DEFAULTS = {
    "ITEM": "P-100", "ITEM_NAME": "Oat biscuits 300 g", "LOCATION": 1, "FORMAT_DESC": "SUPERMARKET",
    "region": "Coast", "DIVISION_NAME": "Grocery", "DEPARTMENT_NAME": "Snacks",
    "SECTION_NAME": "Biscuits", "SUBCLASS": "Plain biscuits", "lasted_price": "40",
    "AVAIL_STOCK_Cost_Value": "25", "AVG_DAILY_SALES_365": "4", "AVG_DAILY_SALES_13WK": "5",
    "Unique_Customer": "35", "TOP300_KVI": "N", "DOH": "18", "Expected_DOH": "24",
    "AVAIL_STOCK_VOLUME": "70", "SOH_On_Order_QTY": "12", "SHELFLIFEDUR": "200", "PERISHABLE_FLAG": "0",
    "Provision_status": "Current", "incident_zoh": "0",
}


def _text(v):
    return None if v is None else str(v)


def raw_stock(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw stock rows (text numbers) with feed order = list order."""
    schema = T.StructType([T.StructField(c, t) for c, t in STOCK_COLUMNS.items()]
                          + [T.StructField(ROW_ORD, T.LongType())])
    data = []
    for i, r in enumerate(rows):
        full = {**STOCK_DEFAULTS, **r}
        data.append(tuple(full[c] if c == "LOCATION" else _text(full[c])
                          for c in STOCK_COLUMNS) + (i,))
    return spark.createDataFrame(data, schema)


def stock(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return typed_stock(raw_stock(spark, rows))


def txn(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = T.StructType([T.StructField(c, t) for c, t in TXN_COLUMNS.items()]
                          + [T.StructField(ROW_ORD, T.LongType())])
    data = [tuple(r.get(c) for c in TXN_COLUMNS) + (i,) for i, r in enumerate(rows)]
    return typed_txn(spark.createDataFrame(data, schema))


def cluster_map(spark: SparkSession, pairs: list[tuple[int, int]]):
    from shelfwise.sources.ingest import validate_cluster_map
    return validate_cluster_map(
        spark.createDataFrame(pairs, "store_id bigint, store_cluster_id bigint"))


def one(df: DataFrame, **where) -> dict:
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()
