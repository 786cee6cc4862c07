"""Batch queries over a tables folder that learn from baskets and past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import baskets
from shelfwise.operators import inventory as inv
from shelfwise.operators import learning
from shelfwise.plans.inputs import Inputs
from shelfwise.sources.feeds import table_path

HISTORY = "recommendation_history"


def markdown_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-price goods that shoppers buy together with marked-down items."""
    src = Inputs.in_folder(spark, tables_dir)
    return baskets.markdown_companions(src.txn(), inv.markdown_items(inv.inventory_triggers(src.stock())))


def kvi_basket_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit of the other goods in a basket, credited to the key value items in it."""
    src = Inputs.in_folder(spark, tables_dir)
    history = spark.read.parquet(table_path(tables_dir, HISTORY))
    return baskets.kvi_basket_profit(src.txn(), src.stock(), history)


def published_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales before and after each published price run, by tier and direction of the change."""
    history = spark.read.parquet(table_path(tables_dir, HISTORY))
    return learning.published_price_effect(history, Inputs.in_folder(spark, tables_dir).txn())


def core_kvi_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short list of items that together reach the most baskets, to be kept competitive everywhere."""
    return baskets.core_kvi_list(Inputs.in_folder(spark, tables_dir).txn())


def cross_price_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a price cut on one item takes demand from similar items, per store cluster."""
    src = Inputs.in_folder(spark, tables_dir)
    return learning.cross_price_effects(src.txn(), inv.sibling_candidates(src.stock()), src.cluster_map())
