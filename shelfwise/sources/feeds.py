"""Readers for the four pricing feeds.

Each feed has a declared schema. A reader applies it by column name, fails
when a required column is missing, and adds ``row_ord``: the row's position
in feed order, which decides "first" and "last" rows later on. The position
comes from the file itself (Parquet row index, or file split and position for
CSV), so it does not depend on how Spark partitions the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.csv_rows import CSV_OPTIONS, read_broken_rows

ROW_ORD = "row_ord"

# Raw stock export: text everywhere except the store id.
STOCK_COLUMNS: dict[str, T.DataType] = {
    "ITEM": T.StringType(),
    "ITEM_NAME": T.StringType(),
    "LOCATION": T.LongType(),
    "FORMAT_DESC": T.StringType(),
    "region": T.StringType(),
    "DIVISION_NAME": T.StringType(),
    "DEPARTMENT_NAME": T.StringType(),
    "SECTION_NAME": T.StringType(),
    "SUBCLASS": T.StringType(),
    "lasted_price": T.StringType(),
    "AVAIL_STOCK_Cost_Value": T.StringType(),
    "AVG_DAILY_SALES_365": T.StringType(),
    "AVG_DAILY_SALES_13WK": T.StringType(),
    "Unique_Customer": T.StringType(),
    "TOP300_KVI": T.StringType(),
    "DOH": T.StringType(),
    "Expected_DOH": T.StringType(),
    "AVAIL_STOCK_VOLUME": T.StringType(),
    "SOH_On_Order_QTY": T.StringType(),
    "SHELFLIFEDUR": T.StringType(),
    "PERISHABLE_FLAG": T.StringType(),
    "Provision_status": T.StringType(),
    "incident_zoh": T.StringType(),
}
# Stock columns every job may do without: rule inputs that default to "not
# perishable", "no status" and "no incident", and descriptions.
STOCK_OPTIONAL = frozenset({"PERISHABLE_FLAG", "Provision_status", "incident_zoh", "ITEM_NAME",
                            "DIVISION_NAME", "DEPARTMENT_NAME", "SECTION_NAME"})

TXN_COLUMNS: dict[str, T.DataType] = {
    "tpnd": T.StringType(),
    "store_id": T.LongType(),
    "transaction_uid": T.StringType(),
    "discount_amt": T.DoubleType(),
    "cc_flag": T.StringType(),
    "total_net_spend_amt": T.DoubleType(),
    "txn_ts": T.TimestampType(),
}

# Only the streams use the time of a line.
TXN_OPTIONAL = frozenset({"txn_ts"})

SEGMENT_COLUMNS: dict[str, T.DataType] = {
    "store_id": T.LongType(),
    "store_cluster_id": T.LongType(),
}

ELASTICITY_COLUMNS: dict[str, T.DataType] = {
    "tpnd": T.StringType(),
    "store_cluster_id": T.LongType(),
    "elasticity_coeff": T.DoubleType(),
}


def feed_format(path: str, fmt: str | None = None) -> str:
    """``parquet`` for a ``.parquet`` path, otherwise ``csv``, unless given."""
    if fmt:
        return fmt
    return "parquet" if path.rstrip("/").lower().endswith(".parquet") else "csv"


def read_raw(spark: SparkSession, path: str, fmt: str | None = None,
             **options: str) -> DataFrame:
    """Scan a feed file or folder. CSV is read with a header and as text, spaces kept."""
    fmt = feed_format(path, fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false").options(**CSV_OPTIONS)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def with_row_ord(df: DataFrame, fmt: str) -> DataFrame:
    """Add ``row_ord``, the feed position of each row, before any shuffle.

    For one Parquet file it is the row index; with several files the file
    path ranks first. CSV has no row index, so the position is the file
    split's start plus the row's rank within the split's task.
    """
    meta = F.col("_metadata")
    if fmt == "parquet":
        if len(df.inputFiles()) <= 1:
            ord_col: Column = meta.getField("row_index")
        else:
            ord_col = F.struct(meta.getField("file_path").alias("f"),
                               meta.getField("row_index").alias("i"))
    else:
        ord_col = F.struct(meta.getField("file_path").alias("f"),
                           meta.getField("file_block_start").alias("b"),
                           F.monotonically_increasing_id().alias("i"))
    return df.withColumn(ROW_ORD, ord_col)


def whole_number(src: Column, source_type: T.DataType) -> Column:
    """An id as a whole number, also where an export wrote ``101.0``; null when it is none."""
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        return F.when(src == F.floor(src), src.try_cast("long"))
    if isinstance(source_type, T.StringType):
        return F.regexp_replace(F.trim(src), r"\.0*\z", "").try_cast("long")
    return src.try_cast("long")


def apply_schema(df: DataFrame, columns: Mapping[str, T.DataType], feed: str,
                 optional: set[str] | frozenset[str] = frozenset(),
                 keep: tuple[str, ...] = (ROW_ORD,)) -> DataFrame:
    """Select the declared columns by name with their declared types.

    Raises ``ValueError`` naming every required column that is absent.
    Optional columns that are absent come back as typed nulls.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present and c not in optional]
    if missing:
        raise ValueError(f"{feed}: missing required column(s): {', '.join(missing)}")
    cols = []
    for name, dtype in columns.items():
        if name in present:
            src = F.col(f"`{name}`")
            sent = df.schema[name].dataType
            if sent != dtype:
                src = whole_number(src, sent) if dtype == T.LongType() else src.try_cast(dtype)
            cols.append(src.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col(k) for k in keep if k in present]
    return df.select(*cols)


# A scan with so many splits (1 GB at Spark's default split size) is large enough as it is.
SMALL_SCAN_SPLITS = 8


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan of few splits over the session's cores.

    A small feed (one file, one row group) scans as a single task, and every
    stage up to the first shuffle would run on one core. Only such scans are
    spread round-robin; a larger feed is left alone however many cores there
    are, so it pays no extra shuffle. Feed order is captured before, so it is
    unaffected.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN_SPLITS):
        return df.repartition(cores)
    return df


def read_with_order(spark: SparkSession, path: str, fmt: str | None = None, **options: str) -> DataFrame:
    """A feed as sent, with its feed order.

    CSV text may hold quoted line breaks. ``options`` go to Spark's reader; with
    any given, only ``multiLine="true"`` reads such breaks, one task per file.
    """
    fmt = feed_format(path, fmt)
    rows = read_broken_rows(spark, path) if fmt == "csv" and not options else None
    return with_row_ord(read_raw(spark, path, fmt, **options), fmt) if rows is None else rows


def read_feed(spark: SparkSession, path: str, columns: Mapping[str, T.DataType],
              feed: str, fmt: str | None = None,
              optional: set[str] | frozenset[str] = frozenset(), **options: str) -> DataFrame:
    """Read a feed with its declared schema and its feed order; ``options`` as for ``read_with_order``."""
    return spread_small_scan(apply_schema(read_with_order(spark, path, fmt, **options), columns, feed, optional))


def unreadable_ids(spark: SparkSession, path: str, column: str, fmt: str | None = None) -> DataFrame:
    """Texts in an id column that are no whole number, and how many ``rows`` have them: (id, rows).

    Such ids are read as null, so their rows belong to no store.
    """
    sent = read_with_order(spark, path, fmt)
    bad = sent.where(F.col(column).isNotNull() & whole_number(F.col(column), sent.schema[column].dataType).isNull())
    return bad.groupBy(F.col(column).cast("string").alias("id")).agg(F.count(F.lit(1)).alias("rows"))


def read_stock_raw(spark: SparkSession, path: str, fmt: str | None = None,
                   required: frozenset[str] = STOCK_COLUMNS.keys() - STOCK_OPTIONAL,
                   **options: str) -> DataFrame:
    """Raw stock export with declared column names and types plus ``row_ord``.

    ``required`` names the columns that must be there; others may be absent.
    """
    return read_feed(spark, path, STOCK_COLUMNS, "stock", fmt, STOCK_COLUMNS.keys() - required,
                     **options)


def read_txn_raw(spark: SparkSession, path: str, fmt: str | None = None,
                 **options: str) -> DataFrame:
    """Raw transaction lines with declared column names and types plus ``row_ord``."""
    return read_feed(spark, path, TXN_COLUMNS, "transactions", fmt, TXN_OPTIONAL, **options)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a feed table stored as ``<name>.parquet`` in a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
