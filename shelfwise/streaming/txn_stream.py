"""Transaction summaries kept current while lines arrive.

Lines are read with Structured Streaming from a folder the feed drops files
into. Three patterns keep results exact under late and repeated lines, and
make a restart after a stop neither lose nor double-count anything:

* **Per-batch partials.** Each micro-batch is reduced to mergeable partial
  results (counts and sums per key), which ``partials`` stores by batch id and
  merges as batches add up. Late lines simply add to their key whenever they come.
* **Stateful de-duplication.** ``dropDuplicates`` over all seven columns
  keeps the keys seen in the checkpointed state store and appends new lines
  to a file sink, which commits each batch exactly once.
* **Lateness check.** A line is compared with the newest line that its store
  delivered before: earlier in the same stretch of a file, in earlier
  stretches of the batch, or in earlier batches. Only the newest time of each
  stretch and store is brought together, never a store's lines.

Every function that takes ``(spark, tables_dir)`` streams ``txn_lines``
from that folder to completion (``availableNow``) under a fresh folder of the
session's checkpoint folder and returns the current result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.flags import is_loyalty
from shelfwise.functions.numbers import nan_to_null
from shelfwise.plans.inputs import SEGMENTS, new_work_dir
from shelfwise.sources.feeds import TXN_COLUMNS, table_path
from shelfwise.sources.ingest import ClusterMap, load_cluster_map
from shelfwise.operators.scoring import attach_cluster
from shelfwise.operators.quality import TXN_LINE_COLUMNS
from shelfwise.streaming.partials import Summary, add_batch, finished_folders, read_summary

TXN_DDL = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in TXN_COLUMNS.items())

# Lines older than the newest line of their store by more than this are late.
DEFAULT_ALLOWED_LATENESS_SECONDS = 3600


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming query: its checkpoint and its output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Transaction lines of ``folder`` as a stream, with their feed position.

    ``arrival`` sorts lines as they were delivered: by the time their file was
    written, then by row. Names only separate files of the same millisecond.
    """
    reader = spark.readStream.schema(TXN_DDL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).withColumn(
        "arrival", F.struct(F.col("_metadata.file_modification_time").alias("delivered"),
                            F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("row")))


def table_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``txn_lines`` table as a stream, be it one file or a folder of part files.

    A missing table is an error, since a stream of no files would end quietly without a row.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, "txn_lines"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no table at {path.toString()}")
    if files.getFileStatus(path).isDirectory():
        return line_stream(spark, path.toString(), max_files_per_trigger=max_files_per_trigger)
    return line_stream(spark, tables_dir, path.getName(), max_files_per_trigger)


def run_to_completion(stream: DataFrame, paths: StreamPaths,
                      batch_fn: Callable[[DataFrame, int], None] | None = None,
                      sink_format: str = "parquet") -> None:
    """Process everything available now, then stop; resumable from the checkpoint."""
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(sink_format).option("path", paths.output).outputMode("append")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def partial_writer(output: str, summary: Summary, reduce: Callable[[DataFrame], DataFrame]
                   ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding ``reduce(batch)`` to the summary kept in ``output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(output, summary, reduce(batch), batch_id)
    return write


# ----------------------------------------------------------- store profile

STORE_TOTALS = Summary(
    "store_id bigint, lines bigint, spend_n bigint, spend_sum double, loyalty_lines bigint, uid_lines bigint",
    keys=("store_id",), values=("lines", "spend_n", "spend_sum", "loyalty_lines", "uid_lines"))


def _store_partial(batch: DataFrame) -> DataFrame:
    spend = nan_to_null("total_net_spend_amt")
    return (batch.where(F.col("store_id").isNotNull()).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(spend).alias("spend_n"),
                 F.sum(spend).alias("spend_sum"),
                 F.sum(is_loyalty("cc_flag").cast("long")).alias("loyalty_lines"),
                 F.count("transaction_uid").alias("uid_lines")))


def store_profile_result(spark: SparkSession, output: str) -> DataFrame:
    """Fold the partials into the per-store transaction profile."""
    totals = read_summary(spark, output, STORE_TOTALS)
    return totals.select(
        "store_id",
        F.when(F.col("spend_n") > 0, F.col("spend_sum") / F.col("spend_n")).alias("avg_basket"),
        (F.col("loyalty_lines") / F.col("lines")).alias("loyalty_rate"),
        F.col("uid_lines").alias("txn_count"))


def run_store_profile(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    run_to_completion(stream, paths, partial_writer(paths.output, STORE_TOTALS, _store_partial))
    return store_profile_result(spark, paths.output)


def store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-store mean line spend, loyalty share and line count, kept current."""
    paths = StreamPaths.under(new_work_dir(spark, "stream-store-profile"))
    return run_store_profile(spark, table_stream(spark, tables_dir), paths)


# ------------------------------------------------- item x cluster signals

ITEM_TOTALS = Summary(
    "item_id string, store_cluster_id bigint, lines bigint, uid_lines bigint, discounted_lines bigint, "
    "loyalty_lines bigint",
    keys=("item_id", "store_cluster_id"), values=("lines", "uid_lines", "discounted_lines", "loyalty_lines"))


def _item_partial(cmap: ClusterMap) -> Callable[[DataFrame], DataFrame]:
    def reduce(batch: DataFrame) -> DataFrame:
        lines = attach_cluster(batch.withColumnRenamed("tpnd", "item_id"), cmap)
        discounted = F.coalesce(nan_to_null("discount_amt") > 0.0, F.lit(False)).cast("long")
        return (lines.groupBy("item_id", "store_cluster_id")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count("transaction_uid").alias("uid_lines"),
                     F.sum(discounted).alias("discounted_lines"),
                     F.sum(is_loyalty("cc_flag").cast("long")).alias("loyalty_lines")))
    return reduce


def item_cluster_result(spark: SparkSession, output: str) -> DataFrame:
    """Fold the partials into purchase signals per item and cluster."""
    agg = read_summary(spark, output, ITEM_TOTALS)
    return agg.select("item_id", "store_cluster_id", F.col("uid_lines").alias("purchase_freq"),
                      (F.col("discounted_lines") / F.col("lines")).alias("discount_rate"),
                      (F.col("loyalty_lines") / F.col("lines")).alias("loyalty_share"))


def run_item_cluster_signals(spark: SparkSession, stream: DataFrame, cmap: ClusterMap,
                             paths: StreamPaths) -> DataFrame:
    run_to_completion(stream, paths, partial_writer(paths.output, ITEM_TOTALS, _item_partial(cmap)))
    return item_cluster_result(spark, paths.output)


def item_cluster_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase signals per item and saved store cluster, kept current."""
    cmap = load_cluster_map(spark, table_path(tables_dir, SEGMENTS))
    paths = StreamPaths.under(new_work_dir(spark, "stream-item-cluster"))
    stream = table_stream(spark, tables_dir)
    return run_item_cluster_signals(spark, stream, cmap, paths)


# ---------------------------------------------------------------- dedup


def run_dedup(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append each distinct line once to a Parquet sink; returns the sink's rows."""
    distinct = stream.select(*TXN_LINE_COLUMNS).dropDuplicates(TXN_LINE_COLUMNS)
    run_to_completion(distinct, paths)
    return spark.read.schema(TXN_DDL).parquet(paths.output)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction line once, however often and however far apart it was sent."""
    paths = StreamPaths.under(new_work_dir(spark, "stream-dedup"))
    return run_dedup(spark, table_stream(spark, tables_dir), paths)


# ------------------------------------------------------ store-day spend

DAY_TOTALS = Summary("store_id bigint, day date, lines bigint, spend double, loyalty_lines bigint",
                     keys=("store_id", "day"), values=("lines", "spend", "loyalty_lines"))
DAY_BASKETS = Summary("store_id bigint, day date, transaction_uid string",
                      keys=("store_id", "day", "transaction_uid"))


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def _day_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both summaries read the batch from its files: kept in memory, it would take many times their size.
        lines = batch.where(F.col("store_id").isNotNull()).withColumn("day", utc_day("txn_ts"))
        totals = (lines.groupBy("store_id", "day")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum(nan_to_null("total_net_spend_amt")).alias("spend"),
                       F.sum(is_loyalty("cc_flag").cast("long")).alias("loyalty_lines")))
        add_batch(f"{output}/sums", DAY_TOTALS, totals, batch_id)
        baskets = DAY_BASKETS.fold(lines.where(F.col("transaction_uid").isNotNull()))
        add_batch(f"{output}/baskets", DAY_BASKETS, baskets, batch_id)
    return write


def store_day_result(spark: SparkSession, output: str) -> DataFrame:
    """Fold the partials into lines, spend, loyalty lines and baskets per store and day."""
    sums = (read_summary(spark, f"{output}/sums", DAY_TOTALS)
            .withColumn("spend", F.coalesce("spend", F.lit(0.0))))
    baskets = (read_summary(spark, f"{output}/baskets", DAY_BASKETS)
               .groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("baskets")))
    return (sums.join(baskets, ["store_id", "day"], "left")
            .select("store_id", "day", "lines", "spend", "loyalty_lines",
                    F.coalesce("baskets", F.lit(0)).cast("long").alias("baskets")))


def run_store_day_spend(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    run_to_completion(stream, paths, _day_writer(paths.output))
    return store_day_result(spark, paths.output)


def store_day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lines, spend, loyalty lines and baskets per store, late lines included."""
    paths = StreamPaths.under(new_work_dir(spark, "stream-store-day"))
    return run_store_day_spend(spark, table_stream(spark, tables_dir), paths)


# ----------------------------------------------------- velocity triggers

ITEM_BASKETS = Summary("store_id bigint, item_id string, day date, transaction_uid string",
                       keys=("store_id", "item_id", "day", "transaction_uid"))
# An item is selling faster when a week brings this many baskets, and this many times the week before.
MIN_WEEK_BASKETS = 10
VELOCITY_FACTOR = 2.0


def _item_baskets(batch: DataFrame) -> DataFrame:
    known = batch.where(F.col("store_id").isNotNull() & F.col("transaction_uid").isNotNull()
                        & F.col("tpnd").isNotNull() & F.col("txn_ts").isNotNull())
    return ITEM_BASKETS.fold(known.withColumnRenamed("tpnd", "item_id").withColumn("day", utc_day("txn_ts")))


def velocity_trigger_result(spark: SparkSession, output: str, min_baskets: int = MIN_WEEK_BASKETS,
                            factor: float = VELOCITY_FACTOR) -> DataFrame:
    """Days on which an item's baskets of seven days reach ``factor`` times those of the seven days before.

    An item gives signals once its first basket in the store is 13 days back, so
    that new items don't. A lower bound of baskets leaves out
    items that sell rarely.
    """
    daily = (read_summary(spark, output, ITEM_BASKETS).groupBy("store_id", "item_id", "day")
             .agg(F.count(F.lit(1)).alias("_baskets")))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    history = Window.partitionBy("store_id", "item_id").orderBy(number)
    week = F.sum("_baskets").over(history.rangeBetween(-6, 0))
    earlier = F.coalesce(F.sum("_baskets").over(history.rangeBetween(-13, -7)), F.lit(0))
    first = F.min("day").over(history)
    return (daily.select("store_id", "item_id", "day", week.alias("week_baskets"), earlier.alias("earlier_baskets"),
                         F.datediff("day", first).alias("_known_days"))
            .where((F.col("week_baskets") >= min_baskets) & (F.col("_known_days") >= 13)
                   & (F.col("week_baskets") >= F.col("earlier_baskets") * factor))
            .drop("_known_days"))


def run_velocity_triggers(spark: SparkSession, stream: DataFrame, paths: StreamPaths) -> DataFrame:
    run_to_completion(stream, paths, partial_writer(paths.output, ITEM_BASKETS, _item_baskets))
    return velocity_trigger_result(spark, paths.output)


def velocity_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that suddenly sell faster in a store, by day; repeated and late lines are taken into account."""
    paths = StreamPaths.under(new_work_dir(spark, "stream-velocity"))
    return run_velocity_triggers(spark, table_stream(spark, tables_dir), paths)


# ----------------------------------------------------------- late lines

LATE_DDL = ("tpnd string, store_id bigint, transaction_uid string, txn_ts timestamp, "
            "newest_seen_ts timestamp, lateness_seconds double")
NEWEST_LINES = Summary("store_id bigint, newest timestamp", keys=("store_id",), values=("newest",), merge=F.max)

# Rows of a file that are put in order together; each stretch then counts as one newest time per store.
STRETCH_ROWS = 100_000


def late_in_batch(lines: DataFrame, newest_before: DataFrame, allowed_seconds: float,
                  stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Lines of a batch that came after a line of their store newer by more than the allowance.

    ``newest_before`` has the newest line time per store over earlier batches.
    Lines without a store or a time are never late.
    """
    stretch = ["store_id", "delivered", "file", "stretch"]
    placed = (lines.where(F.col("store_id").isNotNull() & F.col("txn_ts").isNotNull())
              .select("tpnd", "store_id", "transaction_uid", "txn_ts", "arrival.*")
              .withColumn("stretch", F.floor(F.col("row") / stretch_rows)))
    in_order = (Window.partitionBy("store_id").orderBy("delivered", "file", "stretch")
                .rowsBetween(Window.unboundedPreceding, -1))
    ahead = (placed.groupBy(*stretch).agg(F.max("txn_ts").alias("_newest"))
             .withColumn("_ahead", F.max("_newest").over(in_order))
             .join(newest_before, "store_id", "left")
             .select(*stretch, F.greatest("_ahead", "newest").alias("_ahead")))
    within = Window.partitionBy(*stretch).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (F.unix_micros("newest_seen_ts") - F.unix_micros("txn_ts")) / 1e6
    return (placed.withColumn("_within", F.max("txn_ts").over(within))
            .join(ahead, stretch)
            .withColumn("newest_seen_ts", F.greatest("_within", "_ahead"))
            .withColumn("lateness_seconds", seconds)
            .where(F.col("lateness_seconds") > allowed_seconds)
            .select("tpnd", "store_id", "transaction_uid", "txn_ts", "newest_seen_ts", "lateness_seconds"))


def _late_writer(output: str, allowed_seconds: float) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        newest_before = read_summary(batch.sparkSession, f"{output}/newest", NEWEST_LINES, before=batch_id)
        late = late_in_batch(batch, newest_before, allowed_seconds)
        late.write.mode("overwrite").parquet(f"{output}/late/batch={batch_id}")
        newest = (batch.where(F.col("store_id").isNotNull())
                  .groupBy("store_id").agg(F.max("txn_ts").alias("newest")))
        add_batch(f"{output}/newest", NEWEST_LINES, newest, batch_id)
    return write


def run_late_lines(spark: SparkSession, stream: DataFrame, paths: StreamPaths,
                   allowed_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Write lines older than their store's newest line by more than the allowance."""
    run_to_completion(stream, paths, _late_writer(paths.output, allowed_seconds))
    if not finished_folders(spark, f"{paths.output}/newest"):
        return spark.createDataFrame([], LATE_DDL)
    return spark.read.schema(LATE_DDL).parquet(f"{paths.output}/late").drop("batch")


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than an hour behind newer lines of the same store."""
    paths = StreamPaths.under(new_work_dir(spark, "stream-late-lines"))
    stream = table_stream(spark, tables_dir)
    return run_late_lines(spark, stream, paths)
