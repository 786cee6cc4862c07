"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are laid end to end,
each as long as its expected number of copies (target / words of the source);
one random offset per source shifts integer marks over that line, and a
document is emitted once for every mark it covers. Documents lie in order of
size, so neighbours stand in for each other and the words taken stay within
about one document's size of the target.

The order is made by a range shuffle on (source, size, id), so a source that
holds a third of all rows spreads over many tasks; only row counts per
partition are prefix-summed in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import row_hash, whole_text, word_count
from shelfwise.session import WorkTables

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17
# One row per source and partition that holds it; beyond this many the join shuffles.
OFFSET_BROADCAST_ROWS = 200_000


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``totals`` has one row (source, source_size) per source. Sources in code
    point order, null last, take ``weights`` in turn and split ``share`` times
    all words. No target exceeds ``max_repeats`` times its source; what is cut
    off goes to the others by weight, until none is above. Sources without
    words get 0.
    """
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # The fair level rises as the sources that fill up first (least cap per weight) drop out.
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.lit(float(share)) * F.sum("source_size").over(everyone)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    return (
        totals.select("source", "source_size", cap.alias("cap"),
                      F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("open_level", F.when(F.col("fills_at") > F.col("level"), F.col("level")))
        .withColumn("fair", F.max("open_level").over(everyone))
        .select("source", "source_size",
                F.least("cap", F.coalesce(F.col("weight") * F.col("fair"), F.col("cap"))).alias("target"))
    )


def mix(docs: DataFrame, size: Column, *, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Copies to take of each row: (row, size, source_size, target, copies).

    ``docs`` needs ``doc_id`` and ``source``; ``row`` holds all its columns as
    a struct, so their names cannot clash. Every row comes back, also with 0
    copies; equal rows are separate documents. A null source is a source of its
    own. The same rows give the same copies, however they are partitioned.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "mix")
    key = [F.col("source").asc_nulls_last(), "size", "doc_id", "tie"]
    # Row number in the partition and partition number: together the row's place in the order.
    placed = tables.save(
        docs.select(F.struct("*").alias("row"), "source", size.cast("long").alias("size"), "doc_id",
                    row_hash(docs).alias("tie"))
        .repartitionByRange(*key).sortWithinPartitions(*key)
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
        .select("row", "source", "size", "at", "part"), "placed")
    parts = placed.groupBy("source", "part").agg(
        F.count("*").alias("rows"), F.min("at").alias("first_at"), F.sum("size").alias("words"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.col("p.source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    plan = tables.save(
        parts.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select("p.source", "part", "source_size", "target",
                (F.col("rows_before") - F.col("first_at")).alias("shift"),
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                .otherwise(0.0).alias("rate"),
                offset.alias("offset")), "plan")
    side = F.broadcast(plan) if plan.count() <= OFFSET_BROADCAST_ROWS else plan
    place = F.col("at") + F.col("shift")
    marks = lambda n: F.floor(F.col("rate") * n + F.col("offset"))
    copies = marks(place + 1) - marks(place)
    return (
        placed.alias("d").join(side.alias("s"), (F.col("d.part") == F.col("s.part"))
                               & F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))
    )


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of every document, repeats counted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # Sizes first, so that the texts are read once and never shuffled.
    sizes = WorkTables(spark, "mix").save(
        docs.select("doc_id", "source", word_count(whole_text()).alias("size")), "sizes")
    return mix(sizes, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The training mix itself: each document's row repeated as often as it is taken."""
    taken = mix(docs, word_count(whole_text()))
    return (taken.filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))
