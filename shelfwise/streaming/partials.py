"""Running summaries of a stream, kept as mergeable partial results per batch.

Each micro-batch leaves one small table of partial results per key. Ten of
them in a row are merged into one, ten merged ones again, and so on, so a
reader folds a few dozen tables after thousands of batches, not thousands.

A table's folder is named by its level and its first batch, and Spark's
checkpoint fixes which input belongs to which batch id. A batch that is
replayed after a stop therefore rewrites the same tables and nothing counts
twice. Merged tables never replace the ones they were made from: if a stop
leaves a merge unfinished, readers use its parts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables merged into one of the next level.
FAN_IN = 10


@dataclass(frozen=True)
class Summary:
    """Partial results per key: how they are stored and how two of them merge.

    ``values`` are merged with ``merge`` (sums unless stated). Without values
    the summary is the set of its keys.
    """

    schema: str
    keys: tuple[str, ...]
    values: tuple[str, ...] = ()
    merge: Callable[[str], Column] = F.sum

    def fold(self, partials: DataFrame) -> DataFrame:
        """One row per key."""
        if not self.values:
            return partials.select(*self.keys).distinct()
        return partials.groupBy(*self.keys).agg(*[self.merge(v).alias(v) for v in self.values])


def _folder(root: str, level: int, first: int) -> str:
    return f"{root}/level-{level}/{first}"


def finished_folders(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The fewest finished tables that cover every batch, or every batch earlier than ``before``.

    Found by asking for the next table in line, largest first, so the number
    of requests follows the tables in use and not the batches written.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def usable(level: int, first: int) -> bool:
        return ((before is None or first + FAN_IN ** level <= before)
                and files.exists(hadoop(f"{_folder(root, level, first)}/_SUCCESS")))

    level, first, found = 0, 0, []
    while usable(level + 1, 0):
        level += 1
    while level >= 0:
        if usable(level, first):
            found.append(_folder(root, level, first))
            first += FAN_IN ** level
        else:
            level -= 1
    return found


def read_summary(spark: SparkSession, root: str, summary: Summary, before: int | None = None) -> DataFrame:
    """One row per key over all batches, or over those earlier than ``before``; empty without any."""
    folders = finished_folders(spark, root, before)
    if not folders:
        return spark.createDataFrame([], summary.schema)
    return summary.fold(spark.read.schema(summary.schema).parquet(*folders))


def add_batch(root: str, summary: Summary, partial: DataFrame, batch_id: int) -> None:
    """Store the partial results of a batch and merge every run of tables that it completes."""
    spark = partial.sparkSession
    partial.write.mode("overwrite").parquet(_folder(root, 0, batch_id))
    level, end = 1, batch_id + 1
    while end % FAN_IN ** level == 0:
        step = FAN_IN ** (level - 1)
        parts = [_folder(root, level - 1, first) for first in range(end - FAN_IN * step, end, step)]
        merged = summary.fold(spark.read.schema(summary.schema).parquet(*parts))
        merged.write.mode("overwrite").parquet(_folder(root, level, end - FAN_IN * step))
        level += 1
