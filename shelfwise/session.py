"""Where jobs may write: the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage that survives the
loss of any executor; checkpoints and job outputs go there. Only a local
session (driver and executors in one process) may go without: it gets a fresh
local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one for a local session without one.

    Raises ``ValueError`` when a cluster session names none: executors would
    each write to their own disk and later reads would miss rows.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-checkpoints-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/shelfwise/{name}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Tables that one run of a job writes as Parquet and removes after their last use.

    ``save`` cuts lineage: the input is computed once, later readers share the
    files, and a lost executor does not recompute it. ``finish`` writes the
    job's result and removes the tables saved before it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._job = job
        self._paths: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self._spark, f"{self._job}-{name}")
        df.write.parquet(path)
        self._paths.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Remove the folders this object wrote."""
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        while self._paths:
            path = hadoop(self._paths.pop())
            path.getFileSystem(conf).delete(path, True)

    def finish(self, result: DataFrame) -> DataFrame:
        done = WorkTables(self._spark, self._job).save(result, "result")
        self.drop()
        return done
