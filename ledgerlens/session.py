"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder.

Jobs that must write (a de-duplicated table, a JSON export, streaming state)
take their folder from the session's ``spark.checkpoint.dir``, the shared
folder every executor can reach, so a lost executor never takes a job's
output with it.
"""

from __future__ import annotations

import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``materialize`` wrote in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(found) if found else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root; a new one unless ``run`` is given."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", job, run or uuid.uuid4().hex)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes ``df`` only once
    (a reliable RDD checkpoint recomputes its input to write it), and the
    table lives in the shared folder, so losing an executor loses nothing.
    Shuffle files of the write go with its end, not with the driver's next
    garbage collection.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def stands_for(result: DataFrame, table: DataFrame) -> DataFrame:
    """``result``, of which ``discard`` removes what ``materialize`` wrote for ``table``."""
    path = _written.pop(table, None)
    if path is not None:
        _written[result] = path
    return result


def discard(*tables: DataFrame) -> None:
    """Remove what ``materialize`` wrote for these very tables; nothing may read them any more. Others are left alone."""
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            jvm, conf = table.sparkSession._jvm, table.sparkSession._jsc.hadoopConfiguration()
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
