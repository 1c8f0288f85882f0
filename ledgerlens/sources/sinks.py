"""Writing reports out for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_records(report: DataFrame, path: str) -> None:
    """Write ``report`` as JSON lines under ``path``, replacing what a previous run wrote there.

    Null values are written as JSON ``null`` rather than dropped, so a null
    group keeps its ``name`` key.
    """
    report.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The JSON records under ``path``, one row per record, as text in column ``record``."""
    return spark.read.text(path).where(F.length("value") > 0).select(F.col("value").alias("record"))
