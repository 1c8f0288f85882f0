"""A stored register of landed drop files, so that the window is known without reading the sales history.

Each landed file is read once, when it lands, and leaves one row: when it
landed, how many rows it has and the dates they span. The reporting window
follows from the latest date in the register, and a file is needed only if its
own latest date reaches into the window.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.sales import WINDOW_MONTHS, SalesWindow, conform_sales, sale_day, trailing_window
from ledgerlens.streaming.drops import FILES_TOGETHER, drop_stream
from ledgerlens.streaming.state import hadoop_path


def file_register_stream(spark: SparkSession, source: str, folder: str, files_per_trigger: int = FILES_TOGETHER) -> StreamingQuery:
    """Start the stream that adds every file landing under ``source`` to the register under ``folder``.

    A micro-batch writes the rows of its own files to a place of its own, so one
    that is run again after a failure replaces its rows and repeats none.
    """

    def register(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("path", "source_file").agg(
            F.max("landed_at").alias("landed_at"), F.count("*").alias("rows"), F.min(sale_day()).alias("first_date"), F.max(sale_day()).alias("last_date")
        )
        files.coalesce(1).write.mode("overwrite").parquet(f"{folder}/files/batch={batch_id}")

    landed = drop_stream(spark, source, files_per_trigger).withColumn("path", F.input_file_name())
    return landed.writeStream.foreachBatch(register).option("checkpointLocation", f"{folder}/checkpoint").start()


def _registered(spark: SparkSession, folder: str) -> DataFrame | None:
    fs, path, _ = hadoop_path(spark, f"{folder}/files")
    return spark.read.parquet(f"{folder}/files").drop("batch") if fs.exists(path) else None


def read_file_register(spark: SparkSession, folder: str, months: int = WINDOW_MONTHS) -> DataFrame | None:
    """One row for each landed drop file: ``source_file, landed_at, rows, first_date, last_date, needed``; ``None`` before the first.

    ``needed`` tells whether the window of all files landed so far has a row of
    the file. Without any dated row the window is the whole table.
    """
    files = _registered(spark, folder)
    if files is None:
        return None
    whole = files.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    end = files.agg(F.max("last_date")).first()[0]
    needed = F.lit(True) if end is None else F.coalesce(F.col("last_date") >= F.add_months(F.lit(end), -months), F.lit(False))
    return whole.withColumn("needed", needed)


def load_registered_window(spark: SparkSession, folder: str, months: int = WINDOW_MONTHS) -> SalesWindow | None:
    """The reporting window of all registered files, reading only the files that it needs; ``None`` before the first."""
    files = _registered(spark, folder)
    if files is None:
        return None
    start, end = files.agg(F.max("last_date").alias("end")).select(F.add_months("end", -months), "end").first()
    needed = files if end is None else files.where(F.col("last_date") >= F.lit(start))
    paths = [unquote(r.path) for r in needed.select("path").distinct().collect()]  # one for each drop file of the window
    rows = trailing_window(conform_sales(spark.read.parquet(*paths)), start, end)
    return SalesWindow(rows=rows, start=start, end=end, months=months)
