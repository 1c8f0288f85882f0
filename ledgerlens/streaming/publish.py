"""Publishing the six-month window table as drop files land.

The in-window rows of the files that landed since the last micro-batch are
appended under ``rows/``, partitioned by sale day and micro-batch, and a one-row manifest snapshot records the
window and the last batch it covers. Readers take the newest manifest and
read only the day partitions inside its window and the batches it covers,
so a batch still being written is never seen. When the anchor moves, day
partitions that this stream wrote and that were out of the window before are
deleted: a reader of the manifest before the newest one still finds its files.
Days that an earlier run wrote are never read again, but they stay on disk;
``expired_days`` lists them for whoever owns the folder. The work per batch is
proportional to its files, not to the table. Files of a backlog are published
together, up to a thousand at once.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.model import ALL_COLUMNS
from ledgerlens.sources.sales import WINDOW_MONTHS, sale_day
from ledgerlens.streaming.drops import FILES_TOGETHER, drop_stream
from ledgerlens.streaming.state import VersionedTable, hadoop_path


def add_months(day: dt.date, months: int) -> dt.date:
    """Month arithmetic as Spark's ``add_months``: a day missing from the target month clamps to its end."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def publish_window_stream(
    spark: SparkSession, source: str, folder: str, files_per_trigger: int = FILES_TOGETHER, months: int = WINDOW_MONTHS
) -> StreamingQuery:
    """Start the stream that keeps ``folder`` holding the window of all files landed so far."""
    manifest = VersionedTable(spark, f"{folder}/manifest")
    rows_path = f"{folder}/rows"
    written_days: set = set()

    def apply(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("date", sale_day("date")).where(F.col("date").isNotNull())
        days = sorted(r[0] for r in dated.select("date").distinct().collect())
        prev = manifest.read(manifest.latest(before=batch_id))
        prev_start, prev_end = (None, None) if prev is None else prev.first()[:2]
        candidates = [d for d in (prev_end, days[-1] if days else None) if d is not None]
        if not candidates:
            return
        end = max(candidates)
        start = add_months(end, -months)
        (
            dated.where(F.col("date").between(F.lit(start), F.lit(end)))
            .withColumn("day", F.col("date"))
            .withColumn("batch", F.lit(batch_id))
            .hint("rebalance", F.col("day"))  # few files a day, and no day too large for a task
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(rows_path)
        )
        written_days.update(d for d in days if start <= d <= end)
        record = spark.createDataFrame([(start, end, batch_id)], "start_date date, end_date date, last_batch long")
        manifest.write(record.coalesce(1), batch_id)
        expired = start if prev is None else prev_start
        for d in sorted(x for x in written_days if x < expired):
            fs, p, _ = hadoop_path(spark, f"{rows_path}/day={d.isoformat()}")
            fs.delete(p, True)
            written_days.discard(d)

    return (
        drop_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The published window as of the newest complete manifest; ``None`` before the first file."""
    manifest = VersionedTable(spark, f"{folder}/manifest").read()
    if manifest is None:
        return None
    m = manifest.first()
    rows = spark.read.parquet(f"{folder}/rows")
    live = rows.where(F.col("day").between(F.lit(m["start_date"]), F.lit(m["end_date"])) & (F.col("batch") <= m["last_batch"]))
    return live.select(*ALL_COLUMNS)


def expired_days(spark: SparkSession, folder: str) -> list[str]:
    """The day folders on disk that lie before the published window, oldest first; nothing reads them any more."""
    manifest = VersionedTable(spark, f"{folder}/manifest").read()
    fs, rows, _ = hadoop_path(spark, f"{folder}/rows")
    if manifest is None or not fs.exists(rows):
        return []
    start = manifest.first()["start_date"].isoformat()
    days = [s.getPath() for s in fs.listStatus(rows) if s.getPath().getName().startswith("day=")]
    return sorted(p.toString() for p in days if p.getName()[len("day=") :] < start)
