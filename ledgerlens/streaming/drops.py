"""Keeping reports current as Parquet drop files land, with Structured Streaming.

The drop folder is read with the file source in the order the files landed.
A micro-batch takes whole files: the one that just landed, or many at once
when a backlog waits, so that catching up costs what the rows cost and not a
round of jobs for each file. Each file leaves its own sums per sale day and
category, which are then added to the state table. The daily totals, the
category master table, the KPI comparison and the daily trend are all read
back from such sums, as of the newest file or as of any earlier one, with the
anchor and window recomputed from them. Progress lives in the query's
checkpoint, so a restart resumes after the last committed file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.scalars import kpi_growth, period_label
from ledgerlens.plans import reports
from ledgerlens.sources.sales import SalesWindow, conform_sales, read_parquet_tree, sale_day
from ledgerlens.streaming.state import VersionedTable

STATE_KEYS = ("day", "category")
#: The most files that one micro-batch takes from a backlog.
FILES_TOGETHER = 1000


def drop_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_TOGETHER) -> DataFrame:
    """The drop folder as a stream: every Parquet file at any depth, at most ``files_per_trigger`` at a time."""
    schema = read_parquet_tree(spark, folder).schema
    raw = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )
    return conform_sales(raw)


def daily_partials(rows: DataFrame, *by: str) -> DataFrame:
    """Sums per sale day and category, and per value of ``by``, that merge by addition: the streaming state's rows."""
    return rows.groupBy(*by, sale_day("date").alias("day"), "category").agg(
        F.sum("amount_usd").alias("revenue"),
        F.sum("profit_usd").alias("profit"),
        F.sum("qty").alias("qty"),
        F.sum("margin_pct").alias("margin_sum"),
        F.count(F.col("margin_pct")).alias("margin_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    """Add partial sums of the same key; a sum stays null only when all its parts are null."""
    return parts.groupBy(*STATE_KEYS).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("qty").alias("qty"),
        F.sum("margin_sum").alias("margin_sum"),
        F.sum("margin_n").alias("margin_n"),
        F.sum("rows").alias("rows"),
    )


def daily_state_stream(
    spark: SparkSession, source: str, folder: str, files_per_trigger: int = FILES_TOGETHER
) -> StreamingQuery:
    """Start the stream that upserts each landed file's daily category sums into the state table."""
    state = VersionedTable(spark, f"{folder}/state")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        own = f"{folder}/files/batch={batch_id}"
        daily_partials(batch, "landed", "path").write.mode("overwrite").parquet(own)
        fresh = merge_partials(spark.read.parquet(own))
        prev_version = state.latest(before=batch_id)
        merged = fresh if prev_version is None else merge_partials(state.read(prev_version).unionByName(fresh))
        state.write(merged.coalesce(1), batch_id)

    landed = drop_stream(spark, source, files_per_trigger).select("*", F.col("_metadata.file_modification_time").alias("landed"), F.col("_metadata.file_path").alias("path"))
    return (
        landed.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .start()
    )


def read_daily_state(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    return VersionedTable(spark, f"{folder}/state").read(version)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in the state, in the order they landed: ``landed, path``."""
    return spark.read.parquet(f"{folder}/files").select("landed", "path").distinct().orderBy("landed", "path")


def read_state_after(spark: SparkSession, folder: str, landed: dt.datetime, path: str) -> DataFrame:
    """The state as it was once this file of ``landed_files`` was in, and none that landed later."""
    files = spark.read.parquet(f"{folder}/files")
    return merge_partials(files.where(F.struct("landed", "path") <= F.struct(F.lit(landed), F.lit(path))))


def state_window(state: DataFrame, months: int = 6) -> SalesWindow:
    """The window of the files landed so far, as rows of daily partial sums.

    The rows stand in for sale lines: ``amount_usd`` holds a day's summed
    revenue, so every additive report computed on them equals the report on
    the underlying lines.
    """
    bounds = state.agg(F.max("day").alias("end")).select(F.add_months("end", -months).alias("start"), "end").first()
    start, end = bounds["start"], bounds["end"]
    rows = state.withColumnRenamed("day", "date").withColumnRenamed("revenue", "amount_usd")
    if end is not None:
        rows = rows.where(F.col("date").between(F.lit(start), F.lit(end)))
    return SalesWindow(rows=rows, start=start, end=end, months=months)


def daily_totals(state: DataFrame) -> DataFrame:
    """Daily totals per category over the whole history, days without a date left out."""
    return state.where(F.col("day").isNotNull()).select(
        "day", "category", "revenue", "profit", "qty", F.col("rows").cast("bigint")
    )


def _margin(cond=None):
    s = F.col("margin_sum") if cond is None else F.when(cond, F.col("margin_sum"))
    n = F.col("margin_n") if cond is None else F.when(cond, F.col("margin_n"))
    return F.sum(s), F.sum(n)


def master_from_state(state: DataFrame) -> DataFrame:
    """The category master table of the files landed so far."""
    w = state_window(state)
    total, count = _margin()
    out = w.rows.groupBy(F.col("category").alias("name")).agg(
        F.sum("amount_usd").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.when(count > 0, total / count).alias("margin"),
        F.sum("qty").alias("qty"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("name").asc_nulls_last())


def kpi_from_state(state: DataFrame, split_months: int = 3) -> DataFrame:
    """The KPI comparison of the files landed so far, periods moving with the anchor."""
    w = state_window(state)
    anchor = F.lit(w.end).cast("date")
    split = F.add_months(anchor, -split_months)
    start = F.add_months(anchor, -w.months)
    d = F.col("date")
    periods = {"cur": (d > split) & (d <= anchor), "prev": (d >= start) & (d <= split)}
    aggs = []
    for tag, cond in periods.items():
        total, count = _margin(cond)
        aggs += [
            F.sum(F.when(cond, F.col("amount_usd"))).alias(f"revenue_{tag}"),
            F.sum(F.when(cond, F.col("profit"))).alias(f"profit_{tag}"),
            F.when(count > 0, total / count).alias(f"margin_{tag}"),
            F.sum(F.when(cond, F.col("qty"))).alias(f"qty_{tag}"),
        ]
    sums = w.rows.agg(*aggs)
    records = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.coalesce(F.col(f"{m}_cur"), F.lit(0.0)).alias("value"),
                F.coalesce(F.col(f"{m}_prev"), F.lit(0.0)).alias("prev"),
            )
            for m in ("revenue", "profit", "margin", "qty")
        ]
    )
    return sums.select(F.inline(records)).select(
        "metric",
        F.col("value").cast("double"),
        F.col("prev").cast("double"),
        kpi_growth("value", "prev").alias("growth"),
        period_label(split, anchor).alias("current_period"),
        period_label(start, split).alias("prev_period"),
    )


def trend_from_state(state: DataFrame, top_n: int = 5) -> DataFrame:
    """The daily top-N-plus-Other revenue chart by category of the files landed so far."""
    return reports.trend(state_window(state), "revenue", "category", top_n, "day")


def run_to_end(query: StreamingQuery) -> None:
    """Process every file present now, then stop the query."""
    query.processAllAvailable()
    query.stop()
