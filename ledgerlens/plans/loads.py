"""Audits of how drop files move the figures: anchors per file, load counts, copies, restatements.

Drop files land over time, some late and some re-delivered. These plans
answer when the reporting window moved, what each file contributed, which
rows are re-landed copies and how much shown figures changed afterwards.
They aggregate to file- or day-level first, so every window or join after
the first shuffle runs on metadata-sized tables (files, landing days), not
on sale rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import kpi_growth
from ledgerlens.model import SALES_COLUMNS
from ledgerlens.plans.reports import KPI_SPLIT_MONTHS, master_table
from ledgerlens.sources.sales import WINDOW_MONTHS, sale_day, window_bounds, window_of


def ntz_literal(ts: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone, as ``landed_at`` is stored."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def anchor_after_each_drop(raw: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per drop file: its landing time, rows, and the anchor and window once it is present.

    Files that land at the same instant count together. The running maximum
    runs over one row per file.
    """
    files = raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(sale_day("date")).alias("_latest"),
    )
    upto = Window.orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    anchored = files.withColumn("anchor", F.max("_latest").over(upto))
    return anchored.select(
        "source_file",
        "landed_at",
        "rows",
        "anchor",
        F.add_months("anchor", -months).alias("window_start"),
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def load_audit(raw: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per drop file: all rows, rows without a date, rows before the window, rows in it, and missing measures.

    The window comes from all files, as every report sees it.
    """
    start, end = window_bounds(raw, months)
    d = sale_day("date")
    if end is None:
        inside = F.lit(True)
        before = F.lit(False)
    else:
        inside = d.between(F.lit(start), F.lit(end))
        before = d < F.lit(start)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(d.isNull()).alias("null_date"),
        _count_if(before).alias("before_window"),
        _count_if(inside).alias("in_window"),
        _count_if(inside & F.col("amount_usd").isNull()).alias("null_amount"),
        _count_if(inside & F.col("profit_usd").isNull()).alias("null_profit"),
    )


def drop_relanded_copies(raw: DataFrame) -> DataFrame:
    """Rows of the earliest delivery of each distinct sale; later re-deliveries are dropped.

    Rows are grouped on all fourteen sales columns (nulls equal to nulls).
    Repeats within the earliest file stay, since they cannot be told from
    genuine repeat sales.
    """
    first = F.min("landed_at").over(Window.partitionBy(*SALES_COLUMNS))
    return raw.withColumn("_first", first).where(F.col("landed_at") == F.col("_first")).drop("_first")


def late_arrival_restatements(raw: DataFrame) -> DataFrame:
    """Per day and category with late rows: revenue first shown, final revenue and late row count.

    Rows are first summed per day, category and landing time, which cuts the
    data to one row per file and group before the final aggregate.
    """
    day = sale_day("date")
    per_landing = (
        raw.where(F.col("date").isNotNull())
        .groupBy(day.alias("day"), "category", "landed_at")
        .agg(F.sum("amount_usd").alias("revenue"), F.count(F.lit(1)).alias("n"))
    )
    first = F.min_by(F.struct("revenue", "n"), "landed_at")
    groups = per_landing.groupBy("day", "category").agg(
        F.min("landed_at").alias("first_landed_at"),
        first.alias("_first"),
        F.sum("revenue").alias("final_revenue"),
        F.sum("n").alias("_all"),
    )
    out = groups.select(
        "day",
        "category",
        "first_landed_at",
        F.col("_first.revenue").alias("first_revenue"),
        "final_revenue",
        (F.col("_all") - F.col("_first.n")).cast("bigint").alias("late_rows"),
    )
    return out.where(F.col("late_rows") > 0)


def kpi_history_by_landing_day(
    raw: DataFrame, months: int = WINDOW_MONTHS, split_months: int = KPI_SPLIT_MONTHS
) -> DataFrame:
    """The revenue KPI as shown after each landing day's drops.

    Sales are first summed per landing day and sale day (a table bounded by
    the calendar, not by the row count). Each landing day then gets its anchor
    from a running maximum, its window days by exploding a date sequence, and
    its sums by an equi-join on the sale day restricted to earlier landings.
    """
    per_day = (
        raw.groupBy(F.to_date("landed_at").alias("landing_day"), sale_day("date").alias("d"))
        .agg(F.sum("amount_usd").alias("revenue"))
    )
    landings = per_day.groupBy("landing_day").agg(F.max("d").alias("_latest"))
    upto = Window.orderBy("landing_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    anchors = landings.select("landing_day", F.max("_latest").over(upto).alias("anchor"))
    split = F.add_months("anchor", -split_months)
    days = anchors.select(
        F.col("landing_day").alias("shown_on"),
        "anchor",
        split.alias("split"),
        F.explode(F.sequence(F.add_months("anchor", -months), F.col("anchor"))).alias("d"),
    )
    seen = per_day.where(F.col("d").isNotNull()).select(
        F.col("landing_day").alias("seen_on"), "d", "revenue"
    )
    joined = days.join(seen, "d").where(F.col("seen_on") <= F.col("shown_on"))
    sums = joined.groupBy("shown_on").agg(
        F.sum(F.when(F.col("d") > F.col("split"), F.col("revenue"))).alias("value"),
        F.sum(F.when(F.col("d") <= F.col("split"), F.col("revenue"))).alias("prev"),
    )
    out = anchors.join(sums, anchors["landing_day"] == sums["shown_on"], "left")
    value = F.coalesce(F.col("value"), F.lit(0.0))
    prev = F.coalesce(F.col("prev"), F.lit(0.0))
    return out.select(
        "landing_day",
        "anchor",
        value.alias("value"),
        prev.alias("prev"),
        kpi_growth(value, prev).alias("growth"),
    )


def refresh_master(raw: DataFrame, as_of: dt.datetime | None = None, dimension: str = "category") -> DataFrame:
    """The master table recomputed from the files landed by ``as_of``, with the anchor it used.

    Rows of files landed later are left out before the anchor is taken, so
    nothing from them can affect any value.
    """
    present = raw if as_of is None else raw.where(F.col("landed_at") <= ntz_literal(as_of))
    window = window_of(present)
    table = master_table(window, dimension)
    return table.select(
        "*",
        F.lit(window.end).cast("date").alias("anchor"),
        F.lit(window.start).cast("date").alias("window_start"),
    )
