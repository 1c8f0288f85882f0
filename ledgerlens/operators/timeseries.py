"""Calendar buckets, the zero-filled series grid and bucket labels.

A trend is a dense grid: every bucket from the window's first to its last,
for every series, with 0 where no sale fell. The grid is built by exploding
a generated date sequence per series (at most a few hundred buckets times
N+1 series), then left-joined to the aggregated sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import check_interval

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}


def time_bucket(column: Column | str, interval: str) -> Column:
    """The day itself, the Monday of its week or the first day of its month."""
    check_interval(interval)
    c = F.col(column) if isinstance(column, str) else column
    if interval == "day":
        return c
    if interval == "week":
        return F.trunc(c, "week")
    return F.trunc(c, "month")


def calendar_sequence(start: dt.date | Column, end: dt.date | Column, interval: str) -> Column:
    """Array of every bucket from the bucket of ``start`` to the bucket of ``end``."""
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return F.sequence(time_bucket(s, interval), time_bucket(e, interval), F.expr(_STEP[interval]))


def bucket_label(bucket: Column | str, interval: str) -> Column:
    """``dd.MM`` for days, ``dd.MM-dd.MM`` (Monday to Sunday) for weeks, ``MMM yyyy`` for months."""
    check_interval(interval)
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    if interval == "day":
        return F.date_format(b, "dd.MM")
    if interval == "week":
        return F.concat(F.date_format(b, "dd.MM"), F.lit("-"), F.date_format(F.date_add(b, 6), "dd.MM"))
    return F.date_format(b, "MMM yyyy")


def interval_label(bucket: Column, interval: Column) -> Column:
    """:func:`bucket_label` with the interval taken from a column."""
    return (
        F.when(interval == "day", bucket_label(bucket, "day"))
        .when(interval == "week", bucket_label(bucket, "week"))
        .when(interval == "month", bucket_label(bucket, "month"))
    )


def interval_bucket(column: Column, interval: Column) -> Column:
    """:func:`time_bucket` with the interval taken from a column."""
    return (
        F.when(interval == "day", column)
        .when(interval == "week", F.trunc(column, "week"))
        .when(interval == "month", F.trunc(column, "month"))
    )


def interval_sequence(start: Column, end: Column, interval: Column) -> Column:
    """:func:`calendar_sequence` with the interval taken from a column."""
    return (
        F.when(interval == "day", calendar_sequence(start, end, "day"))
        .when(interval == "week", calendar_sequence(start, end, "week"))
        .when(interval == "month", calendar_sequence(start, end, "month"))
    )


def series_grid(series: DataFrame, start: dt.date, end: dt.date, interval: str) -> DataFrame:
    """Every bucket for every series: ``series`` rows each exploded over the calendar."""
    return series.withColumn("sort_key", F.explode(calendar_sequence(start, end, interval)))


def gap_fill(grid: DataFrame, sums: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Left-join the sums onto the grid; missing or null sums become 0."""
    joined = grid.join(sums, keys, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))
