"""Reading the sales folder and fixing the trailing reporting window.

The dashboard reads every Parquet drop under one folder as a single flat
table and reports on the last ``months`` months before the latest sale date
(the *anchor*). The anchor is fixed once per load, before any user filter, so
every report of a load sees the same window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.model import ALL_COLUMNS, DIMENSIONS, LOAD_COLUMNS, MEASURES

WINDOW_MONTHS = 6

_DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
_NUMERIC_TYPES = (T.NumericType,)


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files under ``path`` at any depth, or ``path`` itself if it is a file.

    Folder names such as ``year=2025/month=08`` are not turned into columns:
    the drops carry every column they need, and partition inference would add
    columns the reports do not expect.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def conform_sales(raw: DataFrame) -> DataFrame:
    """Check the sales columns and give them the types the reports rely on.

    Dimensions become strings and measures doubles; ``date`` stays as stored
    (a timestamp in the drops). Missing or unusable columns raise ``ValueError``.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    missing = [c for c in ("date",) + DIMENSIONS + MEASURES if c not in fields]
    if missing:
        raise ValueError(f"sales table lacks columns {missing}")
    if not isinstance(fields["date"], _DATE_TYPES):
        raise ValueError(f"column 'date' has type {fields['date'].simpleString()}, not a date or timestamp")
    for m in MEASURES:
        if not isinstance(fields[m], _NUMERIC_TYPES):
            raise ValueError(f"measure {m!r} has type {fields[m].simpleString()}, not numeric")
    cols: list[Column] = [F.col("date")]
    cols += [F.col(d).cast("string").alias(d) for d in DIMENSIONS]
    cols += [F.col(m).cast("double").alias(m) for m in MEASURES]
    cols += [F.col(c) for c in LOAD_COLUMNS if c in fields]
    if isinstance(fields["date"], T.StringType):
        cols[0] = F.to_timestamp("date").alias("date")
    return raw.select(*cols)


def scan_sales(spark: SparkSession, path: str) -> DataFrame:
    """The raw sales table: every Parquet drop under ``path``, columns checked."""
    return conform_sales(read_parquet_tree(spark, path))


def sale_day(column: str = "date") -> Column:
    """The calendar date of a sale, whatever the stored type."""
    return F.to_date(F.col(column))


def bounds_frame(raw: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """One row ``start_date, end_date``: the window counted back from the latest date.

    The maximum is taken on the stored column and only then turned into a
    date (the two commute), so Parquet footers can answer it. Both values are
    null when no row has a date.
    """
    end = F.to_date(F.max(F.col("date"))).alias("end_date")
    return raw.agg(end).select(F.add_months("end_date", -months).alias("start_date"), "end_date")


@dataclass(frozen=True)
class SalesWindow:
    """The rows every report reads, with the window's bounds.

    ``rows`` holds the sixteen columns with ``date`` as a calendar date,
    restricted to ``start <= date <= end``. Both bounds are ``None`` when the
    table has no dated row, and then ``rows`` is the whole table.
    """

    rows: DataFrame
    start: dt.date | None
    end: dt.date | None
    months: int = WINDOW_MONTHS

    @property
    def has_anchor(self) -> bool:
        return self.end is not None


def window_bounds(raw: DataFrame, months: int = WINDOW_MONTHS) -> tuple[dt.date | None, dt.date | None]:
    """Collect the window's ``(start, end)``; one small aggregate job."""
    row = bounds_frame(raw, months).first()
    if row is None:
        return None, None
    return row["start_date"], row["end_date"]


def trailing_window(
    raw: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
) -> DataFrame:
    """Rows whose calendar date lies in ``[start, end]``, ``date`` replaced by that date.

    With no anchor (no dated rows at all) every row is kept. The bounds are
    literals, so the test reaches the Parquet scan as a pushed filter.
    """
    day = sale_day("date")
    out = raw.withColumn("date", day)
    if end is None:
        return out
    return out.where(F.col("date").between(F.lit(start), F.lit(end)))


def load_window(spark: SparkSession, path: str, months: int = WINDOW_MONTHS) -> SalesWindow:
    """Read the sales folder afresh and fix the trailing window from the data present.

    A new read lists the folder again, so files added since the last load move
    the anchor. Nothing is cached between loads.
    """
    raw = scan_sales(spark, path)
    return window_of(raw, months)


def window_of(raw: DataFrame, months: int = WINDOW_MONTHS) -> SalesWindow:
    """The :class:`SalesWindow` of an already loaded raw table."""
    start, end = window_bounds(raw, months)
    rows = trailing_window(raw, start, end).select(*present_columns(raw))
    return SalesWindow(rows=rows, start=start, end=end, months=months)


def present_columns(raw: DataFrame) -> list[str]:
    """The sixteen table columns that ``raw`` has, in table order."""
    names = set(raw.columns)
    return [c for c in ALL_COLUMNS if c in names]
