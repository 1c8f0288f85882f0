"""ledgerlens: sales dashboard analytics as Spark DataFrame jobs.

The library turns a folder of Parquet sales drops into the figures a sales
dashboard shows: a trailing six-month window, period-over-period KPIs,
gap-filled daily, weekly and monthly trends, top-N distributions with an
``Other`` group, master and drill-down tables, searchable filter values, and
bulk, audit and streaming variants of them. Every function takes and returns
Spark DataFrames and runs on Spark's built-in functions.
"""

from ledgerlens.model import (
    DIMENSIONS,
    MEASURES,
    METRICS,
    NO_FILTERS,
    DateFilter,
    Filters,
)
from ledgerlens.sources.sales import SalesWindow, load_window, scan_sales, window_bounds

__all__ = [
    "DIMENSIONS",
    "MEASURES",
    "METRICS",
    "NO_FILTERS",
    "DateFilter",
    "Filters",
    "SalesWindow",
    "load_window",
    "scan_sales",
    "window_bounds",
]
