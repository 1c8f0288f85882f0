"""One dashboard view: all seven tables under one filter set, from two scans.

The KPI cards, the three trends, the distribution and the master table all
derive from one aggregate of the filtered window per sale day and legend
member (the metric's sum plus additive partials of the four measures). That
aggregate is written once under the session's checkpoint folder, so the
six tables read it back instead of scanning the sales again. Only the drill-down
table, at item grain, needs its own scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import NO_FILTERS, Filters, check_dimension, metric_column
from ledgerlens.operators.filters import apply_filters
from ledgerlens.plans import reports
from ledgerlens.session import materialize
from ledgerlens.sources.sales import SalesWindow

INTERVALS = ("day", "week", "month")
DETAIL_ROWS = 100


def dashboard(
    window: SalesWindow,
    metric: str = "revenue",
    dimension: str = "category",
    top_n: int = 5,
    selected_group: str | None = None,
    filters: Filters | None = None,
    detail_rows: int = DETAIL_ROWS,
) -> dict[str, DataFrame]:
    """The seven tables of one view: ``kpi``, ``trend_day``, ``trend_week``, ``trend_month``,
    ``distribution``, ``master`` and ``detail``."""
    f = filters or NO_FILTERS
    m = metric_column(metric)
    d = check_dimension(dimension)
    rows = apply_filters(window.rows, f)
    daily = rows.groupBy(F.col("date"), F.col(d).alias("member")).agg(
        F.sum(F.col(m)).alias("value"), *reports.partial_sums()
    )
    daily = materialize(daily, "dashboard_daily_sums")
    sums = daily.select(F.col("date").alias("sort_key"), "member", "value")
    tables: dict[str, DataFrame] = {"kpi": reports.kpi_from_partials(daily, window, custom=f.date.is_active)}
    if window.has_anchor:
        top = reports.top_of(sums, top_n)
        for i in INTERVALS:
            tables[f"trend_{i}"] = reports.trend_from_sums(window, sums, top, top_n, i)
    else:
        for i in INTERVALS:
            tables[f"trend_{i}"] = reports.trend(window, metric, dimension, top_n, i, f)
    tables["distribution"] = reports.distribution_from_sums(sums.drop("sort_key"), top_n)
    tables["master"] = reports.master_from_partials(daily)
    tables["detail"] = reports.detail_table(window, dimension, selected_group, detail_rows, f)
    return tables


def stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """The tables in one long frame: ``table, record`` with each row as JSON (nulls kept)."""
    out = None
    for name, df in tables.items():
        part = df.select(
            F.lit(name).alias("table"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = part if out is None else out.unionByName(part)
    return out


FLAT_MEASURES = ("value", "prev", "growth", "revenue", "profit", "margin", "qty")


def flat(tables: dict[str, DataFrame]) -> DataFrame:
    """The tables in one frame of typed columns: ``part`` names the table, columns it lacks are null."""
    names = {"trend_day": "day", "trend_week": "week", "trend_month": "month"}
    out = None
    for table, df in tables.items():

        def first_of(*wanted: str, kind: str = "string", df: DataFrame = df) -> Column:
            found = next((F.col(c) for c in wanted if c in df.columns), F.lit(None))
            return found.cast(kind)

        part = df.select(
            F.lit(names.get(table, table)).alias("part"),
            first_of("sort_key", kind="date").alias("sort_key"),
            first_of("dimension_value", "metric", "name").alias("name"),
            first_of("current_period", "time_label").alias("label"),
            *(first_of(c, kind="double").alias(c) for c in FLAT_MEASURES),
        )
        out = part if out is None else out.unionByName(part)
    return out
