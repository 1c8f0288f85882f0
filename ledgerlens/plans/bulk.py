"""Precomputed report sets: every dimension, every metric or every member in one plan.

A dashboard that lets users switch legend, metric or drill-down group can
serve all choices from one table. Each plan here reads the window once,
tags rows with the choice they serve (an exploded array of at most nine
dimensions or four metrics) and aggregates all choices in the same shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import kpi_growth
from ledgerlens.model import DIMENSIONS, KPI_METRICS, METRICS, check_dimension
from ledgerlens.operators.measures import TABLE_COLUMNS, measure_aggs
from ledgerlens.operators.ranking import top_n_per_group
from ledgerlens.plans.keyed import (
    explode_dimensions,
    keyed_distribution,
    keyed_table,
    keyed_top_rows,
    keyed_trend,
    metric_sums,
    unpivot_metrics,
)
from ledgerlens.plans.reports import KPI_SPLIT_MONTHS, OPTIONS_LIMIT
from ledgerlens.sources.sales import SalesWindow

ALL_METRICS: tuple[str, ...] = tuple(METRICS)


def master_all_dimensions(window: SalesWindow, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The master table of every dimension: ``dimension, name`` and the four measures."""
    tagged = explode_dimensions(window.rows, dimensions, ["amount_usd", "profit_usd", "margin_pct", "qty"])
    out = keyed_table(tagged, ["dimension"], F.col("member"))
    return out.select("dimension", *TABLE_COLUMNS)


def distribution_all_dimensions(
    window: SalesWindow,
    dimensions: Sequence[str] = DIMENSIONS,
    metrics: Sequence[str] = ALL_METRICS,
    top_n: int = 5,
) -> DataFrame:
    """Top-N-plus-Other distributions for every dimension and metric pair."""
    tagged = explode_dimensions(window.rows, dimensions, ["amount_usd", "profit_usd", "margin_pct", "qty"])
    wide = tagged.groupBy("dimension", "member").agg(*metric_sums(metrics))
    sums = unpivot_metrics(wide, ["dimension", "member"], metrics)
    dist = keyed_distribution(sums, ["dimension", "metric"], top_n)
    return dist.select("dimension", "metric", "dimension_value", F.col("value").cast("double"))


def filter_options_all_dimensions(
    window: SalesWindow, dimensions: Sequence[str] = DIMENSIONS, limit: int = OPTIONS_LIMIT
) -> DataFrame:
    """The unsearched option list of every dimension: its first ``limit`` values ascending."""
    tagged = explode_dimensions(window.rows, dimensions, [])
    values = tagged.where(F.col("member").isNotNull()).select("dimension", F.col("member").alias("value")).distinct()
    first = top_n_per_group(values, ["dimension"], [F.col("value").asc()], limit)
    return first.select("dimension", "value")


def detail_per_group(window: SalesWindow, dimension: str, top_n: int = 10) -> DataFrame:
    """The top ``top_n`` items of every non-null member of ``dimension``."""
    d = check_dimension(dimension)
    rows = window.rows.where(F.col(d).isNotNull())
    table = keyed_table(rows, [d], F.col("item_name"))
    return keyed_top_rows(table, [d], top_n).select(d, *TABLE_COLUMNS)


def kpi_per_group(window: SalesWindow, dimension: str, split_months: int = KPI_SPLIT_MONTHS) -> DataFrame:
    """The KPI comparison of every non-null member of ``dimension``, as if filtered to it."""
    d = check_dimension(dimension)
    anchor = F.lit(window.end).cast("date")
    split = F.add_months(anchor, -split_months)
    start = F.add_months(anchor, -window.months)
    day = F.col("date")
    current = (day > split) & (day <= anchor)
    previous = (day >= start) & (day <= split)
    rows = window.rows.where(F.col(d).isNotNull())
    sums = rows.groupBy(d).agg(*measure_aggs(current, "_cur"), *measure_aggs(previous, "_prev"))
    records = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.coalesce(F.col(f"{name}_cur"), F.lit(0.0)).alias("value"),
                F.coalesce(F.col(f"{name}_prev"), F.lit(0.0)).alias("prev"),
            )
            for name, _ in KPI_METRICS
        ]
    )
    long = sums.select(d, F.inline(records))
    return long.select(d, "metric", "value", "prev", kpi_growth("value", "prev").alias("growth"))


def trend_all_metrics(
    window: SalesWindow,
    dimension: str = "category",
    metrics: Sequence[str] = ALL_METRICS,
    top_n: int = 5,
    interval: str = "week",
) -> DataFrame:
    """One trend per metric, members ranked per metric, from one aggregate."""
    d = check_dimension(dimension)
    wide = window.rows.groupBy(
        F.col("date").alias("sort_key"), F.col(d).alias("member")
    ).agg(*metric_sums(metrics))
    sums = unpivot_metrics(wide, ["sort_key", "member"], metrics)
    return keyed_trend(sums, ["metric"], top_n, interval, window.start, window.end)


def trend_all_dimensions(
    window: SalesWindow,
    metric: str = "revenue",
    dimensions: Sequence[str] = DIMENSIONS,
    top_n: int = 5,
    interval: str = "week",
) -> DataFrame:
    """One trend per dimension, members ranked per dimension, from one aggregate."""
    m = METRICS.get(metric, metric)
    tagged = explode_dimensions(window.rows, dimensions, ["date", m])
    sums = tagged.groupBy("dimension", F.col("date").alias("sort_key"), "member").agg(F.sum(m).alias("value"))
    return keyed_trend(sums, ["dimension"], top_n, interval, window.start, window.end)


def master_per_filter(window: SalesWindow, filter_dimension: str, dimension: str = "category") -> DataFrame:
    """The master table of ``dimension`` under each single-value filter on ``filter_dimension``.

    Rows whose filter value is null belong to no filter value.
    """
    f = check_dimension(filter_dimension)
    d = check_dimension(dimension)
    rows = window.rows.where(F.col(f).isNotNull())
    return keyed_table(rows, [f], F.col(d)).select(f, *TABLE_COLUMNS)
