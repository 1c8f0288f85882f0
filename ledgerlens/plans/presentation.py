"""What the dashboard computes on top of the reports: card margin, shares, legend, growth, labels.

These plans take a report's output (a handful of rows to a few thousand)
and add the arithmetic the charts and cards show. They never touch raw
sales rows, so their windows and single-row aggregates stay cheap at any
table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import (
    compact_number,
    growth_direction,
    growth_flagged,
    margin_growth,
    percent_text,
    quantity_text,
    weighted_margin,
)
from ledgerlens.operators.windows import (
    bucket_totals,
    legend_rank,
    percent_of_max,
    series_growth,
    share_of_total,
    total_growth,
)


def kpi_card_margin(kpi: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Weighted margin ``100 * profit / revenue`` of both periods and its growth on ``|prev|``.

    ``kpi`` holds the revenue and profit rows of a KPI report (``metric,
    value, prev``); ``keys`` names columns that tell several reports apart.
    """

    def pick(metric: str, column: str):
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    sums = kpi.groupBy(*keys).agg(
        pick("revenue", "value").alias("rv"),
        pick("profit", "value").alias("pv"),
        pick("revenue", "prev").alias("rp"),
        pick("profit", "prev").alias("pp"),
    )
    margins = sums.select(
        *keys,
        weighted_margin("pv", "rv").alias("value"),
        weighted_margin(F.coalesce(F.col("pp"), F.lit(0.0)), F.coalesce(F.col("rp"), F.lit(0.0))).alias("prev"),
    )
    return margins.withColumn("growth", margin_growth("value", "prev"))


def distribution_shares(dist: DataFrame) -> DataFrame:
    """Each row's share of the total and its size relative to the largest row."""
    return percent_of_max(share_of_total(dist)).select("dimension_value", "value", "share", "pct_of_max")


def legend_order(dist: DataFrame, top_n: int) -> DataFrame:
    """Ranked members first, ``Other`` always last and once."""
    return legend_rank(dist, top_n)


def trend_wide_growth(trend: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-bucket totals with overall and per-series growth against the preceding bucket."""
    with_totals = bucket_totals(trend, keys)
    grown = series_growth(total_growth(with_totals, keys), keys)
    return grown.select(
        *keys, "sort_key", "time_label", "dimension_value", "value", "total", "growth", "series_growth"
    )


def trend_growth_flags(wide: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per bucket: its growth, whether it reads up or down, and whether a badge shows."""
    buckets = wide.select(*keys, "sort_key", "growth").distinct()
    first = F.min("sort_key").over(Window.partitionBy(*keys)) == F.col("sort_key")
    return buckets.select(
        *keys,
        "sort_key",
        "growth",
        growth_direction("growth").alias("direction"),
        growth_flagged("growth", first).alias("flagged"),
    )


def compact_value_labels(table: DataFrame) -> DataFrame:
    """Short money labels of a table's revenue and profit."""
    return table.select(
        "name",
        compact_number("revenue").alias("revenue_label"),
        compact_number("profit").alias("profit_label"),
    )


def formatted_master_table(table: DataFrame) -> DataFrame:
    """Margin as a two-decimal percent and quantity as a grouped whole number."""
    return table.select(
        "name",
        percent_text("margin").alias("margin_text"),
        quantity_text("qty").alias("qty_text"),
    )
