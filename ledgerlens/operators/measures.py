"""Aggregates of the four sale measures.

The tables report revenue, profit and quantity as sums and margin as the
*average* of the stored row margin. Trends, distributions and rankings sum
whichever column the metric names, margin included (a sum of rates, kept
because the dashboard shows it that way).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def measure_aggs(condition: Column | None = None, suffix: str = "") -> list[Column]:
    """``revenue, profit, margin, qty`` aggregates, optionally over rows meeting ``condition``.

    Each is null when all of its inputs are null. With a condition the rows
    that fail it contribute nulls (``when`` without ``otherwise``), so one pass
    can compute several periods side by side.
    """

    def pick(name: str) -> Column:
        c = F.col(name)
        return c if condition is None else F.when(condition, c)

    return [
        F.sum(pick("amount_usd")).alias("revenue" + suffix),
        F.sum(pick("profit_usd")).alias("profit" + suffix),
        F.avg(pick("margin_pct")).alias("margin" + suffix),
        F.sum(pick("qty")).alias("qty" + suffix),
    ]


TABLE_COLUMNS = ("name", "revenue", "profit", "margin", "qty")


def table_order() -> list[Column]:
    """Revenue descending with nulls last, ties by name ascending with nulls last."""
    return [F.col("revenue").desc_nulls_last(), F.col("name").asc_nulls_last()]
