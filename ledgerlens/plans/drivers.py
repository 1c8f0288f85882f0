"""What moved revenue between the two periods of the headline comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.reports import KPI_SPLIT_MONTHS
from ledgerlens.sources.sales import SalesWindow


def _total(amount: Column, where: Column) -> Column:
    return F.sum(F.when(where, amount))


def revenue_change_drivers(window: SalesWindow, split_months: int = KPI_SPLIT_MONTHS) -> DataFrame:
    """Per category, its revenue in both periods and the change split into volume, price, assortment and the rest.

    Items sold in both periods change by quantity at the old price and by price
    at the new quantity; items sold in one only count as assortment. Returns,
    samples and other lines without a positive amount and quantity are the rest.
    The four effects add up to the change.
    """
    now = F.col("date") > F.add_months(F.lit(window.end).cast("date"), -split_months)
    sold = (F.col("amount_usd") > 0) & (F.col("qty") > 0)
    sums = {"r1": ("amount_usd", now & sold), "q1": ("qty", now & sold), "r0": ("amount_usd", ~now & sold), "q0": ("qty", ~now & sold), "value": ("amount_usd", now), "prev": ("amount_usd", ~now)}
    items = window.rows.groupBy("category", "item_name").agg(*[_total(F.col(column), where).alias(name) for name, (column, where) in sums.items()])

    both = F.col("q1").isNotNull() & F.col("q0").isNotNull()
    old_price = F.col("r0") / F.col("q0")
    zero = F.lit(0.0)
    r1, r0, value, prev = (F.coalesce(c, zero) for c in ("r1", "r0", "value", "prev"))
    effects = {
        "value": value,
        "prev": prev,
        "volume_effect": F.when(both, (F.col("q1") - F.col("q0")) * old_price),
        "price_effect": F.when(both, F.col("r1") - F.col("q1") * old_price),
        "assortment_effect": F.when(~both, r1 - r0),
        "rest_effect": (value - r1) - (prev - r0),
    }
    return items.select("category", *[e.alias(n) for n, e in effects.items()]).groupBy("category").agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in effects])
