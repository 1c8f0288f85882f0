"""Column expressions for growth rates, ratios, period labels and printed values.

All are native Spark expressions, so they run inside generated code next to
the aggregates that feed them. Divisions are guarded explicitly because ANSI
mode raises on division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def kpi_growth(cur: Column | str, prev: Column | str) -> Column:
    """``100 * (cur - prev) / prev``; 0 when ``prev`` is 0 or null.

    The divisor keeps its sign, so a loss shrinking towards zero reads as
    negative growth; that is the headline cards' rule.
    """
    c, p = _c(cur), _c(prev)
    return F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise(F.lit(100.0) * (c - p) / p)


def weighted_margin(profit: Column | str, revenue: Column | str) -> Column:
    """``100 * profit / revenue`` on sums; 0 unless revenue is positive."""
    pr, rv = _c(profit), _c(revenue)
    return F.when(rv > 0, F.lit(100.0) * pr / rv).otherwise(F.lit(0.0))


def margin_growth(cur: Column | str, prev: Column | str) -> Column:
    """``100 * (cur - prev) / |prev|``; 0 when ``prev`` is 0, so a loss turning to profit reads positive."""
    c, p = _c(cur), _c(prev)
    return F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise(F.lit(100.0) * (c - p) / F.abs(p))


def positive_growth(cur: Column | str, prev: Column | str) -> Column:
    """``100 * (cur - prev) / prev`` when ``prev > 0``, else 0 (also for a null ``prev``)."""
    c, p = _c(cur), _c(prev)
    return F.when(p > 0, F.lit(100.0) * (c - p) / p).otherwise(F.lit(0.0))


def month_label(day: Column) -> Column:
    """English ``MMM yyyy``, e.g. ``Aug 2025``."""
    return F.date_format(day, "MMM yyyy")


def period_label(first: Column, last: Column) -> Column:
    """``MMM yyyy - MMM yyyy`` of two days."""
    return F.concat_ws(" - ", month_label(first), month_label(last))


def _two_decimals(x: Column) -> Column:
    """A double printed with exactly two decimals, halves rounded away from zero."""
    cents = F.round(x.cast("decimal(38,10)"), 2).cast("double")
    return F.format_string("%.2f", cents)


def grouped_whole(x: Column) -> Column:
    """A whole number with ``,`` between groups of three digits and a leading ``-`` if negative."""
    return F.format_number(x.cast("decimal(38,10)"), 0)


def compact_number(value: Column | str, currency: str = "$") -> Column:
    """Short money label: ``$1.23M``, ``-$4.56K``, ``$999``; null reads ``$0``. Quantities take no ``currency``: ``4.56K``.

    The unit is chosen on the unrounded magnitude, so 999,999 reads
    ``$1000.00K``. Below a thousand the magnitude is rounded to a whole
    number, halves up, with ``,`` grouping (999.5 reads ``$1,000``). The sign
    is put before ``$`` whenever the value is negative, so -0.3 reads ``-$0``.
    """
    v = _c(value)
    a = F.abs(v)
    body = (
        F.when(a >= 1_000_000, F.concat(_two_decimals(a / F.lit(1_000_000.0)), F.lit("M")))
        .when(a >= 1_000, F.concat(_two_decimals(a / F.lit(1_000.0)), F.lit("K")))
        .otherwise(grouped_whole(F.floor(a + F.lit(0.5))))
    )
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit(f"{currency}0")).otherwise(F.concat(sign, F.lit(currency), body))


def percent_text(value: Column | str) -> Column:
    """Two decimals followed by ``%`` (``-6.49%``); null stays null."""
    v = _c(value)
    return F.when(v.isNotNull(), F.concat(_two_decimals(v), F.lit("%")))


def growth_text(growth: Column | str) -> Column:
    """Growth with its sign, two decimals and ``%``: ``+12.34%``, ``-0.00%``; null stays null."""
    g = _c(growth)
    return F.concat(F.when(g >= 0, F.lit("+")).otherwise(F.lit("-")), percent_text(F.abs(g)))


def card_text(metric: Column | str, value: Column | str) -> Column:
    """A KPI card's figure: margin in percent, quantity as a short number, money with ``$``; ``--`` for nothing or 0."""
    m, v = _c(metric), _c(value)
    text = F.when(m == "margin", percent_text(v)).when(m == "qty", compact_number(v, "")).otherwise(compact_number(v))
    return F.when(v.isNull() | (v == 0), F.lit("--")).otherwise(text)


def quantity_text(value: Column | str) -> Column:
    """Whole number, halves toward plus infinity, grouped with ``,``; null reads ``0``."""
    v = _c(value)
    return F.coalesce(grouped_whole(F.floor(v + F.lit(0.5))), F.lit("0"))


def growth_direction(growth: Column | str) -> Column:
    """``up`` when growth is at least 0, else ``down``."""
    g = _c(growth)
    return F.when(g >= 0, F.lit("up")).otherwise(F.lit("down"))


def growth_flagged(growth: Column | str, is_first: Column) -> Column:
    """A change badge shows unless it is the first bucket, null, or under 0.1 points in size."""
    g = _c(growth)
    return F.when(is_first | g.isNull() | (F.abs(g) < 0.1), F.lit(False)).otherwise(F.lit(True))
