"""The dashboard's reports as DataFrame plans over one :class:`SalesWindow`.

Each report reads the windowed rows, applies the shared filter set, and
aggregates once. Where a report ranks members (trends and distributions) the
ranking runs first on the aggregated member sums and yields at most N names;
the report then folds the other members into ``Other`` with a literal list,
so no join and no repeated branch scans the table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalars import kpi_growth, period_label
from ledgerlens.model import (
    KPI_METRICS,
    OTHER,
    NO_FILTERS,
    DateFilter,
    Filters,
    check_dimension,
    check_interval,
    metric_column,
)
from ledgerlens.operators.filters import apply_filters, filter_group, search_predicate
from ledgerlens.operators.measures import TABLE_COLUMNS, measure_aggs, table_order
from ledgerlens.operators.ranking import fold_other, rank_top, series_domain
from ledgerlens.operators.timeseries import bucket_label, gap_fill, series_grid, time_bucket
from ledgerlens.sources.sales import SalesWindow

OPTIONS_LIMIT = 100
KPI_SPLIT_MONTHS = 3

TREND_SCHEMA = T.StructType(
    [
        T.StructField("sort_key", T.DateType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("time_label", T.StringType()),
    ]
)


def _rows(window: SalesWindow, filters: Filters | None) -> DataFrame:
    return apply_filters(window.rows, filters or NO_FILTERS)


# ---------------------------------------------------------------- options


def filter_options(
    window: SalesWindow, dimension: str, search: str | None = None, limit: int = OPTIONS_LIMIT
) -> DataFrame:
    """The first ``limit`` distinct non-null values of ``dimension``, ascending, optionally searched.

    Other filters never apply to the option list. Ordering is by code point
    (Spark compares strings as UTF-8 bytes), values exactly as stored.
    """
    d = check_dimension(dimension)
    values = window.rows.select(F.col(d).alias("value")).where(search_predicate("value", search)).distinct()
    return values.orderBy(F.col("value").asc()).limit(int(limit))


def search_members(window: SalesWindow, dimension: str, search: str) -> DataFrame:
    """Every member matching ``search`` with its number of window rows; no cap."""
    d = check_dimension(dimension)
    matches = window.rows.select(F.col(d).alias("value")).where(search_predicate("value", search))
    return matches.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- KPIs


def kpi_comparison(window: SalesWindow, filters: Filters | None = None, split_months: int = KPI_SPLIT_MONTHS) -> DataFrame:
    """Four measures for the last ``split_months`` months against the ones before.

    Current: ``A - 3 months < D <= A``; previous: ``window start <= D <= A - 3
    months``. Both periods come from one pass of conditional aggregates, and
    the four metrics are unpivoted into rows afterwards.
    """
    rows = _rows(window, filters)
    anchor = F.lit(window.end).cast("date")
    split = F.add_months(anchor, -split_months)
    start = F.add_months(anchor, -window.months)
    d = F.col("date")
    current = (d > split) & (d <= anchor)
    previous = (d >= start) & (d <= split)
    sums = rows.agg(*measure_aggs(current, "_cur"), *measure_aggs(previous, "_prev"))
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
    long = sums.select(F.inline(records))
    return long.select(
        "metric",
        F.col("value").cast("double"),
        F.col("prev").cast("double"),
        kpi_growth("value", "prev").alias("growth"),
        period_label(split, anchor).alias("current_period"),
        period_label(start, split).alias("prev_period"),
    )


def kpi_custom_range(window: SalesWindow, date_filter: DateFilter, filters: Filters | None = None) -> DataFrame:
    """Four measures over a user-chosen date filter, with no comparison period."""
    base = filters or NO_FILTERS
    rows = apply_filters(window.rows, Filters(dimensions=base.dimensions, date=date_filter))
    sums = rows.agg(*measure_aggs())
    records = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(name), F.lit(0.0)).alias("value"))
            for name, _ in KPI_METRICS
        ]
    )
    return sums.select(F.inline(records)).select(
        "metric",
        F.col("value").cast("double"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(0.0).alias("growth"),
        F.lit("Custom Selection").alias("current_period"),
        F.lit(None).cast("string").alias("prev_period"),
    )


def kpi_summary(window: SalesWindow, filters: Filters | None = None) -> DataFrame:
    """The KPI cards: a custom range when a date filter applies, else the period comparison."""
    f = filters or NO_FILTERS
    if f.date.is_active:
        return kpi_custom_range(window, f.date, Filters(dimensions=f.dimensions))
    return kpi_comparison(window, f)


# ---------------------------------------------------------------- ranked reports


def member_sums(rows: DataFrame, metric: str, dimension: str, grain: str | None = None) -> DataFrame:
    """Sum of the metric per member, and per ``grain`` bucket when one is given."""
    m = metric_column(metric)
    d = check_dimension(dimension)
    keys = [F.col(d).alias("member")]
    if grain is not None:
        keys.insert(0, time_bucket("date", grain).alias("sort_key"))
    return rows.groupBy(*keys).agg(F.sum(F.col(m)).alias("value"))


def top_of(sums: DataFrame, top_n: int) -> DataFrame:
    """Top members of per-member (or per-bucket-and-member) sums, as a DataFrame of ``top_member``."""
    totals = sums.groupBy("member").agg(F.sum("value").alias("total"))
    return rank_top(totals, top_n)


def _empty_trend(window: SalesWindow) -> DataFrame:
    return window.rows.sparkSession.createDataFrame([], TREND_SCHEMA)


def trend_from_sums(window: SalesWindow, sums: DataFrame, top: DataFrame, top_n: int, interval: str) -> DataFrame:
    """A zero-filled trend from per-bucket member sums at ``interval`` or a finer grain."""
    series = series_domain(top)
    folded = (
        fold_other(sums, top, "member", top_n)
        .groupBy(time_bucket("sort_key", interval).alias("sort_key"), "dimension_value")
        .agg(F.sum("value").alias("value"))
    )
    grid = series_grid(series, window.start, window.end, interval)
    filled = gap_fill(grid, folded, ["sort_key", "dimension_value"])
    return filled.select(
        F.col("sort_key").cast("date"),
        "dimension_value",
        F.col("value").cast("double"),
        bucket_label("sort_key", interval).alias("time_label"),
    )


def top_names(sums: DataFrame, top_n: int) -> list[str]:
    """The top members' names, collected: at most ``top_n`` strings, a bounded result."""
    return [r["top_member"] for r in top_of(sums, top_n).collect()]


def fold_names(member: str, names: list[str]) -> Column:
    """A member's series: itself if among ``names``, else ``Other`` (null members included)."""
    c = F.col(member)
    return F.when(c.isin(names), c).otherwise(F.lit(OTHER)) if names else F.lit(OTHER)


def trend(
    window: SalesWindow,
    metric: str = "revenue",
    dimension: str = "category",
    top_n: int = 5,
    interval: str = "day",
    filters: Filters | None = None,
) -> DataFrame:
    """Zero-filled series of the top ``top_n`` members plus ``Other`` per bucket.

    Members are ranked over the whole filtered range, not per bucket. The
    calendar spans the whole window whatever the date filter, so buckets the
    filter excludes read 0. No ranked member gives no rows.

    The ranking runs first and returns at most ``top_n`` names; the chart is
    then one aggregate over the rows, folding other members into ``Other``
    with a literal list, so the table is scanned twice in all (ranking and
    chart), each time reading only the date, dimension and metric columns.
    """
    check_interval(interval)
    if not window.has_anchor:
        return _empty_trend(window)
    rows = _rows(window, filters)
    names = top_names(member_sums(rows, metric, dimension), top_n)
    if not names:
        return _empty_trend(window)
    folded = rows.groupBy(
        time_bucket("date", interval).alias("sort_key"), fold_names(check_dimension(dimension), names).alias("dimension_value")
    ).agg(F.sum(F.col(metric_column(metric))).alias("value"))
    series = sorted(set(names) | {OTHER})
    spark = window.rows.sparkSession
    grid = series_grid(spark.createDataFrame([(s,) for s in series], "dimension_value string"), window.start, window.end, interval)
    filled = gap_fill(F.broadcast(grid), folded, ["sort_key", "dimension_value"])
    return filled.select(
        F.col("sort_key").cast("date"),
        "dimension_value",
        F.col("value").cast("double"),
        bucket_label("sort_key", interval).alias("time_label"),
    )


def trends(
    window: SalesWindow,
    metric: str = "revenue",
    dimension: str = "category",
    top_n: int = 5,
    intervals: tuple[str, ...] = ("day", "week", "month"),
    filters: Filters | None = None,
) -> dict[str, DataFrame]:
    """Several trend intervals from one daily aggregate and one ranking."""
    for i in intervals:
        check_interval(i)
    if not window.has_anchor:
        return {i: _empty_trend(window) for i in intervals}
    daily = member_sums(_rows(window, filters), metric, dimension, "day")
    top = top_of(daily, top_n)
    return {i: trend_from_sums(window, daily, top, top_n, i) for i in intervals}


def distribution_from_sums(sums: DataFrame, top_n: int) -> DataFrame:
    """Top members and ``Other`` from per-member (or per-bucket-and-member) sums."""
    top = top_of(sums, top_n)
    labels = series_domain(top)
    folded = fold_other(sums, top, "member", top_n).groupBy("dimension_value").agg(F.sum("value").alias("value"))
    gated = folded.join(labels, "dimension_value", "left_semi")
    return gated.select("dimension_value", F.col("value").cast("double")).orderBy(
        F.col("value").desc_nulls_last(), F.col("dimension_value").asc_nulls_last()
    )


def distribution(
    window: SalesWindow,
    metric: str = "revenue",
    dimension: str = "category",
    top_n: int = 5,
    filters: Filters | None = None,
) -> DataFrame:
    """Metric sum of the top members and of all the rest as ``Other``, largest first.

    ``Other`` appears only when it has rows; no ranked member gives no rows.
    The top names are ranked first (at most ``top_n`` strings), then one
    aggregate folds the rest into ``Other``.
    """
    rows = _rows(window, filters)
    sums = member_sums(rows, metric, dimension)
    names = top_names(sums, top_n)
    if not names:
        return sums.select(F.col("member").alias("dimension_value"), F.col("value").cast("double")).where(F.lit(False))
    folded = rows.groupBy(fold_names(check_dimension(dimension), names).alias("dimension_value")).agg(
        F.sum(F.col(metric_column(metric))).alias("value")
    )
    return folded.select("dimension_value", F.col("value").cast("double")).orderBy(
        F.col("value").desc_nulls_last(), F.col("dimension_value").asc_nulls_last()
    )


def partial_sums() -> list:
    """Additive partial aggregates of the four measures, merged later by summing."""
    return [
        F.sum("amount_usd").alias("revenue"),
        F.sum("profit_usd").alias("profit"),
        F.sum("margin_pct").alias("margin_sum"),
        F.count(F.col("margin_pct")).alias("margin_n"),
        F.sum("qty").alias("qty"),
    ]


def _merged(cond=None) -> list:
    def pick(c: str):
        return F.col(c) if cond is None else F.when(cond, F.col(c))

    n = F.sum(pick("margin_n"))
    return [
        F.sum(pick("revenue")),
        F.sum(pick("profit")),
        F.when(n > 0, F.sum(pick("margin_sum")) / n),
        F.sum(pick("qty")),
    ]


def kpi_from_partials(partials: DataFrame, window: SalesWindow, custom: bool, split_months: int = KPI_SPLIT_MONTHS) -> DataFrame:
    """KPI rows from per-day partial sums (``date, revenue, profit, margin_sum, margin_n, qty``)."""
    names = [n for n, _ in KPI_METRICS]
    if custom:
        sums = partials.agg(*[c.alias(f"{n}_cur") for c, n in zip(_merged(), names)])
    else:
        anchor = F.lit(window.end).cast("date")
        split = F.add_months(anchor, -split_months)
        start = F.add_months(anchor, -window.months)
        d = F.col("date")
        cur = _merged((d > split) & (d <= anchor))
        prev = _merged((d >= start) & (d <= split))
        sums = partials.agg(
            *[c.alias(f"{n}_cur") for c, n in zip(cur, names)], *[c.alias(f"{n}_prev") for c, n in zip(prev, names)]
        )
    records = F.array(
        *[
            F.struct(
                F.lit(n).alias("metric"),
                F.coalesce(F.col(f"{n}_cur"), F.lit(0.0)).alias("value"),
                (F.lit(None) if custom else F.coalesce(F.col(f"{n}_prev"), F.lit(0.0))).cast("double").alias("prev"),
            )
            for n in names
        ]
    )
    long = sums.select(F.inline(records))
    if custom:
        return long.select(
            "metric",
            F.col("value").cast("double"),
            "prev",
            F.lit(0.0).alias("growth"),
            F.lit("Custom Selection").alias("current_period"),
            F.lit(None).cast("string").alias("prev_period"),
        )
    return long.select(
        "metric",
        F.col("value").cast("double"),
        "prev",
        kpi_growth("value", "prev").alias("growth"),
        period_label(split, anchor).alias("current_period"),
        period_label(start, split).alias("prev_period"),
    )


def master_from_partials(partials: DataFrame) -> DataFrame:
    """The master table from per-member partial sums (``member`` and the partial columns)."""
    revenue, profit, margin, qty = _merged()
    out = partials.groupBy(F.col("member").alias("name")).agg(
        revenue.alias("revenue"), profit.alias("profit"), margin.alias("margin"), qty.alias("qty")
    )
    return out.select(*TABLE_COLUMNS).orderBy(*table_order())


# ---------------------------------------------------------------- tables


def master_table(window: SalesWindow, dimension: str = "category", filters: Filters | None = None) -> DataFrame:
    """Four measures for every member, the null member a group of its own, by revenue."""
    d = check_dimension(dimension)
    rows = _rows(window, filters)
    out = rows.groupBy(F.col(d).alias("name")).agg(*measure_aggs())
    return out.select(*TABLE_COLUMNS).orderBy(*table_order())


def detail_table(
    window: SalesWindow,
    dimension: str = "category",
    selected_group: str | None = None,
    top_n: int = 10,
    filters: Filters | None = None,
) -> DataFrame:
    """The top ``top_n`` items by revenue, inside ``selected_group`` of ``dimension`` if given."""
    rows = filter_group(_rows(window, filters), dimension, selected_group)
    out = rows.groupBy(F.col("item_name").alias("name")).agg(*measure_aggs())
    return out.select(*TABLE_COLUMNS).orderBy(*table_order()).limit(max(int(top_n), 0))
