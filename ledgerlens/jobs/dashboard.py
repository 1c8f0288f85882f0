"""Jobs for the dashboard's single reports, each with a typical user choice of parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import DateFilter, Filters
from ledgerlens.operators import filters as flt
from ledgerlens.plans import dashboard as bundle
from ledgerlens.plans import reports
from ledgerlens.sources.sales import bounds_frame

from ledgerlens.jobs import raw_sales, sales_window


def sales_window_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing six-month window every report reads, ``date`` as a calendar date."""
    return sales_window(spark, tables_dir).rows


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of the six-month window, counted back from the latest sale date."""
    return bounds_frame(raw_sales(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-down values of the counterparty filter for the typed search ``ber``."""
    return reports.filter_options(sales_window(spark, tables_dir), "counterparty", "ber")


def filter_options_unsearched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-down values of the category filter with nothing typed."""
    return reports.filter_options(sales_window(spark, tables_dir), "category")


def search_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All item names containing ``crème`` with their row counts, uncapped."""
    return reports.search_members(sales_window(spark, tables_dir), "item_name", "crème")


def search_members_wildcards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties matching the typed pattern ``%&_`` (wildcards kept)."""
    return reports.search_members(sales_window(spark, tables_dir), "counterparty", "%&_")


CHECK_DIMENSION_FILTER = {
    "category": ["Kitchenware", "Children's Toys"],
    "product_country": ["Germany", "China"],
    "currency": [],
}


def filter_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows of two categories sold from two countries (an empty currency list filters nothing)."""
    return flt.filter_dimensions(sales_window(spark, tables_dir).rows, CHECK_DIMENSION_FILTER)


def filter_date_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows sold in March 2025."""
    return flt.filter_date_between(sales_window(spark, tables_dir).rows, dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def filter_date_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows sold on or before 2025-03-31."""
    return flt.filter_date_before(sales_window(spark, tables_dir).rows, dt.date(2025, 3, 31))


def filter_date_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows sold on or after 2025-08-01."""
    return flt.filter_date_after(sales_window(spark, tables_dir).rows, dt.date(2025, 8, 1))


def filter_date_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows of the last 30 days before 2025-08-31."""
    return flt.filter_date_relative(sales_window(spark, tables_dir).rows, 30, "day", dt.date(2025, 8, 31))


def filter_date_relative_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows of the last 2 months before 2025-08-31."""
    return flt.filter_date_relative(sales_window(spark, tables_dir).rows, 2, "month", dt.date(2025, 8, 31))


def kpi_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs, last three months against the three before, no filter."""
    return reports.kpi_comparison(sales_window(spark, tables_dir))


def kpi_custom_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs for 2025-04-01 to 2025-06-30, no comparison."""
    date_filter = DateFilter("between", start=dt.date(2025, 4, 1), end=dt.date(2025, 6, 30))
    return reports.kpi_custom_range(sales_window(spark, tables_dir), date_filter)


def trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of the top five categories plus Other."""
    return reports.trend(sales_window(spark, tables_dir), "revenue", "category", 5, "day")


def trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly profit of the top three product countries plus Other."""
    return reports.trend(sales_window(spark, tables_dir), "profit", "product_country", 3, "week")


def trend_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly profit of the top five counterparties for two categories and countries in spring; other weeks read 0."""
    chosen = Filters(
        {"category": ["Kitchenware", "Home Textiles"], "product_country": ["Germany", "China"]},
        DateFilter("between", start="2025-04-10", end="2025-06-18"),
    )
    return reports.trend(sales_window(spark, tables_dir), "profit", "counterparty", 5, "week", chosen)


def trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity of the top five counterparties plus Other."""
    return reports.trend(sales_window(spark, tables_dir), "qty", "counterparty", 5, "month")


def trend_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue of the top five categories plus Other, the dashboard's default weekly chart."""
    return reports.trend(sales_window(spark, tables_dir), "revenue", "category", 5, "week")


def distribution_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the top five categories and Other, largest first."""
    return reports.distribution(sales_window(spark, tables_dir), "revenue", "category", 5)


def distribution_items_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed margin of the top three items and Other."""
    return reports.distribution(sales_window(spark, tables_dir), "margin", "item_name", 3)


def master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, profit, average margin and quantity of every category."""
    return reports.master_table(sales_window(spark, tables_dir), "category")


def master_table_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table by counterparty."""
    return reports.master_table(sales_window(spark, tables_dir), "counterparty")


def detail_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten Kitchenware items by revenue."""
    return reports.detail_table(sales_window(spark, tables_dir), "category", "Kitchenware", 10)


def detail_table_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hundred items by revenue, no group selected."""
    return reports.detail_table(sales_window(spark, tables_dir), "category", None, 100)


def kpi_summary_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI cards under a dimension filter and no date filter."""
    return reports.kpi_summary(sales_window(spark, tables_dir), Filters({"category": ["Kitchenware"]}))


def dashboard_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven tables of the default view (revenue by category, top five), stacked as JSON records."""
    return bundle.stacked(bundle.dashboard(sales_window(spark, tables_dir)))


def dashboard_bundle_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven tables of one filtered view with kitchenware selected, as one typed table."""
    chosen = Filters(
        {"type": ["Sale", "Return"], "country_group": ["EU", "Asia"]},
        DateFilter("between", start="2025-04-10", end="2025-07-20"),
    )
    window = sales_window(spark, tables_dir)
    return bundle.flat(bundle.dashboard(window, "revenue", "category", 5, "Kitchenware", chosen))
