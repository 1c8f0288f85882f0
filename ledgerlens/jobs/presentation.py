"""Jobs for the cards, share lists, legends, growth badges and printed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import presentation as pres
from ledgerlens.plans import reports

from ledgerlens.jobs import sales_window


def kpi_card_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The margin card: profit over revenue for both periods, growth on the absolute previous margin."""
    return pres.kpi_card_margin(reports.kpi_comparison(sales_window(spark, tables_dir)))


def distribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares and bar lengths of the revenue-by-category distribution."""
    w = sales_window(spark, tables_dir)
    return pres.distribution_shares(reports.distribution(w, "revenue", "category", 5))


def distribution_shares_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of the profit-by-category distribution, where values can be negative."""
    w = sales_window(spark, tables_dir)
    return pres.distribution_shares(reports.distribution(w, "profit", "category", 5))


def legend_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend of the revenue-by-category chart."""
    w = sales_window(spark, tables_dir)
    return pres.legend_order(reports.distribution(w, "revenue", "category", 5), 5)


def trend_wide_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by category with bucket totals and growth."""
    w = sales_window(spark, tables_dir)
    return pres.trend_wide_growth(reports.trend(w, "revenue", "category", 5, "month"))


def trend_growth_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth badges of the weekly revenue-by-category chart."""
    w = sales_window(spark, tables_dir)
    return pres.trend_growth_flags(pres.trend_wide_growth(reports.trend(w, "revenue", "category", 5, "week")))


def compact_value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money labels of the category master table."""
    return pres.compact_value_labels(reports.master_table(sales_window(spark, tables_dir), "category"))


def formatted_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category master table as printed."""
    return pres.formatted_master_table(reports.master_table(sales_window(spark, tables_dir), "category"))
