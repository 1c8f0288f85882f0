"""Jobs that precompute a report for every dimension, metric or member at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import bulk

from ledgerlens.jobs import sales_window


def master_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master tables of all nine dimensions in one table."""
    return bulk.master_all_dimensions(sales_window(spark, tables_dir))


def distribution_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-5-plus-Other distributions of every dimension and metric."""
    return bulk.distribution_all_dimensions(sales_window(spark, tables_dir))


def filter_options_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsearched option lists of all nine filters."""
    return bulk.filter_options_all_dimensions(sales_window(spark, tables_dir))


def detail_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items of every category."""
    return bulk.detail_per_group(sales_window(spark, tables_dir), "category", 10)


def top_items_per_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items of every counterparty."""
    return bulk.detail_per_group(sales_window(spark, tables_dir), "counterparty", 10)


def kpi_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI comparison of every category."""
    return bulk.kpi_per_group(sales_window(spark, tables_dir), "category")


def kpi_by_counterparty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI comparison of every counterparty."""
    return bulk.kpi_per_group(sales_window(spark, tables_dir), "counterparty")


def trend_weekly_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly top-5 category trends of all four metrics."""
    return bulk.trend_all_metrics(sales_window(spark, tables_dir), "category", top_n=5, interval="week")


def trend_weekly_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly top-5 revenue trends of all nine dimensions."""
    return bulk.trend_all_dimensions(sales_window(spark, tables_dir), "revenue", top_n=5, interval="week")


def master_category_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category master table under each product-country filter."""
    out = bulk.master_per_filter(sales_window(spark, tables_dir), "product_country", "category")
    return out.withColumnRenamed("product_country", "country")
