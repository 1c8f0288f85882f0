"""Jobs that estimate top lists and shares in one pass over very large windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import approx

from ledgerlens.jobs import sales_window


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items with the most revenue."""
    return approx.top_members_by_revenue(sales_window(spark, tables_dir), "item_name", 10)


def approx_top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty counterparties with the most revenue."""
    return approx.top_members_by_revenue(sales_window(spark, tables_dir), "counterparty", 20)


def approx_distribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled revenue shares of the top five categories and Other."""
    return approx.sampled_shares(sales_window(spark, tables_dir), "revenue", "category", 5)
