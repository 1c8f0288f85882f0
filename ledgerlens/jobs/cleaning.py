"""Jobs that clean the sales folder, find mistyped amounts and explain changes of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import cleaning, drivers
from ledgerlens.session import job_folder

from ledgerlens.jobs import raw_sales, sales_window


def clean_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean copy of all sales, written to the job's folder and read back."""
    folder = job_folder(spark, "clean_sales_table")
    cleaning.write_clean_sales(raw_sales(spark, tables_dir), folder)
    return cleaning.read_clean_sales(spark, folder)


def suspect_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines priced a hundred times above their item's usual price or more."""
    return cleaning.suspect_amounts(raw_sales(spark, tables_dir), factor=100)


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how volume, prices, assortment and returns changed revenue between the two periods."""
    return drivers.revenue_change_drivers(sales_window(spark, tables_dir))
