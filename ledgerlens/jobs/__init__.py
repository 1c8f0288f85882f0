"""Runnable jobs: each takes a ``SparkSession`` and a folder of tables and returns a DataFrame.

A tables folder holds ``fact_sales`` (the sales drops), ``api_requests``
(the dashboard's request log) and ``dashboard_presets`` (saved views), each
as Parquet under ``<folder>/<name>.parquet``; ``fact_sales`` may be one file
or a folder of drop files at any depth. The jobs run the library's reports
with the parameters a dashboard user would pick, so they double as worked
examples of the API.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.sales import SalesWindow, load_window, scan_sales


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def sales_path(tables_dir: str) -> str:
    return table_path(tables_dir, "fact_sales")


def sales_window(spark: SparkSession, tables_dir: str) -> SalesWindow:
    """The trailing six-month window of the folder's sales."""
    return load_window(spark, sales_path(tables_dir))


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_sales(spark, sales_path(tables_dir))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
