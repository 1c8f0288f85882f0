"""Jobs that audit drop files and re-deliveries, refresh after new files and export reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import loads, reports
from ledgerlens.session import job_folder
from ledgerlens.sources.sinks import export_records, read_records

from ledgerlens.jobs import raw_sales, sales_window

REFRESH_AT = dt.datetime(2025, 6, 30, 0, 0, 0)


def anchor_after_each_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anchor and window after each drop file lands."""
    return loads.anchor_after_each_drop(raw_sales(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each drop file contributes to the window and those left out."""
    return loads.load_audit(raw_sales(spark, tables_dir))


def drop_relanded_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table without re-landed copies, written to the job's folder and read back."""
    out = job_folder(spark, "drop_relanded_copies")
    loads.drop_relanded_copies(raw_sales(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_arrival_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each day's category revenue changed after it was first shown."""
    return loads.late_arrival_restatements(raw_sales(spark, tables_dir))


def kpi_history_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue KPI as shown after each landing day."""
    return loads.kpi_history_by_landing_day(raw_sales(spark, tables_dir))


def refresh_on_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category master table as a refresh at 2025-06-30 00:00 sees it."""
    return loads.refresh_master(raw_sales(spark, tables_dir), REFRESH_AT)


def refresh_after_all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category master table once every file has landed."""
    return loads.refresh_master(raw_sales(spark, tables_dir), None)


def export_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category master table written as JSON lines and read back."""
    out = job_folder(spark, "export_report_json", "category-master-table")
    export_records(reports.master_table(sales_window(spark, tables_dir), "category"), out)
    return read_records(spark, out)
