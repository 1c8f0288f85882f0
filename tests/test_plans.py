"""Physical plans: filters reach the Parquet scan, only needed columns are read, no Python runs."""

import os

import pytest

from ledgerlens.jobs import bulk, dashboard, presentation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_date_test_is_pushed_and_columns_pruned(spark, tables):
    plan = _plan(dashboard.master_table(spark, tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "date#" in scan and "category#" in scan
    assert "counterparty" not in scan and "item_name" not in scan
    assert "DataFilters: [isnotnull(date" in scan and ">= 2025-02-28" in scan


def test_single_trend_reads_three_columns_once(spark, tables):
    df = dashboard.trend_weekly(spark, tables)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "[date#" in scans[0] and "product_country#" in scans[0] and "profit_usd#" in scans[0]


@pytest.mark.parametrize(
    "job",
    [
        dashboard.kpi_comparison,
        dashboard.trend_daily,
        dashboard.distribution_top,
        dashboard.detail_table,
        presentation.trend_wide_growth,
        presentation.compact_value_labels,
        bulk.distribution_all_dimensions,
        bulk.trend_weekly_all_dimensions,
    ],
)
def test_no_python_evaluation(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_top_list_is_broadcast_not_shuffled(spark, tables):
    plan = _plan(bulk.distribution_all_dimensions(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_group_top_n_is_limited_before_the_shuffle(spark, tables):
    df = bulk.top_items_per_counterparty(spark, tables)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "WindowGroupLimit" in final and "Partial" in final
