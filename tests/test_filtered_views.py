"""Filtered trends and views, strict request lists, and exports that replace each other."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import dashboard, loads, sales_window


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_trend_keeps_the_whole_calendar(spark, folder):
    rows = dashboard.trend_filtered(spark, folder).collect()
    weeks, series = {r.sort_key for r in rows}, {r.dimension_value for r in rows}
    assert len(rows) == len(weeks) * len(series) and len(series) == 6
    assert all(r.value == 0 for r in rows if str(r.sort_key) < "2025-04-07" or str(r.sort_key) > "2025-06-18")
    kept = sales_window(spark, folder).rows.where(
        F.col("category").isin("Kitchenware", "Home Textiles") & F.col("product_country").isin("Germany", "China") & F.col("date").between("2025-04-10", "2025-06-18")
    )
    assert sum(r.value for r in rows) == pytest.approx(kept.agg(F.sum("profit_usd")).first()[0])


def test_filtered_view_is_one_table(spark, folder):
    rows = dashboard.dashboard_bundle_filtered(spark, folder).collect()
    assert {r.part for r in rows} == {"kpi", "day", "week", "month", "distribution", "master", "detail"}
    assert len({(r.part, r.sort_key, r.name) for r in rows}) == len(rows)
    total = sum(r.revenue for r in rows if r.part == "master")
    for part in ("day", "week", "month", "distribution"):
        assert sum(r.value for r in rows if r.part == part) == pytest.approx(total)
    assert [r.value for r in rows if r.part == "kpi" and "revenue" in r.name.lower() or r.name == "amount_usd"] == [pytest.approx(total)]


def test_export_replaces_the_last_one(spark, folder):
    first = sorted(r.record for r in loads.export_report_json(spark, folder).collect())
    again = loads.export_report_json(spark, folder)
    assert sorted(r.record for r in again.collect()) == first
    assert len({os.path.dirname(f) for f in again.inputFiles()}) == 1
    assert all('"name":' in r for r in first)
