"""The one-view bundle equals the single reports it stands for."""

import os

from ledgerlens.jobs import sales_window
from ledgerlens.model import DateFilter, Filters
from ledgerlens.plans import dashboard, reports
from tests.oracle import assert_same_rows, rows_of


def _check(spark, window, filters):
    tables = dashboard.dashboard(window, "profit", "category", 3, "Kitchenware", filters)
    singles = {
        "kpi": reports.kpi_summary(window, filters),
        "trend_day": reports.trend(window, "profit", "category", 3, "day", filters),
        "trend_week": reports.trend(window, "profit", "category", 3, "week", filters),
        "trend_month": reports.trend(window, "profit", "category", 3, "month", filters),
        "distribution": reports.distribution(window, "profit", "category", 3, filters),
        "master": reports.master_table(window, "category", filters),
        "detail": reports.detail_table(window, "category", "Kitchenware", 100, filters),
    }
    assert set(tables) == set(singles)
    for name, df in singles.items():
        assert tables[name].columns == df.columns, name
        assert_same_rows(rows_of(tables[name]), rows_of(df))


def test_bundle_without_filters(spark, data_root):
    _check(spark, sales_window(spark, os.path.join(data_root, "sf0.01")), Filters())


def test_bundle_with_filters_and_dates(spark, data_root):
    filters = Filters({"type": ["Sale", "Return"]}, DateFilter("after", start="2025-05-01"))
    _check(spark, sales_window(spark, os.path.join(data_root, "odd")), filters)
