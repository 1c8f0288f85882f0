"""Reports on a hand-built table whose expected values were worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.model import Filters
from ledgerlens.plans import presentation, reports
from ledgerlens.sources.sales import conform_sales, window_of
from tests.helpers import EDGE_ROWS, sales_frame


@pytest.fixture(scope="module")
def window(spark):
    return window_of(conform_sales(sales_frame(spark, EDGE_ROWS)))


def kpi_map(df):
    return {r["metric"]: r for r in df.collect()}


def test_window_clamps_to_leap_day(window):
    assert window.start == dt.date(2024, 2, 29)
    assert window.end == dt.date(2024, 8, 31)
    assert window.rows.count() == 6


def test_kpi_comparison_periods_and_signed_growth(window):
    k = kpi_map(reports.kpi_comparison(window))
    assert (k["revenue"]["value"], k["revenue"]["prev"], k["revenue"]["growth"]) == (600, 200, 200)
    assert (k["profit"]["value"], k["profit"]["prev"], k["profit"]["growth"]) == (110, -40, -375)
    assert (k["margin"]["value"], k["margin"]["prev"], k["margin"]["growth"]) == (20, -20, -200)
    assert k["qty"]["value"] == 7 and k["qty"]["prev"] == 3
    assert k["qty"]["growth"] == pytest.approx(133.3333, abs=1e-4)
    assert k["revenue"]["current_period"] == "May 2024 - Aug 2024"
    assert k["revenue"]["prev_period"] == "Feb 2024 - May 2024"


def test_card_margin_is_ratio_of_sums(window):
    row = presentation.kpi_card_margin(reports.kpi_comparison(window)).first()
    assert row["value"] == pytest.approx(18.3333, abs=1e-4)
    assert row["prev"] == pytest.approx(-20)
    assert row["growth"] == pytest.approx(191.6667, abs=1e-4)


def test_kpi_filtered_to_a_member_without_current_rows(window):
    k = kpi_map(reports.kpi_comparison(window, Filters({"category": ["B"]})))
    assert (k["revenue"]["value"], k["revenue"]["prev"], k["revenue"]["growth"]) == (0, 100, -100)


def test_distribution_merges_real_other_and_breaks_ties_by_name(window):
    rows = [tuple(r) for r in reports.distribution(window, "revenue", "category", 3).collect()]
    assert rows == [("A", 400.0), ("Other", 300.0), ("B", 100.0)]
    shares = {r["dimension_value"]: (r["share"], r["pct_of_max"]) for r in presentation.distribution_shares(
        reports.distribution(window, "revenue", "category", 3)).collect()}
    assert shares == {"A": (50.0, 100.0), "Other": (37.5, 75.0), "B": (12.5, 25.0)}


def test_legend_puts_other_last(window):
    legend = presentation.legend_order(reports.distribution(window, "revenue", "category", 3), 3)
    assert [tuple(r) for r in legend.orderBy("legend_rank").collect()] == [(1, "A"), (2, "B"), (3, "Other")]


def test_monthly_trend_is_dense_and_growth_follows_totals(window):
    t = reports.trend(window, "revenue", "category", 3, "month")
    assert t.count() == 21
    wide = presentation.trend_wide_growth(t)
    per_bucket = sorted({(r["sort_key"], r["total"], r["growth"]) for r in wide.collect()})
    assert [b[1] for b in per_bucket] == [100, 0, 0, 100, 450, 0, 150]
    assert [b[2] for b in per_bucket] == [0, -100, 0, 0, 350, -100, 0]
    labels = sorted({(r["sort_key"], r["time_label"]) for r in t.collect()})
    assert labels[0] == (dt.date(2024, 2, 1), "Feb 2024")


def test_weekly_buckets_start_on_monday(window):
    t = reports.trend(window, "revenue", "category", 3, "week")
    keys = sorted({r["sort_key"] for r in t.collect()})
    assert keys[0] == dt.date(2024, 2, 26)
    assert all(k.weekday() == 0 for k in keys)
    june = {r["dimension_value"]: r["value"] for r in t.where("sort_key = DATE'2024-05-27'").collect()}
    assert june == {"A": 300.0, "B": 100.0, "Other": 100.0}
    label = t.where("sort_key = DATE'2024-05-27'").first()["time_label"]
    assert label == "27.05-02.06"


def test_master_orders_by_revenue_then_name_with_null_last(window):
    names = [r["name"] for r in reports.master_table(window, "category").collect()]
    assert names == ["A", "Other", "B", "O'Neil", None]


def test_detail_inside_group(window):
    rows = [(r["name"], r["revenue"]) for r in reports.detail_table(window, "category", "A", 10).collect()]
    assert rows == [("a2", 300.0), ("a1", 100.0)]


def test_options_search_ignores_case(window):
    values = [r["value"] for r in reports.filter_options(window, "category", "o").collect()]
    assert values == ["O'Neil", "Other"]


def test_no_ranked_member_gives_no_rows(spark):
    rows = EDGE_ROWS[:1]
    nulls = [tuple(None if i == 2 else v for i, v in enumerate(r)) for r in rows]
    w = window_of(conform_sales(sales_frame(spark, nulls)))
    assert reports.trend(w, "revenue", "category", 3, "day").count() == 0
    assert reports.distribution(w, "revenue", "category", 3).count() == 0
    legend = presentation.legend_order(reports.distribution(w, "revenue", "category", 3), 3).collect()
    assert [tuple(r) for r in legend] == [(1, "Other")]
