"""Cleaning the sales, mistyped amounts, causes of revenue changes: laws and hand-worked cases."""

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import raw_sales, sales_window
from ledgerlens.model import DIMENSIONS
from ledgerlens.operators.quantiles import group_medians
from ledgerlens.plans import cleaning, drivers, reports
from ledgerlens.session import job_folder
from ledgerlens.sources.sales import window_of
from tests.helpers import sale, sales_frame
from tests.oracle import assert_same_rows, rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clean_sales_keep_their_laws(spark, data_root, tables):
    raw = raw_sales(spark, os.path.join(data_root, tables))
    folder = job_folder(spark, "test-clean-sales")
    cleaning.write_clean_sales(raw, folder)
    clean, aside = cleaning.read_clean_sales(spark, folder), cleaning.read_clean_sales(spark, folder, cleaning.SET_ASIDE)
    assert clean.columns == raw.columns
    removed = raw.count() - cleaning.drop_relanded_copies(cleaning.one_spelling(raw)).count()
    assert raw.count() == clean.count() + removed + aside.count() and aside.count() > 0
    for d in DIMENSIONS:
        members = clean.where(F.col(d).isNotNull()).select(d).distinct()
        assert members.count() == members.select(cleaning.member_key(F.col(d))).distinct().count()

    once = rows_of(clean)
    cleaning.write_clean_sales(clean, folder)  # its own output, replaced as a whole
    assert_same_rows(rows_of(cleaning.read_clean_sales(spark, folder)), once)
    assert cleaning.read_clean_sales(spark, folder, cleaning.SET_ASIDE).count() == 0


def test_cleaning_moves_the_sales_once(spark):
    rows = [sale(dt.date(2024, 6, d), c, "i", 1.0, 1.0, 1.0, 1.0) for d, c in ((1, "tea"), (2, "Tea"), (3, "tea"))]
    plan = cleaning.parted_clean_sales(sales_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(") == 1 and "hashpartitioning(" not in plan


def test_common_spelling_wins_and_ties_go_to_the_first(spark):
    day = dt.date(2024, 6, 1)
    rows = [sale(day, c, f"i{i}", 1.0, 1.0, 1.0, 1.0) for i, c in enumerate([" Tea", "tea", "tea", "ÉTÉ", "été", "a  b", "a b", None])]
    got = cleaning.one_spelling(sales_frame(spark, rows)).select("item_name", "category").collect()
    assert {r[0]: r[1] for r in got} == {"i0": "tea", "i1": "tea", "i2": "tea", "i3": "ÉTÉ", "i4": "ÉTÉ", "i5": "a  b", "i6": "a b", "i7": None}


def test_medians_with_one_hot_group(spark):
    """One group holds most rows, with close, equal and far values; others have one, two or three."""
    chance = random.Random(5)
    groups = {"hot": [round(chance.lognormvariate(3, 0.001), 6) for _ in range(20_000)] + [1e-9, 1e12] * 50, "one": [2.5], "two": [1.0, 4.0], "three": [7.0, 7.0, 9.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs] + [(None, 1.0), ("none", None)], "item string, price double")
    got = {r["item"]: r["median"] for r in group_medians(rows, "item", "price").collect()}
    assert got == {k: statistics.median(v) for k, v in groups.items()}


def test_larger_factor_never_adds_suspects(spark, data_root):
    raw = raw_sales(spark, os.path.join(data_root, "sf0.01"))
    some, fewer = (set(rows_of(cleaning.suspect_amounts(raw, k).select("item_name", "unit_price"))) for k in (1, 100))
    assert fewer < some


def test_drivers_add_up_to_the_headline(spark, data_root):
    window = sales_window(spark, os.path.join(data_root, "sf0.01"))
    rows = drivers.revenue_change_drivers(window).collect()
    for r in rows:
        assert r.value - r.prev == pytest.approx(r.volume_effect + r.price_effect + r.assortment_effect + r.rest_effect, abs=1e-6)
    headline = reports.kpi_comparison(window).where("metric = 'revenue'").first()
    assert sum(r.value for r in rows) == pytest.approx(headline.value) and sum(r.prev for r in rows) == pytest.approx(headline.prev)


def test_drivers_by_hand(spark):
    """Item a: 10 at 2, then 15 at 3. Item b is new. A return of 4 is the rest."""
    old, new = dt.date(2024, 4, 1), dt.date(2024, 8, 31)
    rows = [sale(old, "A", "a", 20.0, 0.0, 0.0, 10.0), sale(new, "A", "a", 45.0, 0.0, 0.0, 15.0), sale(new, "A", "b", 7.0, 0.0, 0.0, 1.0), sale(new, "A", "a", -4.0, 0.0, 0.0, -1.0)]
    assert rows_of(drivers.revenue_change_drivers(window_of(sales_frame(spark, rows)))) == [("A", 48.0, 20.0, 10.0, 15.0, 7.0, -4.0)]
