"""Estimated shares and top lists stay within their stated error."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import sales_window
from ledgerlens.plans import approx, presentation, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sampled_shares_within_one_point(spark, data_root, folder):
    w = sales_window(spark, os.path.join(data_root, folder))
    exact = {r["dimension_value"]: r["share"] for r in presentation.distribution_shares(
        reports.distribution(w, "revenue", "category", 5)).collect()}
    for target in (200_000, 2_000):
        est = {r["dimension_value"]: r["share_est"] for r in approx.sampled_shares(w, target_rows=target).collect()}
        assert sum(est.values()) == pytest.approx(100.0, abs=0.01)
        shared = set(est) & set(exact)
        assert "Other" in shared and len(shared) >= 5
        for label in shared:
            assert abs(est[label] - exact[label]) <= 1.0, (target, label, est[label], exact[label])


def test_top_items_are_the_exact_leaders(spark, data_root):
    w = sales_window(spark, os.path.join(data_root, "sf0.01"))
    got = [r["name"] for r in approx.top_members_by_revenue(w, "item_name", 10).collect()]
    sums = w.rows.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(F.sum("amount_usd").alias("r"))
    want = [r["item_name"] for r in sums.orderBy(F.col("r").desc(), "item_name").limit(10).collect()]
    assert got == want
