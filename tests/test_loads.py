"""Laws of the load audits and refresh."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.jobs import raw_sales, sales_window
from ledgerlens.plans import loads, reports
from tests.oracle import assert_same_rows, rows_of


def test_refresh_anchor_grows_and_ends_at_master_table(spark, data_root):
    raw = raw_sales(spark, os.path.join(data_root, "sf0.01"))
    anchors = []
    for t in (dt.datetime(2024, 6, 30), dt.datetime(2025, 1, 31), dt.datetime(2025, 6, 30)):
        anchors.append(loads.refresh_master(raw, t).first()["anchor"])
    assert anchors == sorted(anchors)
    last = raw.agg(F.max("landed_at")).first()[0]
    got = rows_of(loads.refresh_master(raw, last).select("name", "revenue", "profit", "margin", "qty"))
    want = rows_of(reports.master_table(sales_window(spark, os.path.join(data_root, "sf0.01")), "category"))
    assert_same_rows(got, want)


def test_load_audit_counts_add_up(spark, data_root):
    tables = os.path.join(data_root, "odd")
    audit = loads.load_audit(raw_sales(spark, tables)).collect()
    assert all(r["rows"] == r["null_date"] + r["before_window"] + r["in_window"] for r in audit)
    assert sum(r["in_window"] for r in audit) == sales_window(spark, tables).rows.count()


def test_dropping_relanded_copies_is_idempotent(spark, data_root):
    raw = raw_sales(spark, os.path.join(data_root, "odd"))
    once = loads.drop_relanded_copies(raw)
    twice = loads.drop_relanded_copies(once)
    assert once.count() == twice.count() <= raw.count()
    keys = [c for c in raw.columns if c not in ("source_file", "landed_at")]
    assert once.select(*keys).distinct().count() == raw.select(*keys).distinct().count()
