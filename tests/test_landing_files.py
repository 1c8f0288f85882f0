"""Files that land between loads: the register, the published window, nested folders."""

import datetime as dt

import pytest

from ledgerlens.session import job_folder
from ledgerlens.sources.sales import load_window, scan_sales
from ledgerlens.streaming import drops, publish, register
from ledgerlens.streaming.state import VersionedTable
from tests.helpers import sale, sales_frame
from tests.oracle import assert_same_rows, rows_of


def land(spark, folder, name, days, landed):
    """A drop file under nested folders, with one made-up sale for each day."""
    rows = [sale(d, "A", f"{name} {i}", 10.0, 1.0, 10.0, 1.0, source=name, landed=landed) for i, d in enumerate(days)]
    sales_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/year=2024/{name}")


OLD = [dt.date(2024, 1, 10), dt.date(2024, 1, 20), None]
FAR = [dt.date(2024, 9, 1), dt.date(2024, 3, 2)]


def test_load_sees_a_new_file_in_a_nested_folder(spark):
    source = job_folder(spark, "test-nested")
    land(spark, source, "one", OLD, dt.datetime(2024, 2, 1))
    first = load_window(spark, source)
    land(spark, source, "deeper/two", FAR, dt.datetime(2024, 9, 2))
    second = load_window(spark, source)
    assert (first.end, second.end) == (OLD[1], FAR[0])
    assert (first.rows.count(), second.rows.count()) == (2, 2)
    with pytest.raises(ValueError, match="lacks columns"):
        spark.read.parquet(f"{source}/year=2024/one").drop("qty").write.parquet(f"{source}-lacking")
        scan_sales(spark, f"{source}-lacking")


def test_register_follows_landing_files(spark):
    source, folder = job_folder(spark, "test-register-drops"), job_folder(spark, "test-register")
    assert register.read_file_register(spark, folder) is None and register.load_registered_window(spark, folder) is None

    def needed():
        drops.run_to_end(register.file_register_stream(spark, source, folder))
        found = register.read_file_register(spark, folder).collect()
        assert_same_rows(rows_of(register.load_registered_window(spark, folder).rows), rows_of(load_window(spark, source).rows))
        return {r.source_file: (r["rows"], r.first_date, r.last_date, r.needed) for r in found}

    land(spark, source, "one", OLD, dt.datetime(2024, 2, 1))
    land(spark, source, "undated", [None], dt.datetime(2024, 2, 2))
    before = {"one": (3, OLD[0], OLD[1], True), "undated": (1, None, None, False)}
    assert needed() == before
    land(spark, source, "two", FAR, dt.datetime(2024, 9, 2))  # after a stop; moves the window past the first file
    assert needed() == before | {"one": (3, OLD[0], OLD[1], False), "two": (2, FAR[1], FAR[0], True)}


def test_published_window_after_a_restart(spark):
    """Days that left the window are gone one file later, or listed if an earlier run wrote them."""
    source, folder = job_folder(spark, "test-publish-drops"), job_folder(spark, "test-publish")
    land(spark, source, "one", OLD, dt.datetime(2024, 2, 1))
    drops.run_to_end(publish.publish_window_stream(spark, source, folder))
    assert publish.expired_days(spark, folder) == []
    land(spark, source, "two", FAR, dt.datetime(2024, 9, 2))
    drops.run_to_end(publish.publish_window_stream(spark, source, folder))
    assert [p.rsplit("day=", 1)[1] for p in publish.expired_days(spark, folder)] == ["2024-01-10", "2024-01-20"]
    assert_same_rows(rows_of(publish.read_published(spark, folder)), rows_of(load_window(spark, source).rows))

    folder = job_folder(spark, "test-publish")
    land(spark, source, "three", [dt.date(2024, 9, 2)], dt.datetime(2024, 9, 3))
    drops.run_to_end(publish.publish_window_stream(spark, source, folder))
    assert publish.expired_days(spark, folder) == []  # one run saw all three files and removed what it had written
    assert_same_rows(rows_of(publish.read_published(spark, folder)), rows_of(load_window(spark, source).rows))


def test_backlog_is_one_batch_with_a_state_after_each_file(spark):
    source, folder = job_folder(spark, "test-backlog-drops"), job_folder(spark, "test-backlog")
    for i, (name, days) in enumerate({"one": OLD, "two": FAR, "three": [OLD[0]]}.items()):
        land(spark, source, name, days, dt.datetime(2024, 9, 1 + i))
    drops.run_to_end(drops.daily_state_stream(spark, source, folder))
    assert len(VersionedTable(spark, f"{folder}/state").versions()) == 1
    files = drops.landed_files(spark, folder).collect()
    assert [f.path.split("/")[-2] for f in files] == ["one", "two", "three"]

    def days(state):
        return {(r.day, r["rows"]) for r in state.collect()}

    after = [days(drops.read_state_after(spark, folder, f.landed, f.path)) for f in files]
    first = {(d, 1) for d in OLD}
    assert after == [first, first | {(d, 1) for d in FAR}, {(OLD[0], 2), (OLD[1], 1), (None, 1)} | {(d, 1) for d in FAR}]
    assert days(drops.read_daily_state(spark, folder)) == after[-1]


def test_published_days_expire_when_files_come_one_by_one(spark):
    source, folder = job_folder(spark, "test-single-drops"), job_folder(spark, "test-single")
    for i, (name, days) in enumerate({"one": OLD, "two": FAR, "three": [dt.date(2024, 9, 2)]}.items()):
        land(spark, source, name, days, dt.datetime(2024, 9, 1 + i))
    drops.run_to_end(publish.publish_window_stream(spark, source, folder, files_per_trigger=1))
    assert publish.expired_days(spark, folder) == []
    assert_same_rows(rows_of(publish.read_published(spark, folder)), rows_of(load_window(spark, source).rows))
