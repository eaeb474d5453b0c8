"""Streaming jobs: stop, restart and replay give the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from panelcast.streaming import jobs, jobs_sql, releases
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "current": (jobs.stream_current_values, jobs_sql.STREAM_CURRENT_VALUES_SQL, ["entity_id", "series_id", "date"]),
    "quarterly": (jobs.stream_quarterly_panel, jobs_sql.STREAM_QUARTERLY_PANEL_SQL, ["entity_id", "series_id", "quarter"]),
    "counts": (jobs.stream_release_counts, jobs_sql.STREAM_RELEASE_COUNTS_SQL, ["series_id", "release_day"]),
    "bursts": (releases.release_bursts, jobs_sql.RELEASE_BURSTS_SQL, ["entity_id", "burst_start"]),
    "overdue": (releases.overdue_releases, jobs_sql.OVERDUE_RELEASES_SQL, ["entity_id", "series_id", "period"]),
}


@pytest.fixture(scope="module")
def feed_folder():
    """The odd observation table split into five files in release order."""
    root = data_dir("odd")
    table = pq.read_table(os.path.join(root, "observations.parquet")).sort_by("released_at")
    folder = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // 5)
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restart_and_replay(spark, feed_folder, name):
    job, sql, keys = CASES[name]
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    job(spark, root, work_dir=work, source=feed_folder, files_per_batch=1, max_batches=2)
    out = job(spark, root, work_dir=work, source=feed_folder, files_per_batch=1)
    assert_same(out, sql, root, keys)
    again = job(spark, root, work_dir=work, source=feed_folder, files_per_batch=1)
    assert_same(again, sql, root, keys)


def test_quarterly_stream_quarantines_no_known_series(spark, feed_folder):
    root, work = data_dir("odd"), tempfile.mkdtemp(prefix="stream-quarantine-")
    jobs.stream_quarterly_panel(spark, root, work_dir=work, source=feed_folder)
    known = {r["series_id"].strip().upper() for r in spark.read.parquet(f"{root}/series_catalog.parquet").collect() if r["series_id"]}
    bad = spark.read.parquet(f"{work}/quarantine").where("reason = 'unknown_series'").select("series_id").distinct().collect()
    assert bad and not known & {r["series_id"].strip().upper() for r in bad if r["series_id"]}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_whole_table(spark, name):
    job, sql, keys = CASES[name]
    root = data_dir("sf0.01")
    assert_same(job(spark, root), sql, root, keys)


def test_alerts_are_raised_once_when_due(spark, feed_folder):
    """Files arrive in release order: an alert comes in the first batch whose latest release is past the due date."""
    root, work = data_dir("odd"), tempfile.mkdtemp(prefix="stream-alerts-")
    releases.overdue_releases(spark, root, work_dir=work, source=feed_folder, files_per_batch=1, max_batches=2)
    releases.overdue_releases(spark, root, work_dir=work, source=feed_folder, files_per_batch=1)
    alerts = spark.read.parquet(f"{work}/alerts").toPandas()
    assert len(alerts) and not alerts.duplicated(["entity_id", "series_id", "period"]).any()
    clock = spark.read.parquet(f"{work}/clock").toPandas().set_index("batch_id").latest.sort_index()
    assert (alerts.due <= alerts.batch_id.map(clock)).all()
    later = alerts[alerts.batch_id > 0]
    assert (later.due > (later.batch_id - 1).map(clock)).mean() > 0.9


def test_bursts_do_not_depend_on_order(spark):
    """The release times are made up: the row that comes last joins two bursts into one."""
    hours = {0: "a", 20: "a", 44: "b", 70: "a", 93: "c"}
    rows = [(1, f"2020-01-0{1 + h // 24} {h % 24:02}:00:00", s) for h, s in hours.items()]
    frame = spark.createDataFrame(rows, "entity_id long, t string, series_id string").selectExpr("entity_id", "timestamp(t) AS released_at", "series_id")
    starts = lambda d: sorted({str(r.burst_start) for r in releases.bursts(d).collect()})
    assert [s[:13] for s in starts(frame)] == ["2020-01-01 00", "2020-01-02 20", "2020-01-03 22"]
    joined = frame.unionByName(frame.selectExpr("entity_id", "timestamp('2020-01-02 10:00:00') AS released_at", "'d' AS series_id"))
    assert [s[:13] for s in starts(joined)] == ["2020-01-01 00", "2020-01-03 22"]
