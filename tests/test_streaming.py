"""Stream jobs resume from their checkpoint without losing or repeating a
report, and their final tables equal a batch computation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wellspring.sources.tables import load_reports
from wellspring.streaming import reports as R


def split_by_arrival(spark, folder, parts=4):
    """Write the reports as several files in arrival order (by received_at
    ranges), as a landing folder would receive them."""
    src = tempfile.mkdtemp(prefix="reports-")
    df = load_reports(spark, folder)
    ordered = df.withColumn("_q", F.ntile(parts).over(Window.orderBy("received_at", "report_id")))
    files = []
    for i in range(1, parts + 1):
        path = os.path.join(src, f"part{i}")
        ordered.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(path)
        files.append(path)
    return src, files


def landing(files, upto):
    """A folder holding the first ``upto`` delivered files."""
    d = tempfile.mkdtemp(prefix="landing-")
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(d, f"{i:03d}-{name}"))
    return d


def add_files(d, files, start, upto):
    for i, f in enumerate(files[start:upto], start=start):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(d, f"{i:03d}-{name}"))


def test_dedupe_survives_restart_and_replay(spark, odd):
    _, files = split_by_arrival(spark, odd)
    land = landing(files, 2)
    out = tempfile.mkdtemp(prefix="job-")
    R.land_reports(spark, land, out)
    add_files(land, files, 2, 4)
    result = R.land_reports(spark, land, out)
    again = R.land_reports(spark, land, out)
    expected = load_reports(spark, odd).distinct()
    assert result.count() == expected.count() == again.count()
    assert result.select("report_id").distinct().count() == result.count()
    assert result.exceptAll(expected).count() == 0


def test_latest_status_restart_matches_batch(spark, odd):
    _, files = split_by_arrival(spark, odd)
    land = landing(files, 1)
    out = tempfile.mkdtemp(prefix="job-")
    R.latest_status(spark, land, out)
    add_files(land, files, 1, 4)
    streamed = R.latest_status(spark, land, out)
    one_go = R.latest_status(spark, landing(files, 4), tempfile.mkdtemp(prefix="job-"))
    assert streamed.count() == one_go.count()
    assert streamed.exceptAll(one_go).count() == 0


def test_alerts_handle_late_reports_across_batches(spark, odd):
    _, files = split_by_arrival(spark, odd)
    land = landing(files, 2)
    out = tempfile.mkdtemp(prefix="job-")
    R.failure_alerts(spark, land, out)
    add_files(land, files, 2, 4)
    streamed = R.failure_alerts(spark, land, out)
    one_go = R.failure_alerts(spark, landing(files, 4), tempfile.mkdtemp(prefix="job-"))
    assert streamed.count() == one_go.count()
    assert streamed.exceptAll(one_go).count() == 0
    assert streamed.select("report_id").distinct().count() == streamed.count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_late_audit_follows_arrival_not_files(spark, odd, newest_first):
    _, files = split_by_arrival(spark, odd)
    files = files[::-1] if newest_first else files
    land = landing(files, 2)
    out = tempfile.mkdtemp(prefix="job-")
    R.late_report_audit(spark, land, out)
    add_files(land, files, 2, 4)
    streamed = R.late_report_audit(spark, land, out)
    one_go = R.stream_late_report_audit(spark, odd)
    assert sorted(streamed.collect()) == sorted(one_go.collect())


def test_daily_counts_use_utc_days(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = R.stream_daily_status_counts(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(shifted) == sorted(R.stream_daily_status_counts(spark, small).collect())


def test_region_figures_restart_matches_one_go(spark, odd):
    from wellspring.sources.tables import load_register
    _, files = split_by_arrival(spark, odd)
    regions = load_register(spark, odd).select("id", "region").unionByName(
        load_register(spark, odd, "test_values").select("id", "region"))
    land = landing(files, 2)
    out = tempfile.mkdtemp(prefix="job-")
    R.region_status(spark, land, regions, out)
    add_files(land, files, 2, 4)
    streamed = R.region_status(spark, land, regions, out)
    one_go = R.region_status(spark, landing(files, 4), regions, tempfile.mkdtemp(prefix="job-"))
    assert sorted(streamed.collect()) == sorted(one_go.collect())
