"""Weather filtering, Parquet and text sinks, file listings and round trips."""

from __future__ import annotations

import datetime
import os
import tempfile
import time
from pathlib import Path

import pytest

from linkweave.llm.tables import Tables
from linkweave.plans import weather_reports as wr

T = datetime.datetime


def _write_weather(spark, folder):
    # Made-up observations: one exactly at the cutoff, one without a time, one copy.
    rows = [
        ("ST1", T(2015, 1, 1, 23, 59, 59), "hourly", 1.5, None, 90, 2.0, None, None, None, T(2015, 1, 2, 0, 5)),
        ("ST1", T(2015, 1, 1, 23, 59, 59), "hourly", 1.5, None, 90, 2.0, None, None, None, T(2015, 1, 2, 0, 5)),
        ("ST2", T(2015, 1, 2, 0, 0, 0), "special", float("nan"), None, None, None, None, None, "x", T(2015, 1, 2)),
        ("ST3", None, "daily", None, None, None, None, None, None, None, T(2015, 1, 3)),
        ("ST3", T(2015, 1, 1, 6, 0, 0), "daily", -3.0, -5.0, 10, 1.0, 1010.0, 0.2, None, T(2015, 1, 11)),
    ]
    spark.createDataFrame(rows, wr.WEATHER_SCHEMA).write.parquet(os.path.join(folder, "weather_obs.parquet"))
    return folder


def test_cutoff_is_strict_and_drops_null_times(spark, fresh_dir):
    _write_weather(spark, fresh_dir)
    kept = wr.weather_before_cutoff(spark, fresh_dir).collect()
    assert len(kept) == 3 and all(r["obs_time"] < T(2015, 1, 2) for r in kept)
    summary = wr.weather_max_timestamp(spark, fresh_dir).first()
    assert (summary["n"], summary["max_obs_time"]) == (5, "2015-01-02 00:00:00")
    out = wr.weather_cutoff_roundtrip(spark, fresh_dir, out_path=fresh_dir + "/out").first()
    assert (out["n"], out["max_obs_time"]) == (3, "2015-01-01 23:59:59")


def test_cutoff_does_not_depend_on_session_zone(spark, fresh_dir):
    _write_weather(spark, fresh_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert wr.weather_before_cutoff(spark, fresh_dir).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cutoff_filter_reaches_the_scan(spark, fresh_dir):
    _write_weather(spark, fresh_dir)
    plan = wr.weather_before_cutoff(spark, fresh_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(obs_time), LessThan(obs_time," in plan


def test_shuffled_files_go_once_a_table_is_stored(spark):
    shuffled = lambda: {path for root in Path(tempfile.gettempdir()).glob("blockmgr-*") for path in root.glob("*/shuffle_*.data")}
    before = shuffled()
    Tables(spark, "shuffled").store(spark.range(1000).repartition(3, "id"))
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
