"""Distances, components, reach, files and titles on small random graphs, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import brute
import pytest
from samples import write_lines
from linkweave.plans.weather_reports import WEATHER_SCHEMA, weather_features_hourly, weather_station_daily


def random_lines(seed: int, pages: int = 40, lines: int = 45) -> list[str]:
    rng = random.Random(seed)
    dicts = ({rng.randrange(1, pages): rng.randrange(1, 4) for _ in range(rng.randrange(3))} for _ in range(lines))
    return [f"{rng.randrange(1, pages)}\t{ {str(k): v for k, v in own.items()} }" for own in dicts]


def distances(start, after):
    hops, queue = {start: 0}, [start]
    for u in queue:
        for v in after[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    return hops


@pytest.fixture(scope="module", params=[1, 2])
def network(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("network"))
    lines = random_lines(request.param)
    write_lines(spark, folder, lines)
    vertices, edges = brute.graph_of(lines)
    after = defaultdict(set)
    for source, target in edges:
        after[source].add(target)
    return folder, lines, vertices, edges, after


def test_weather_reports(spark, fresh_dir):
    # Invented readings of two stations.
    t, nan = datetime(2015, 1, 1), float("nan")
    made = [("A", 30, "hourly", 1.0, 5.0, 40), ("A", 30, "hourly", 1.0, 5.0, 40), ("A", 50, "special", nan, 6.0, 2000), ("A", 90, "daily", 3.0, None, 95), ("B", None, "daily", 9.0, 9.0, 5), ("B", -600, "other", 7.0, None, -500), ("A", 30, "x", 2.0, None, 40)]
    at = lambda minutes: None if minutes is None else t + timedelta(minutes=minutes)
    rows = [(s, at(o), kind, temp, None, None, None, pressure, None, None, at(i)) for s, o, kind, temp, pressure, i in made]
    spark.createDataFrame(rows, WEATHER_SCHEMA).write.parquet(f"{fresh_dir}/weather_obs.parquet")
    hours = {(r.station, r.hour): (r.temp_c, r.pressure_hpa, r.wind_speed_ms) for r in weather_features_hourly(spark, fresh_dir).collect()}
    assert len(hours) == 2 * 744
    assert hours["A", t] == (None, None, None) and hours["A", at(60)] == (2.0, 5.0, None)
    assert hours["A", at(120)] == (3.0, 5.0, None) and hours["A", at(2040)] == (3.0, 6.0, None)
    assert hours["B", t] == hours["B", datetime(2015, 1, 31, 23)] == (7.0, None, None)
    days = {(r.station, str(r.day)): tuple(r)[2:] for r in weather_station_daily(spark, fresh_dir).collect()}
    assert days == {("A", "2015-01-01"): (4, 1, 1, 1, 0.25), ("B", "2014-12-31"): (1, 0, 0, 0, 0.0)}
