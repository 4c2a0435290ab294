"""DuckDB statements of what the weather reports return, for tests.

The cutoff is a plain timestamp literal compared with the zone-less ``obs_time``.
"""

from __future__ import annotations

SCAN_WEATHER_SQL = """
SELECT station, obs_time, report_type, temp_c, dew_point_c, wind_dir_deg, wind_speed_ms,
       pressure_hpa, precip_mm, remarks, ingested_at
FROM weather_obs
"""

WEATHER_BEFORE_CUTOFF_SQL = SCAN_WEATHER_SQL + "WHERE obs_time < TIMESTAMP '2015-01-02 00:00:00'"

WEATHER_MAX_TIMESTAMP_SQL = """
SELECT count(*)::BIGINT AS n, strftime(max(obs_time), '%Y-%m-%d %H:%M:%S') AS max_obs_time FROM weather_obs
"""

WEATHER_CUTOFF_ROUNDTRIP_SQL = """
SELECT count(*)::BIGINT AS n, strftime(max(obs_time), '%Y-%m-%d %H:%M:%S') AS max_obs_time
FROM weather_obs WHERE obs_time < TIMESTAMP '2015-01-02 00:00:00'
"""

NUMBERS = ("temp_c", "dew_point_c", "wind_dir_deg", "wind_speed_ms", "pressure_hpa", "precip_mm")
OTHERS = ("station", "obs_time", "report_type", "remarks", "ingested_at")

WEATHER_PROFILE_SQL = " UNION ALL ".join(
    [
        f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) FILTER (isnan({name}::DOUBLE)) AS n_nan,
       (count(*) - count({name}) + count(*) FILTER (isnan({name}::DOUBLE))) / count(*) AS missing_share,
       min({name}::DOUBLE) FILTER (NOT isnan({name}::DOUBLE)), avg({name}::DOUBLE) FILTER (NOT isnan({name}::DOUBLE)),
       median({name}::DOUBLE) FILTER (NOT isnan({name}::DOUBLE)), max({name}::DOUBLE) FILTER (NOT isnan({name}::DOUBLE))
FROM weather_obs"""
        for name in NUMBERS
    ]
    + [f"SELECT '{name}', count(*) - count({name}), 0, (count(*) - count({name})) / count(*), NULL, NULL, NULL, NULL FROM weather_obs" for name in OTHERS]
)
