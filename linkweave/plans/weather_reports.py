"""Reports over raw weather observations (``weather_obs``).

Observation times are timestamps without zone. The cutoff is a typed
``timestamp_ntz`` literal, so the comparison never depends on the session time zone
and Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.session import new_run_dir
from linkweave.sources.link_dump import table_path

# Declared schema of the observations table.
WEATHER_SCHEMA = (
    "station string, obs_time timestamp_ntz, report_type string, temp_c double, "
    "dew_point_c double, wind_dir_deg int, wind_speed_ms double, pressure_hpa double, "
    "precip_mm double, remarks string, ingested_at timestamp_ntz"
)
CUTOFF = "2015-01-02 00:00:00"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def scan_weather(spark: SparkSession, folder: str) -> DataFrame:
    """All observations with the declared schema (copies, nulls and NaN kept)."""
    return spark.read.schema(WEATHER_SCHEMA).parquet(table_path(folder, "weather_obs"))


def before_cutoff(obs: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Rows with ``obs_time`` strictly before ``cutoff``; null times are excluded."""
    return obs.filter(F.col("obs_time") < ntz(cutoff))


def weather_before_cutoff(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Observations strictly before 2015-01-02 00:00:00."""
    return before_cutoff(scan_weather(spark, folder), cutoff)


def summary(obs: DataFrame) -> DataFrame:
    """``n`` rows and the latest ``obs_time`` formatted to seconds (null if none)."""
    return obs.agg(
        F.count("*").alias("n"),
        F.date_format(F.max("obs_time"), SECONDS_FORMAT).alias("max_obs_time"),
    )


def weather_max_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and latest observation time of the whole table."""
    return summary(scan_weather(spark, folder))


def weather_cutoff_roundtrip(
    spark: SparkSession, folder: str, out_path: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Filter to the cutoff, overwrite a Parquet folder, read it back and summarise it.

    The overwrite replaces any earlier content and schema at ``out_path``.
    """
    out_path = out_path or new_run_dir(spark, "weather-before-cutoff")
    weather_before_cutoff(spark, folder, cutoff).write.mode("overwrite").parquet(out_path)
    return summary(spark.read.schema(WEATHER_SCHEMA).parquet(out_path))


FIRST_HOUR, LAST_HOUR = "2015-01-01 00:00:00", "2015-01-31 23:00:00"


def weather_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day of observation: reports by type, and the share that was loaded a day late or more."""
    reports = scan_weather(spark, folder).distinct().filter(F.col("obs_time").isNotNull())
    of_type = lambda kind: F.count(F.when(F.col("report_type") == kind, 1)).alias(f"n_{kind}")
    late = F.col("ingested_at") >= F.col("obs_time") + F.expr("INTERVAL 24 HOURS")
    return reports.groupBy("station", F.col("obs_time").cast("date").alias("day")).agg(
        F.count("*").alias("n_reports"),
        *map(of_type, ("hourly", "special", "daily")),
        F.avg(late.cast("int")).alias("late_share"),
    )


def weather_features_hourly(
    spark: SparkSession, folder: str, first: str = FIRST_HOUR, last: str = LAST_HOUR
) -> DataFrame:
    """The last reading of each kind that was known at every full hour, per station.

    A reading is known from the first full hour at which it has been both made and loaded. Readings are reduced to the
    latest of each station and hour before they are carried forward, so a busy station costs no more than a quiet one.
    """
    obs = scan_weather(spark, folder)
    known = F.greatest("obs_time", "ingested_at")
    full = known.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(known))
    since = F.greatest(F.when(full < known, full + F.expr("INTERVAL 1 HOUR")).otherwise(full), ntz(first))
    kinds = ("temp_c", "pressure_hpa", "wind_speed_ms")

    def latest(kind: str) -> Column:
        usable = F.col(kind).isNotNull() & ~F.isnan(kind)
        return F.max(F.when(usable, F.struct("obs_time", "ingested_at", kind))).alias(kind)

    readings = (
        obs.filter("obs_time IS NOT NULL AND ingested_at IS NOT NULL")
        .withColumn("hour", since)
        .filter(F.col("hour") <= ntz(last))
        .groupBy("station", "hour")
        .agg(*map(latest, kinds))
    )
    hours = F.explode(F.sequence(ntz(first), ntz(last), F.expr("INTERVAL 1 HOUR")))
    every = obs.select("station").distinct().select("station", hours.alias("hour"))
    so_far = Window.partitionBy("station").orderBy("hour")
    return every.join(readings, ["station", "hour"], "left").select(
        "station", "hour", *(F.max(kind).over(so_far)[kind].alias(kind) for kind in kinds)
    )


def weather_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: nulls, NaN and their share; for numbers also their range, mean and exact median.

    Numbers are counted by value first. Readings have few decimals, so what is sorted for the medians is short.
    """
    obs = scan_weather(spark, folder)
    nan = {name: F.count_if(F.isnan(name)) if kind == "double" else F.lit(0) for name, kind in obs.dtypes}
    counts = F.array(*(F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("n_null"), nan[name].cast("bigint").alias("n_nan")) for name in obs.columns))
    missing = obs.agg(F.count("*").alias("n_rows"), counts.alias("columns")).select("n_rows", F.inline("columns"))

    numbers = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name, kind in obs.dtypes if kind in ("double", "int")))
    values = obs.select(F.inline(numbers)).filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("column_name").orderBy("value"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    middle = lambda place: F.min(F.when(F.col("so_far") >= place, F.col("value")))
    described = values.select("*", so_far.alias("so_far"), total.alias("total")).groupBy("column_name").agg(
        F.min("value").alias("min_value"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        ((middle(F.floor((F.col("total") + 1) / 2)) + middle(F.floor(F.col("total") / 2) + 1)) / 2).alias("median_value"),
        F.max("value").alias("max_value"),
    )
    share = F.try_divide(F.col("n_null") + F.col("n_nan"), F.col("n_rows")).alias("missing_share")
    return missing.join(described, "column_name", "left").select("column_name", "n_null", "n_nan", share, "min_value", "mean_value", "median_value", "max_value")
