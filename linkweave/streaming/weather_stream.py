"""Streaming weather observations into a Parquet folder, keeping rows before a cutoff.

Files are picked up in arrival (load) order. No watermark is set: observations that
arrive days late are kept like any other row. The Parquet file sink records every
committed micro-batch in its own metadata log, so a query restarted from its
checkpoint writes each input row exactly once, and readers of the folder only see
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkweave.plans.weather_reports import CUTOFF, WEATHER_SCHEMA, before_cutoff
from linkweave.streaming.link_stream import FILES_PER_BATCH, file_stream


def weather_stream(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of observations from the Parquet table at ``path``, with the declared schema."""
    return file_stream(spark, path, WEATHER_SCHEMA, max_files)


def start_cutoff_sink(
    obs: DataFrame, out_path: str, checkpoint: str, cutoff: str = CUTOFF, available_now: bool = True
) -> StreamingQuery:
    """Append the observations strictly before ``cutoff`` to the Parquet folder ``out_path``."""
    writer = (
        before_cutoff(obs, cutoff)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("weather_cutoff_sink")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sunk_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed rows of the sink folder."""
    return spark.read.schema(WEATHER_SCHEMA).parquet(out_path)
