"""Streaming jobs run over a data folder until every available file is processed.

Each function streams one table of ``folder`` (one Parquet file or a folder of part files), runs the query with an available-now trigger, and returns the
final state as a batch DataFrame. Output and checkpoints go under ``out_dir`` or a
fresh folder in the work folder; running again on the same ``out_dir`` resumes from
the checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.session import new_run_dir
from linkweave.sources.link_dump import table_path
from linkweave.streaming import link_stream as ls
from linkweave.streaming import weather_stream as ws


def _out(spark: SparkSession, out_dir: str | None, kind: str) -> str:
    return (out_dir or new_run_dir(spark, kind)).rstrip("/")


def stream_adjacency_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the dump, appending parsed records and quarantined lines; returns the records."""
    out_dir = _out(spark, out_dir, "stream-ingest")
    ls.run_to_end(ls.start_ingest(ls.line_stream(spark, table_path(folder, "link_lines")), out_dir))
    return ls.ingested_records(spark, out_dir)


def stream_out_degree(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the dump keeping edge weights current; returns the out-degree table."""
    out_dir = _out(spark, out_dir, "stream-out-degree")
    ls.run_to_end(ls.start_out_degree(ls.line_stream(spark, table_path(folder, "link_lines")), out_dir))
    return ls.current_out_degree(spark, out_dir)


def stream_graph_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the dump keeping node states current; returns record, node and dangling counts."""
    out_dir = _out(spark, out_dir, "stream-graph-counts")
    ls.run_to_end(ls.start_graph_counts(ls.line_stream(spark, table_path(folder, "link_lines")), out_dir))
    return ls.current_graph_counts(spark, out_dir)


def stream_weather_cutoff_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream observations, appending those before the cutoff to Parquet; returns the folder's rows."""
    out_dir = _out(spark, out_dir, "stream-weather")
    query = ws.start_cutoff_sink(
        ws.weather_stream(spark, table_path(folder, "weather_obs")), f"{out_dir}/rows", f"{out_dir}/_checkpoint"
    )
    ls.run_to_end(query)
    return ws.sunk_rows(spark, f"{out_dir}/rows")
