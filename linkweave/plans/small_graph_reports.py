"""Reports over the ``small_graphs`` table (many small labelled graphs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import small_graphs as sg
from linkweave.session import new_run_dir
from linkweave.sources.link_dump import table_path

POWER_STEPS = 10
PAGERANK_STEPS = 20


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("graph_id bigint, src string, dst string").parquet(table_path(folder, "small_graphs"))


def small_graph_adjacency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0/1 adjacency matrix of every graph."""
    return sg.adjacency_matrix(_rows(spark, folder))


def small_graph_adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted out-neighbour list of every node of every graph."""
    return sg.adjacency_list(_rows(spark, folder))


def small_graph_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Row-normalised transition matrix of every graph (non-zero entries)."""
    return sg.transitions(_rows(spark, folder))


def _states(spark: SparkSession, folder: str, start: DataFrame | None = None) -> DataFrame:
    """The states of all steps, written once to the work folder."""
    path = new_run_dir(spark, "power-iteration")
    sg.power_states(_rows(spark, folder), POWER_STEPS, start).write.parquet(path)
    return spark.read.parquet(path)


def power_iteration(
    spark: SparkSession, folder: str, trace_path: str | None = None, start: DataFrame | None = None
) -> DataFrame:
    """State after ten squaring steps from ``start``, or else the smallest label; the trace is written alongside."""
    states = _states(spark, folder, start)
    trace_path = trace_path or new_run_dir(spark, "power-iteration-trace")
    sg.power_trace(states).write.mode("overwrite").parquet(trace_path)
    return states.filter(F.col("step") == POWER_STEPS - 1).select("graph_id", "node", "prob")


def power_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph and step: total mass, largest change, converged at 8 decimals."""
    return sg.power_trace(_states(spark, folder))


def power_iteration_first_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph: first converged step (null if none) and the mass at the last step."""
    trace = power_iteration_trace(spark, folder)
    return sg.first_converged(trace, POWER_STEPS - 1)


def start_state_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the start node changes where each graph's power iteration ends, and by how much."""
    return sg.start_effect(_rows(spark, folder), POWER_STEPS)


def small_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every graph: teleport 0.15, twenty steps, unit weights."""
    return sg.pagerank(_rows(spark, folder), PAGERANK_STEPS)
