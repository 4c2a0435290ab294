"""Resuming, shuffles per step, streams over both table layouts, and reports that had only been checked in part."""

from __future__ import annotations

import os
import shutil

import pytest
from samples import F3_LINES, F3_PAGERANK_20, data_dir, write_lines, write_small_graphs
from pyspark.sql import functions as F

from linkweave.operators import pagerank as pr
from linkweave.operators import stats
from linkweave.operators.propagation import RankRun, apply_step, build_transitions, weighted_pagerank_rule
from linkweave.plans import small_graph_reports, stream_reports
from linkweave.plans import link_reports as lr
from linkweave.plans.weather_reports import weather_before_cutoff


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_threshold", [200_000, 1])
def test_steps_shuffle_ranks_only(spark, fresh_dir, hot_threshold):
    write_lines(spark, fresh_dir, F3_LINES)
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")
    try:
        graph = lr.stored_graph(spark, fresh_dir)
        run = RankRun(spark, graph, weighted_pagerank_rule(), hot_threshold=hot_threshold)
        transitions = run._transitions()
        ranks = graph.vertices.withColumn("rank", F.lit(0.1))
        lines = plan(apply_step(ranks, transitions, 0.0, 1.0, 0.0)).split("\n")
        cached = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        depth = len(lines[cached]) - len(lines[cached].lstrip(" :+-*"))
        above = []
        for line in reversed(lines[:cached]):
            own = len(line) - len(line.lstrip(" :+-*"))
            if own < depth:
                above.append(line)
                depth = own
            if "SortMergeJoin" in line:
                break
        assert "SortMergeJoin" in above[-1] and not any("Exchange" in line for line in above)
    finally:
        spark.conf.set(joins, before)


def test_hot_sources_stay_few_enough_to_broadcast(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    edges = lr.stored_graph(spark, fresh_dir).edges
    wide, narrow = build_transitions(edges, hot_threshold=1), build_transitions(edges, hot_threshold=1, max_hot=8)
    assert narrow.n_hot < wide.n_hot <= edges.count()
    chances = lambda built: {(r.src, r.dst): r.p for r in built.table.collect()}
    assert chances(wide) == chances(narrow)


def test_runs_in_one_folder_keep_apart(spark, fresh_dir):
    write_lines(spark, fresh_dir + "/one", F3_LINES)
    write_lines(spark, fresh_dir + "/two", F3_LINES[:6])
    run = fresh_dir + "/run"
    ranks = lambda folder, **more: {r.id: r["rank"] for r in lr.pagerank(spark, fresh_dir + folder, **more).collect()}
    lr.pagerank(spark, fresh_dir + "/one", steps=3, run_dir=run)
    assert ranks("/one", steps=20, run_dir=run) == pytest.approx(F3_PAGERANK_20)
    assert ranks("/two", run_dir=run) == pytest.approx(ranks("/two"))
    assert ranks("/one", alpha=0.5, run_dir=run) == pytest.approx(ranks("/one", alpha=0.5))


@pytest.fixture(params=["file", "folder"])
def layout(request, spark, fresh_dir):
    """Tables of the odd rows, as one file each or as folders of part files."""
    for name in ("link_lines", "weather_obs"):
        source, target = f"{data_dir('odd')}/{name}.parquet", f"{fresh_dir}/{name}.parquet"
        if request.param == "folder":
            spark.read.parquet(source).repartition(3).write.parquet(target)
        else:
            shutil.copyfile(source, target)
        assert os.path.isdir(f"{fresh_dir}/{name}.parquet") == (request.param == "folder")
    return fresh_dir


def test_streams_return_what_the_reports_do(spark, layout):
    as_set = lambda df: sorted(map(repr, df.collect()))
    out = layout + "/out"
    for _ in range(2):  # the second run finds nothing new
        records = stream_reports.stream_adjacency_ingest(spark, layout, out + "/a")
        assert as_set(records.drop("links")) == as_set(lr.parse_adjacency_lines(spark, layout).drop("links"))
        assert as_set(stream_reports.stream_out_degree(spark, layout, out + "/b")) == as_set(lr.out_degree(spark, layout))
        counts = stream_reports.stream_graph_counts(spark, layout, out + "/c").first()
        assert counts.n_nodes == lr.count_nodes(spark, layout).first().n
        assert counts.n_dangling == lr.count_dangling(spark, layout).first().n
        sunk = stream_reports.stream_weather_cutoff_sink(spark, layout, out + "/d")
        assert sunk.count() == weather_before_cutoff(spark, layout).count() > 0


def test_line_breaks_inside_a_line_are_invalid(spark, fresh_dir):
    # Deliberately corrupted lines: a line break after the id, after a count and before the closing brace.
    bad = ["17\r\t{'4': 1}", "18\t{'4': 1\r}", "20\t{'4': 1, '5': 2\n}"]
    write_lines(spark, fresh_dir, [*bad, "21\t{'4': 1}\r"])
    assert {r.value for r in lr.bad_adjacency_lines(spark, fresh_dir).collect()} == set(bad)
    assert [r.id for r in lr.parse_adjacency_lines(spark, fresh_dir).collect()] == [21]


def test_quantiles_are_tight(spark):
    folder = data_dir("sf0.01")
    degrees = sorted(r.out_degree for r in lr.out_degree(spark, folder).collect())
    for row in lr.approx_out_degree_quantiles(spark, folder).collect():
        below = sum(d < row["value"] for d in degrees) / len(degrees)
        assert below <= row["q"] + 0.01


def test_row_order_of_sorted_reports(spark):
    folder = data_dir("sf0.001")
    ids = [r.id for r in lr.sort_by_key(spark, folder).select("id").collect()]
    assert ids == sorted(ids)
    heads = [r.line_no for r in lr.head_lines(spark, folder).collect()]
    assert heads == sorted(heads) and len(heads) == 10


def test_given_start_and_start_effect(spark, fresh_dir):
    # Graph 1 keeps the start apart for ever; in graph 2 it doesn't matter; graph 3 has a single node.
    write_small_graphs(spark, fresh_dir, [(1, "A", "A"), (1, "B", "B"), (2, "A", "B"), (2, "B", "B"), (3, "x", None)])
    found = {tuple(r) for r in small_graph_reports.start_state_effect(spark, fresh_dir).collect()}
    assert found == {(1, 2, 2.0, True), (2, 2, 0.0, False), (3, 1, 0.0, False)}
    start = spark.createDataFrame([(1, "B", 0.75), (1, "A", 0.25)], "graph_id bigint, node string, prob double")
    final = small_graph_reports.power_iteration(spark, fresh_dir, start=start).collect()
    assert {(r.graph_id, r.node, r.prob) for r in final} == {(1, "A", 0.25), (1, "B", 0.75), (2, "A", 0.0), (2, "B", 1.0), (3, "x", 0.0)}


def test_text_ids(spark):
    links = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", "C")], "src string, dst string")
    from linkweave.operators.graph import adjacency_list, graph_from_edges

    graph = graph_from_edges(links)
    assert {r.id: r.neighbors for r in adjacency_list(graph).collect()} == {"A": ["B", "C"], "B": ["A"], "C": []}
    top = stats.top_k(pr.pagerank(spark, graph, steps=5).ranks, stats.rank_order(), 1).first()
    assert top.id == "A"
