"""Small labelled graphs: matrices, power iteration and PageRank per graph."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from samples import data_dir, write_small_graphs
from linkweave.plans import small_graph_reports as sr

# The five-node graph without dangling nodes (graph 1) and the one where E dangles (graph 2).
F1 = [("A", "B"), ("A", "D"), ("B", "C"), ("B", "E"), ("C", "D"), ("D", "E"), ("E", "A"), ("E", "B"), ("E", "C")]
F2 = [("A", "B"), ("A", "C"), ("A", "D"), ("B", "D"), ("B", "E"), ("C", "A"), ("C", "E"), ("D", "B")]


def _write(spark, folder):
    rows = [(1, s, d) for s, d in F1] + [(2, s, d) for s, d in F2] + [(2, "A", "B")]
    return write_small_graphs(spark, folder, rows)


def test_f1_steady_state(spark, fresh_dir):
    _write(spark, fresh_dir)
    final = {(r["graph_id"], r["node"]): r["prob"] for r in sr.power_iteration(spark, fresh_dir).collect()}
    expected = [0.10526316, 0.15789474, 0.18421053, 0.23684211, 0.31578947]
    for label, value in zip("ABCDE", expected):
        assert abs(final[(1, label)] - value) < 1e-8
    first = {r["graph_id"]: r["first_step"] for r in sr.power_iteration_first_converged(spark, fresh_dir).collect()}
    assert first[1] == 7


def test_f2_leaks_mass(spark, fresh_dir):
    _write(spark, fresh_dir)
    trace = {r["step"]: r for r in sr.power_iteration_trace(spark, fresh_dir).collect() if r["graph_id"] == 2}
    assert [round(trace[s]["total_mass"], 8) for s in range(4)] == [1.0, 1.0, 0.5, 0.125]


def test_matrices(spark, fresh_dir):
    _write(spark, fresh_dir)
    matrix = sr.small_graph_adjacency_matrix(spark, fresh_dir).collect()
    assert len(matrix) == 50 and sum(r["value"] for r in matrix) == len(F1) + len(F2)
    lists = {(r["graph_id"], r["node"]): r["neighbors"] for r in sr.small_graph_adjacency_list(spark, fresh_dir).collect()}
    assert lists[(2, "E")] == [] and lists[(2, "A")] == ["B", "C", "D"]
    probs = {(r["graph_id"], r["src"], r["dst"]): r["prob"] for r in sr.small_graph_transitions(spark, fresh_dir).collect()}
    assert abs(probs[(1, "E", "C")] - 1 / 3) < 1e-15


def test_pagerank_matches_dense_model(spark):
    folder = data_dir("odd")
    rows = spark.read.parquet(folder + "/small_graphs.parquet").collect()
    graphs = {}
    for r in rows:
        nodes, edges = graphs.setdefault(r["graph_id"], (set(), set()))
        nodes.add(r["src"])
        if r["dst"] is not None:
            nodes.add(r["dst"])
            edges.add((r["src"], r["dst"]))
    got = {(r["graph_id"], r["node"]): r["rank"] for r in sr.small_graph_pagerank(spark, folder).collect()}
    assert len(got) == sum(len(n) for n, _ in graphs.values())
    for gid, (nodes, edges) in graphs.items():
        ids = sorted(nodes)
        index = {v: i for i, v in enumerate(ids)}
        t = np.zeros((len(ids), len(ids)))
        for s, d in edges:
            t[index[s], index[d]] = 1.0
        deg = t.sum(axis=1)
        t[deg > 0] /= deg[deg > 0, None]
        r = np.full(len(ids), 1 / len(ids))
        for _ in range(20):
            r = 0.15 / len(ids) + 0.85 * (r[deg == 0].sum() / len(ids) + r @ t)
        for v, i in index.items():
            assert abs(got[(gid, v)] - r[i]) < 1e-12
