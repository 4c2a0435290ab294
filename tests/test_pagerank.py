"""PageRank and random walks: published values, a dense NumPy model, salted hubs."""

from __future__ import annotations

import random

import brute
import pytest
from samples import F3_LINES, F3_PAGERANK_20, F3_UNWEIGHTED_10, data_dir, write_lines
from pyspark.sql import functions as F

from linkweave.operators import pagerank as pr
from linkweave.operators.propagation import distance_to_limit
from linkweave.plans import link_reports as lr
from linkweave.sources import link_dump


def _ranks(result):
    return {r["id"]: r["rank"] for r in result.ranks.collect()}


def test_f3_weighted_twenty_steps(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    ranks = _ranks(pr.pagerank(spark, lr.load_graph(spark, fresh_dir), steps=20))
    assert set(ranks) == set(F3_PAGERANK_20)
    for node, value in F3_PAGERANK_20.items():
        assert abs(ranks[node] - value) < 1e-12
    assert abs(sum(ranks.values()) - 1.0) < 1e-12


def test_f3_salted_hubs_give_the_same_ranks(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    graph = lr.load_graph(spark, fresh_dir)
    plain = _ranks(pr.pagerank(spark, graph, steps=20))
    salted = _ranks(pr.pagerank(spark, graph, steps=20, hot_threshold=1))
    assert set(plain) == set(salted)
    assert max(abs(plain[k] - salted[k]) for k in plain) < 1e-15


def test_f3_unweighted_ten_steps(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    ranks = _ranks(pr.pagerank_unweighted(spark, lr.load_graph(spark, fresh_dir), steps=10))
    for node, value in F3_UNWEIGHTED_10.items():
        assert abs(ranks[node] - value) < 1e-9
    assert abs(sum(ranks.values()) - 11) < 1e-9


def test_trace_and_resume(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    graph = lr.load_graph(spark, fresh_dir)
    run_dir = fresh_dir + "/run"
    first = pr.pagerank(spark, graph, steps=4, run_dir=run_dir)
    resumed = pr.pagerank(spark, graph, steps=20, run_dir=run_dir)
    assert first.steps == 4 and resumed.steps == 20
    ranks = _ranks(resumed)
    assert max(abs(ranks[k] - v) for k, v in F3_PAGERANK_20.items()) < 1e-12
    trace = pr.trace(resumed).orderBy("step").collect()
    assert [r["step"] for r in trace] == list(range(1, 21))
    assert all(abs(r["total_mass"] - 1) < 1e-12 for r in trace)
    assert abs(trace[0]["dangling_mass"] - 1 / 11) < 1e-15


def test_converged_stops_below_tolerance(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    result = pr.pagerank_converged(spark, lr.load_graph(spark, fresh_dir), tol=1e-6, cap=200)
    l1 = {r["step"]: r["l1_change"] for r in pr.trace(result).collect()}
    assert l1[result.steps] < 1e-6
    assert all(l1[s] >= 1e-6 for s in range(1, result.steps))


def test_matches_dense_model_on_tables(spark):
    folder = data_dir("sf0.001")
    values = [r["value"] for r in link_dump.read_link_lines(spark, folder).collect()]
    vertices, edges = brute.graph_of(values)
    expected = brute.pagerank(vertices, edges, 10)
    got = {r["id"]: r["rank"] for r in lr.pagerank(spark, folder).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-13
    walk = {r["id"]: r["prob"] for r in lr.link_graph_markov_steps(spark, folder).collect()}
    expected_walk = brute.random_walk(vertices, edges, 10)
    assert max(abs(walk[k] - expected_walk[k]) for k in walk) < 1e-13
    lib = {r["id"]: r["rank"] for r in lr.pagerank_unweighted(spark, folder).collect()}
    expected_lib = brute.library_pagerank(vertices, edges, 10)
    assert max(abs(lib[k] - expected_lib[k]) for k in lib) < 1e-9


def test_ranking_reports(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    ranks = {r["id"]: r["rank"] for r in lr.pagerank(spark, fresh_dir).collect()}
    expected = sorted(ranks, key=lambda k: (-round(ranks[k], 10), k))
    top = lr.top_ranked(spark, fresh_dir, k=5).orderBy("pos").collect()
    assert [r["id"] for r in top] == expected[:5]
    assert [r["pos"] for r in top] == [1, 2, 3, 4, 5]
    rank_slice = lr.rank_slice(spark, fresh_dir, first=7, last=11).orderBy("pos").collect()
    assert [r["pos"] for r in rank_slice] == [7, 8, 9, 10, 11]
    assert [r["id"] for r in rank_slice] == [7, 8, 9, 10, 11]
    comparison = lr.rank_comparison(spark, fresh_dir)
    positions = sorted(r["weighted_pos"] for r in comparison.collect())
    assert positions == list(range(1, 12))
    mass = lr.rank_mass(spark, fresh_dir).first()
    assert abs(mass["total_mass"] - 1) < 1e-12
    inflow = lr.rank_contributions(spark, fresh_dir).agg(F.sum("inflow")).first()[0]
    assert abs(inflow - 10 / 11) < 1e-12


@pytest.mark.parametrize("seed", range(4))
def test_distance_to_the_limit_is_never_underrated(seed):
    # A ring with a few random links mixes slowly.
    rng = random.Random(seed)
    edges = {(i, (i + 1) % 60): 1 for i in range(59)} | {(rng.randrange(60), rng.randrange(60)): 3 for _ in range(9 * seed)}
    vertices = set(range(60))
    limit, before = brute.pagerank(vertices, edges, 500), brute.pagerank(vertices, edges, 0)
    for step in range(1, 80, 3):
        before, now = brute.pagerank(vertices, edges, step - 1), brute.pagerank(vertices, edges, step)
        moved = {v: abs(now[v] - before[v]) for v in vertices}
        stats = {"l1": sum(moved.values()), "relative": max(moved[v] / now[v] for v in vertices)}
        bound = distance_to_limit(stats, len(vertices), 0.15)
        assert max(abs(now[v] - limit[v]) / limit[v] for v in vertices) <= bound * (1 + bound) + 1e-12
