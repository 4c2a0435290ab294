"""Rank runs over a graph that is cut into many blocks."""

from __future__ import annotations

import random

import brute
import pytest

from linkweave.operators import link_blocks
from linkweave.operators import pagerank as pr
from linkweave.operators.graph import LinkGraph


@pytest.fixture()
def graph(spark, monkeypatch):
    """A random graph with a page that all others link to; pages from 80 on are dangling. Few links make a block."""
    monkeypatch.setattr(link_blocks, "LINKS_PER_BLOCK", 40)
    monkeypatch.setattr(link_blocks, "LEAST_LINKS", 100)
    rng = random.Random(5)
    edges = {(i, rng.randrange(100) * 7919 - 3000): rng.randrange(1, 400) for i in range(80) for _ in range(4)} | {(i, 99): 1 for i in range(80)}
    vertices = set(range(100)) | {dst for _, dst in edges}
    linking = {src for src, _ in edges}
    rows = spark.createDataFrame([(*edge, weight) for edge, weight in edges.items()], "src bigint, dst bigint, weight bigint")
    pages = spark.createDataFrame([(v, v not in linking) for v in vertices], "id bigint, dangling boolean")
    return LinkGraph(rows, pages), vertices, edges


def _ranks(result):
    return {r["id"]: r["rank"] for r in result.ranks.collect()}


def test_blocks_give_the_ranks_of_the_dense_model(spark, graph):
    graph, vertices, edges = graph
    assert _ranks(pr.pagerank(spark, graph, 4)) == pytest.approx(brute.pagerank(vertices, edges, 4), rel=1e-12)
    assert _ranks(pr.random_walk(spark, graph, 3)) == pytest.approx(brute.random_walk(vertices, edges, 3), rel=1e-12)
    assert _ranks(pr.pagerank_unweighted(spark, graph, 3)) == pytest.approx(brute.library_pagerank(vertices, edges, 3), rel=1e-12)


def test_a_stopped_run_continues_from_its_blocks(spark, graph, fresh_dir, monkeypatch):
    graph, vertices, edges = graph
    step, done = link_blocks.LinkBlocks.step, []

    def stopping(self, *args):
        if len(done) == 2:
            done.append("stopped")
            raise RuntimeError("stopped for the test")
        done.append("step")
        return step(self, *args)

    monkeypatch.setattr(link_blocks.LinkBlocks, "step", stopping)
    with pytest.raises(RuntimeError):
        pr.pagerank(spark, graph, 4, run_dir=fresh_dir)
    assert _ranks(pr.pagerank(spark, graph, 4, run_dir=fresh_dir)) == pytest.approx(brute.pagerank(vertices, edges, 4), rel=1e-12)
    assert done == ["step", "step", "stopped", "step", "step"]
