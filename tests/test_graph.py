"""Graph tables, degrees and counts against a plain-Python model."""

from __future__ import annotations

import brute
from samples import F3_LINES, data_dir, write_lines

from linkweave.plans import graph_store
from linkweave.plans import link_reports as lr
from linkweave.sources import link_dump


def test_f3_structure(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    assert lr.count_nodes(spark, fresh_dir).first()["n"] == 11
    assert [r["id"] for r in lr.dangling_nodes(spark, fresh_dir).collect()] == [1]
    share = {r["node_type"]: (r["n"], r["pct"]) for r in lr.node_type_share(spark, fresh_dir).collect()}
    assert share == {"regular": (10, 90.9), "dangling": (1, 9.1)}
    degrees = {r["id"]: (r["out_degree"], r["out_links"]) for r in lr.out_degree(spark, fresh_dir).collect()}
    assert degrees[5] == (3, 5) and 1 not in degrees
    lists = {r["id"]: r["neighbors"] for r in lr.adjacency_list(spark, fresh_dir).collect()}
    assert lists[1] == [] and lists[5] == [2, 4, 6]
    probs = {(r["src"], r["dst"]): r["prob"] for r in lr.transition_matrix(spark, fresh_dir).collect()}
    assert abs(probs[(5, 4)] - 0.6) < 1e-15


def test_one_source_on_several_lines_adds_weights(spark, fresh_dir):
    # Made-up lines: source 1 appears twice, once with a repeated key.
    write_lines(spark, fresh_dir, ["1\t{'2': 1, '2': 4}", "1\t{'2': 3, '3': 1}", "1\t{'2': 3, '3': 1}", "9\t{}"])
    edges = {(r["src"], r["dst"]): r["weight"] for r in lr.link_edges(spark, fresh_dir).collect()}
    assert edges == {(1, 2): 10, (1, 3): 2}
    records = {r["id"]: (r["links"], r["n_lines"]) for r in lr.adjacency_records(spark, fresh_dir).collect()}
    assert records == {1: ({2: 10, 3: 2}, 3), 9: ({}, 1)}
    assert sorted(r["id"] for r in lr.dangling_nodes(spark, fresh_dir).collect()) == [2, 3, 9]
    assert sorted(r["id"] for r in lr.vertex_table_sources_only(spark, fresh_dir).collect()) == [1, 9]


def test_graph_matches_python_model(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        values = [r["value"] for r in link_dump.read_link_lines(spark, folder).collect()]
        vertices, edges = brute.graph_of(values)
        got_edges = {(r["src"], r["dst"]): r["weight"] for r in lr.link_edges(spark, folder).collect()}
        assert got_edges == edges
        assert {r["id"] for r in lr.vertex_table(spark, folder).collect()} == vertices
        sources = {s for s, _ in edges}
        assert {r["id"] for r in lr.dangling_nodes(spark, folder).collect()} == vertices - sources
        in_deg = {}
        for (_, d), w in edges.items():
            a, b = in_deg.get(d, (0, 0))
            in_deg[d] = (a + 1, b + w)
        assert {r["id"]: (r["in_degree"], r["in_links"]) for r in lr.in_degree(spark, folder).collect()} == in_deg


def test_out_degree_lookup_and_node_lookup(spark, fresh_dir):
    write_lines(spark, fresh_dir, F3_LINES)
    assert [tuple(r) for r in lr.out_degree_lookup(spark, fresh_dir, 5).collect()] == [(5, 3, 5)]
    assert lr.out_degree_lookup(spark, fresh_dir, 1).count() == 0
    assert lr.out_degree_lookup(spark, fresh_dir, 12345).count() == 0
    row = lr.node_lookup(spark, fresh_dir, 1).first()
    assert row["neighbors"] == [] and row["out_degree"] == 0 and abs(row["rank"] - 1 / 11) < 1e-15
    assert lr.node_lookup(spark, fresh_dir, 12345).count() == 0


def test_reciprocal_links_and_title_coverage(spark, fresh_dir):
    # Made-up lines: 1 and 2 link both ways, 3 links to itself and to 1, 4 is only linked to.
    write_lines(spark, fresh_dir, ["1\t{'2': 3, '4': 1}", "2\t{'1': 5}", "3\t{'3': 1, '1': 2}", "2\t{'3': 1}"])
    pairs = [tuple(r) for r in lr.reciprocal_links(spark, fresh_dir).collect()]
    assert pairs == [(1, 2, 3, 5)]
    import os

    titles = [(1, " One "), (2, None), (2, None), (9, "Nine")]
    spark.createDataFrame(titles, "page_id bigint, title string").write.parquet(os.path.join(fresh_dir, "page_titles.parquet"))
    row = lr.title_coverage_report(spark, fresh_dir).first()
    assert (row["n_vertices"], row["n_titled"], row["n_untitled"], row["n_index_only"], row["pct_titled"]) == (4, 1, 3, 1, 25.0)


def test_reciprocal_links_match_python_model(spark):
    folder = data_dir("sf0.001")
    values = [r["value"] for r in link_dump.read_link_lines(spark, folder).collect()]
    _, edges = brute.graph_of(values)
    expected = sorted((a, b, w, edges[(b, a)]) for (a, b), w in edges.items() if a < b and (b, a) in edges)
    assert sorted(tuple(r) for r in lr.reciprocal_links(spark, folder).collect()) == expected


def test_graph_from_an_edge_table(spark):
    from pyspark.sql import functions as F

    from linkweave.operators.graph import graph_from_edges

    # Made-up edges with a repeated pair, a self-loop and one vertex known only from the extra table.
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 3)], "src bigint, dst bigint")
    extra = spark.createDataFrame([(7,), (1,)], "id bigint")
    graph = graph_from_edges(edges, extra)
    assert sorted(tuple(r) for r in graph.edges.collect()) == [(1, 2, 2), (2, 3, 1), (3, 3, 1)]
    flags = {r["id"]: r["dangling"] for r in graph.vertices.collect()}
    assert flags == {1: False, 2: False, 3: False, 7: True}
    assert graph.vertices.filter(F.col("dangling")).count() == 1


def test_lookups_in_the_page_store_read_few_rows(spark, fresh_dir, monkeypatch):
    monkeypatch.setattr(graph_store, "LOOKUP_BYTES", 20_000)
    folder = write_lines(spark, fresh_dir, [f"{i}\t{{'{i * 7 % 20011}': 2, '{i + 1}': 1}}" for i in range(1, 20_000)])
    graph_store.store_pages(lr.load_graph(spark, folder), f"{fresh_dir}/pages")
    found = graph_store.find_pages(spark, f"{fresh_dir}/pages", 777)
    assert [(r.id, r.neighbors, r.out_degree, r.out_links) for r in found.collect()] == [(777, [778, 5439], 2, 3)]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 5000
