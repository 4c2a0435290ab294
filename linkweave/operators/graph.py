"""Building the link graph from parsed adjacency records.

The graph is two DataFrames: ``edges(src, dst, weight)`` with ``(src, dst)``
unique and ``weight`` the summed link count, and ``vertices(id, dangling)`` with
every source of a valid line (also one whose dict is empty) and every neighbour.
A vertex is dangling when it has no out-edge.

Both are built with aggregations that combine map-side, so a hub page spread over
millions of lines (or linked from millions of pages) is reduced inside each input
partition before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.sources.link_dump import valid_records


@dataclass(frozen=True)
class LinkGraph:
    """A directed weighted graph: ``edges(src, dst, weight)``, ``vertices(id, dangling)``."""

    edges: DataFrame
    vertices: DataFrame

    def vertex_ids(self) -> DataFrame:
        return self.vertices.select("id")

    def dangling(self) -> DataFrame:
        return self.vertices.filter(F.col("dangling")).select("id")


def link_edges(records: DataFrame) -> DataFrame:
    """One edge per source and neighbour; ``weight`` sums the counts over all lines."""
    return (
        records.select(F.col("id").alias("src"), F.inline("entries"))
        .groupBy("src", "dst")
        .agg(F.sum("cnt").alias("weight"))
    )


def vertex_table(records: DataFrame) -> DataFrame:
    """Every source and neighbour id once, flagged ``dangling`` when it has no out-edge.

    One pass over the records and one shuffle produce both the vertex set and the
    flag: each line emits its source (with "has links" when its dict is non-empty)
    followed by each neighbour (without), and ``max`` combines them map-side.
    """
    own = F.array(F.struct(F.col("id").alias("id"), (F.size("entries") > 0).alias("has_out")))
    targets = F.transform("entries", lambda e: F.struct(e["dst"].alias("id"), F.lit(False).alias("has_out")))
    return (
        records.select(F.inline(F.concat(own, targets)))
        .groupBy("id")
        .agg(F.max("has_out").alias("has_out"))
        .select("id", (~F.col("has_out")).alias("dangling"))
    )


def graph_rows(records: DataFrame) -> DataFrame:
    """``src, dst, weight`` summed over all lines, plus one ``(src, null, null)`` row per
    source whose lines carry no link at all.

    This one aggregation holds the whole graph: :func:`edges_from_rows` and
    :func:`vertices_from_rows` derive both tables from it, so a job that stores the
    graph parses the dump once.
    """
    return (
        records.select(F.col("id").alias("src"), F.inline_outer("entries"))
        .groupBy("src", "dst")
        .agg(F.sum("cnt").alias("weight"))
    )


def edges_from_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("dst").isNotNull())


def vertices_from_rows(rows: DataFrame) -> DataFrame:
    """Vertices with dangling flags from :func:`graph_rows` (one shuffle of ids)."""
    ends = F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").isNotNull().alias("has_out")),
        F.struct(F.col("dst").alias("id"), F.lit(False).alias("has_out")),
    )
    return (
        rows.select(F.inline(ends))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("has_out").alias("has_out"))
        .select("id", (~F.col("has_out")).alias("dangling"))
    )


def source_vertices(records: DataFrame) -> DataFrame:
    """Only ids that have a record of their own (empty dicts included)."""
    return records.select("id").distinct()


def build_graph(lines: DataFrame) -> LinkGraph:
    """Parse raw dump lines and build the graph (invalid lines contribute nothing)."""
    records = valid_records(lines)
    return LinkGraph(edges=link_edges(records), vertices=vertex_table(records))


def graph_from_edges(edges: DataFrame, extra_vertices: DataFrame | None = None) -> LinkGraph:
    """Build a graph from a ``(src, dst[, weight])`` table and optional extra vertex ids.

    Repeated pairs are summed (weight 1 when the table has none); endpoints missing
    from ``extra_vertices`` are added, and vertices without out-edges are dangling.
    """
    weight = F.col("weight") if "weight" in edges.columns else F.lit(1).cast("bigint")
    grouped = (
        edges.select("src", "dst", weight.alias("weight"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    ids = edges.select(F.col("src").alias("id"), F.lit(True).alias("has_out")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(False).alias("has_out"))
    )
    if extra_vertices is not None:
        ids = ids.unionByName(extra_vertices.select("id", F.lit(False).alias("has_out")))
    vertices = ids.groupBy("id").agg(F.max("has_out").alias("has_out")).select(
        "id", (~F.col("has_out")).alias("dangling")
    )
    return LinkGraph(edges=grouped, vertices=vertices)


def adjacency_records(records: DataFrame) -> DataFrame:
    """Merge every valid line of a source into one record: ``id, links, n_lines``.

    ``links`` sums each neighbour's counts over the source's lines (copied lines
    count twice); a source whose lines are all ``{}`` gets an empty map. The record
    of a source holds one entry per distinct neighbour, so its size is bounded by
    the neighbour count, not by how many lines the source is spread over.
    """
    # A line counts itself under a null neighbour, so one aggregation yields the links and the lines.
    itself = F.array(F.struct(F.lit(None).cast("bigint").alias("dst"), F.lit(1).cast("bigint").alias("cnt")))
    summed = (
        records.select("id", F.inline(F.concat(itself, "entries")))
        .groupBy("id", "dst")
        .agg(F.sum("cnt").alias("weight"))
    )
    links = F.collect_list(F.when(F.col("dst").isNotNull(), F.struct("dst", "weight")))
    return summed.groupBy("id").agg(
        F.map_from_entries(F.array_sort(links)).alias("links"),
        F.max(F.when(F.col("dst").isNull(), F.col("weight"))).alias("n_lines"),
    )


def adjacency_list(graph: LinkGraph) -> DataFrame:
    """Each vertex with its distinct out-neighbours in ascending order (empty if dangling)."""
    lists = graph.edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))
    return graph.vertices.join(lists, graph.vertices["id"] == lists["src"], "left").select(
        "id", F.coalesce(F.col("neighbors"), F.array()).alias("neighbors")
    )


def adjacency_matrix(graph: LinkGraph) -> DataFrame:
    """Non-zero entries of the 0/1 adjacency matrix in coordinate form."""
    return graph.edges.select("src", "dst", F.lit(1).alias("value"))


def transition_matrix(graph: LinkGraph) -> DataFrame:
    """``prob = weight / W(src)`` for every edge; dangling rows are all zero (absent).

    Built by the same salted plan as the PageRank transitions, so a source with
    millions of out-edges is joined to its total through a size-checked broadcast
    instead of one shuffle partition.
    """
    from linkweave.operators.propagation import build_transitions

    table = build_transitions(graph.edges, weighted=True).table
    return table.select("src", "dst", F.col("p").alias("prob"))


def out_degree(graph: LinkGraph) -> DataFrame:
    """Per non-dangling node: distinct neighbours (``out_degree``) and total links (``out_links``)."""
    return graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("out_degree"), F.sum("weight").alias("out_links")
    )


def in_degree(graph: LinkGraph) -> DataFrame:
    """Per linked-to node: distinct linking pages (``in_degree``) and total links (``in_links``)."""
    return graph.edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree"), F.sum("weight").alias("in_links")
    )


def init_graph(graph: LinkGraph, n_nodes: int) -> DataFrame:
    """PageRank start records: ``id, rank = 1/N, neighbors, out_degree`` for every vertex."""
    lists = adjacency_list(graph)
    return lists.select(
        "id",
        F.lit(1.0 / n_nodes if n_nodes else None).cast("double").alias("rank"),
        "neighbors",
        F.size("neighbors").cast("bigint").alias("out_degree"),
    )


def reciprocal_links(graph: LinkGraph) -> DataFrame:
    """Mutual pairs ``a < b`` with edges both ways: ``a, b, weight_ab, weight_ba``.

    Each edge is keyed by its unordered pair, so the join partitions on the pair
    itself: a hub's edges spread over all tasks, and self-loops are dropped.
    """
    e = graph.edges.filter(F.col("src") != F.col("dst"))
    forward = e.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("weight").alias("weight_ab")
    )
    backward = e.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("weight").alias("weight_ba")
    )
    return forward.join(backward, ["a", "b"])
