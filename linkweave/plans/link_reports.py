"""Reports over the link graph of an adjacency dump, one function per report.

Every function takes a Spark session and the folder that holds the ``link_lines``
(and, where titles are shown, ``page_titles``) Parquet tables, and returns a
DataFrame. The graph ``G`` is always the one built from the valid lines of the dump:
``edges(src, dst, weight)`` with counts summed over all of a source's lines, and
``vertices`` = every valid source id (also with an empty dict) and every neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators import graph as g
from linkweave.operators import pagerank as pr
from linkweave.operators import stats
from linkweave.operators.contenders import top_source_contenders
from linkweave.operators.titles import attach_titles, page_index, title_collisions, title_coverage
from linkweave.plans.graph_store import files_identity, read_graph, store_graph
from linkweave.session import new_run_dir, path_exists
from linkweave.sources import link_dump

TOP_DEGREE = 10
TOP_IN_DEGREE = 20
TOP_RANKED = 20
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _lines(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    return link_dump.read_link_lines(spark, folder, spread)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return link_dump.valid_records(_lines(spark, folder))


def load_graph(spark: SparkSession, folder: str) -> g.LinkGraph:
    """The graph G of the dump in ``folder``."""
    return g.build_graph(_lines(spark, folder))


def stored_graph(spark: SparkSession, folder: str) -> g.LinkGraph:
    """The same graph written once to the work folder, for reports that read it several times."""
    return store_graph(spark, _records(spark, folder))


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(link_dump.table_path(folder, "page_titles"))


# -- raw dump --------------------------------------------------------------------


def raw_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines in the dump (valid, invalid, empty and repeated alike)."""
    return _lines(spark, folder, spread=False).agg(F.count("*").alias("n"))


def head_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of the dump by line number, in ascending order."""
    return _lines(spark, folder, spread=False).orderBy("line_no").limit(n)


def split_tsv_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line split on TAB into untyped text fields."""
    return link_dump.split_tsv_fields(_lines(spark, folder, spread=False))


def parse_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as ``line_no, file_name, id, links``."""
    return link_dump.parse_adjacency_lines(_lines(spark, folder))


def bad_adjacency_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines with their raw text and a reason."""
    return link_dump.bad_adjacency_lines(_lines(spark, folder))


def adjacency_records(spark: SparkSession, folder: str) -> DataFrame:
    """One merged record per source: ``id, links, n_lines``."""
    return g.adjacency_records(_records(spark, folder))


# -- graph tables -----------------------------------------------------------------


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted edge per source and neighbour."""
    return load_graph(spark, folder).edges


def vertex_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every node once, dangling pages included."""
    return load_graph(spark, folder).vertex_ids()


def vertex_table_sources_only(spark: SparkSession, folder: str) -> DataFrame:
    """Only ids that have a valid line of their own."""
    return g.source_vertices(_records(spark, folder))


def page_index_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned page index: one title per page id."""
    return page_index(_titles(spark, folder))


def named_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its title (null when the index has none)."""
    vertices = load_graph(spark, folder).vertex_ids()
    return attach_titles(vertices, _titles(spark, folder)).select("id", "title")


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct pages that link to each other, with the link counts both ways."""
    return g.reciprocal_links(stored_graph(spark, folder))


def title_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices with and without a title in the page index, and index ids outside the graph."""
    return title_coverage(load_graph(spark, folder).vertex_ids(), _titles(spark, folder))


def title_collisions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Page ids whose titles coincide once case and Unicode form are ignored."""
    return title_collisions(_titles(spark, folder))


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's distinct out-neighbours in ascending order."""
    return g.adjacency_list(stored_graph(spark, folder))


def adjacency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of the 0/1 adjacency matrix."""
    return g.adjacency_matrix(load_graph(spark, folder))


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Row-normalised transition probabilities; dangling rows absent."""
    return g.transition_matrix(stored_graph(spark, folder))


# -- counts and degrees -----------------------------------------------------------


def count_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct nodes, sources and neighbours together."""
    return load_graph(spark, folder).vertices.agg(F.count("*").alias("n"))


def approx_count_nodes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated node count from a HyperLogLog sketch, without an exact distinct.

    Sketches are built per partition and merged, so no id is shuffled. With
    ``rsd = 0.01`` the estimate stays well inside 5% of the exact count.
    """
    records = _records(spark, folder)
    ids = records.select(F.explode(F.concat(F.array("id"), "entries.dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_estimate"))


def count_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vertices without an out-edge."""
    return load_graph(spark, folder).vertices.agg(
        F.coalesce(F.sum(F.col("dangling").cast("bigint")), F.lit(0)).cast("bigint").alias("n")
    )


def dangling_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The vertices without an out-edge."""
    return load_graph(spark, folder).dangling()


def node_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage (one decimal) of regular and dangling nodes; both rows always."""
    totals = load_graph(spark, folder).vertices.agg(
        F.count("*").alias("total"), F.coalesce(F.sum(F.col("dangling").cast("bigint")), F.lit(0)).alias("d")
    )
    rows = F.array(
        F.struct(F.lit("regular").alias("node_type"), (F.col("total") - F.col("d")).alias("n")),
        F.struct(F.lit("dangling").alias("node_type"), F.col("d").alias("n")),
    )
    return totals.select(F.col("total"), F.inline(rows)).select(
        "node_type",
        F.col("n").cast("bigint").alias("n"),
        F.round(F.try_divide(F.col("n") * F.lit(100.0), F.col("total")), 1).alias("pct"),
    )


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree (distinct neighbours) and out-links (summed counts) per non-dangling node."""
    return g.out_degree(load_graph(spark, folder))


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree (distinct linking pages) and in-links (summed counts) per linked node."""
    return g.in_degree(load_graph(spark, folder))


def avg_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Mean out-degree and mean out-links over non-dangling nodes (null without edges)."""
    return g.out_degree(load_graph(spark, folder)).agg(
        F.avg("out_degree").alias("avg_out_degree"), F.avg("out_links").alias("avg_out_links")
    )


def degree_order() -> list:
    """Out-degree descending, then id ascending."""
    return [F.col("out_degree").desc(), F.col("id").asc()]


def top_out_degree(spark: SparkSession, folder: str, k: int = TOP_DEGREE) -> DataFrame:
    """The ``k`` nodes with most distinct out-links (ties by smaller id), with positions.

    Only the links of pages that can be among them are grouped.
    """
    contenders = top_source_contenders(_records(spark, folder), k)
    own = link_dump.lines_of_sources(_lines(spark, folder, spread=False), contenders)
    return stats.top_k(g.out_degree(g.build_graph(own)), degree_order(), k)


def top_out_degree_named(spark: SparkSession, folder: str, k: int = TOP_DEGREE) -> DataFrame:
    """:func:`top_out_degree` with page titles attached."""
    top = top_out_degree(spark, folder, k)
    named = attach_titles(top, _titles(spark, folder), bounded=True)
    return named.select("pos", "id", "title", "out_degree", "out_links")


def top_in_degree_named(spark: SparkSession, folder: str, k: int = TOP_IN_DEGREE) -> DataFrame:
    """The ``k`` most-linked pages by distinct linking pages, with titles."""
    order = [F.col("in_degree").desc(), F.col("id").asc()]
    top = stats.top_k(g.in_degree(load_graph(spark, folder)), order, k)
    named = attach_titles(top, _titles(spark, folder), bounded=True)
    return named.select("pos", "id", "title", "in_degree", "in_links")


def out_degree_lookup(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The out-degree row of node ``k`` (none when ``k`` is dangling or unknown).

    Without ``k`` the node with the most distinct out-links is looked up.
    """
    if k is None:
        return top_out_degree(spark, folder, 1).drop("pos")
    own = _records(spark, folder).filter(F.col("id") == F.lit(k))  # only this page's links are grouped
    return g.out_degree(g.LinkGraph(edges=g.link_edges(own), vertices=own))


def approx_out_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate out-degree quantiles (0.5, 0.9, 0.99, 0.999) over non-dangling nodes."""
    return stats.approx_quantiles(g.out_degree(load_graph(spark, folder)), "out_degree", QUANTILES)


def sample_degrees(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Out-degree rows of ``min(n, P)`` non-dangling nodes drawn by a seeded hash order.

    The nodes are drawn first, so links are grouped for these few only.
    """
    records = _records(spark, folder).filter(F.size("entries") > 0)
    drawn = stats.seeded_sample(records.select("id").distinct(), n, seed)
    ids = spark.createDataFrame(drawn.collect(), drawn.schema)  # at most ``n`` numbers
    return g.out_degree(g.LinkGraph(edges=g.link_edges(records.join(F.broadcast(ids), "id", "left_semi")), vertices=ids))


def degree_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of all non-dangling out-degrees."""
    counted = g.out_degree(load_graph(spark, folder)).groupBy("out_degree").agg(F.count("*").alias("n"))
    path = new_run_dir(spark, "degree-counts")
    counted.write.parquet(path)  # a row for each degree that occurs, from which range and bins follow
    return stats.equal_width_histogram(spark, spark.read.parquet(path), "out_degree", bins, weight="n")


def sampled_degree_histogram(
    spark: SparkSession, folder: str, bins: int = 50, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """50-bin histogram of a 1,000-node out-degree sample (the sample's own range)."""
    sample = sample_degrees(spark, folder, n, seed)
    return stats.equal_width_histogram(spark, spark.createDataFrame(sample.collect(), sample.schema), "out_degree", bins)


def resumed_graph(spark: SparkSession, folder: str, run_dir: str | None) -> g.LinkGraph:
    """The stored graph, taken from ``run_dir`` when an earlier run has built it there from the same files."""
    if run_dir is None:
        return stored_graph(spark, folder)
    kept = f"{run_dir}/graph-{files_identity(spark, link_dump.table_path(folder, 'link_lines'))}"
    if path_exists(spark, f"{kept}/vertices/_SUCCESS"):
        return read_graph(spark, kept)
    return store_graph(spark, _records(spark, folder), kept)


# -- PageRank and walks -------------------------------------------------------------


def _n_nodes(graph: g.LinkGraph) -> int:
    return graph.vertices.count()


def init_graph(spark: SparkSession, folder: str) -> DataFrame:
    """One start record per vertex: rank 1/N, sorted neighbour list, out-degree."""
    graph = stored_graph(spark, folder)
    return g.init_graph(graph, _n_nodes(graph))


def node_lookup(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The start record of node ``k`` (the smallest vertex id when ``k`` is not given)."""
    records = _records(spark, folder)
    sought = F.col("id") if k is None else F.when(F.col("id") == k, F.col("id"))
    n, found = g.vertex_table(records).agg(F.count("*"), F.min(sought)).first()
    if found is None:
        return g.init_graph(g.LinkGraph(g.link_edges(records.limit(0)), spark.range(0)), n)
    return g.init_graph(g.LinkGraph(g.link_edges(records.filter(F.col("id") == found)), spark.range(found, found + 1)), n)


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All start records in ascending id order."""
    return init_graph(spark, folder).orderBy("id")


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each vertex receives from its in-links when every vertex starts at 1/N."""
    graph = stored_graph(spark, folder)
    return pr.rank_contributions(graph, _n_nodes(graph))


def pagerank_step(spark: SparkSession, folder: str, alpha: float = 0.15) -> DataFrame:
    """Ranks after one weighted PageRank update of the start ranks."""
    graph = stored_graph(spark, folder)
    return pr.pagerank_step(graph, _n_nodes(graph), alpha).select("id", "rank")


def rank_mass(spark: SparkSession, folder: str, alpha: float = 0.15) -> DataFrame:
    """Dangling mass and total mass after one PageRank step."""
    graph = stored_graph(spark, folder)
    ranks = pr.pagerank_step(graph, _n_nodes(graph), alpha)
    return ranks.agg(
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_mass"),
    )


def pagerank(
    spark: SparkSession, folder: str, steps: int = 10, alpha: float = 0.15, run_dir: str | None = None
) -> DataFrame:
    """Weighted PageRank of every vertex after exactly ``steps`` steps.

    With ``run_dir`` a stopped run resumes there from its last finished step, if the dump's files are still the same.
    """
    return pr.pagerank(spark, resumed_graph(spark, folder, run_dir), steps, alpha, run_dir).ranks


def pagerank_trace(spark: SparkSession, folder: str, steps: int = 10, alpha: float = 0.15) -> DataFrame:
    """Per step: dangling mass fed in, total mass and L1 change of the ten-step run."""
    return pr.trace(pr.pagerank(spark, stored_graph(spark, folder), steps, alpha))


def pagerank_converged(spark: SparkSession, folder: str, tol: float = 1e-6, cap: int = 30) -> DataFrame:
    """Weighted PageRank until the L1 change is below ``tol`` (at most ``cap`` steps)."""
    result = pr.pagerank_converged(spark, stored_graph(spark, folder), tol, cap)
    return result.ranks.select("id", "rank", F.lit(result.steps).cast("int").alias("steps"))


def pagerank_unweighted(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Graph-library PageRank (unit weights, no dangling term), rescaled to sum to N."""
    return pr.pagerank_unweighted(spark, stored_graph(spark, folder), steps).ranks


def top_ranked(spark: SparkSession, folder: str, k: int = TOP_RANKED) -> DataFrame:
    """The ``k`` highest-ranked vertices of ten-step weighted PageRank."""
    return stats.top_k(pagerank(spark, folder), stats.rank_order(), k)


def rank_slice(spark: SparkSession, folder: str, first: int = 21, last: int = 40) -> DataFrame:
    """Positions ``first``..``last`` of ten-step weighted PageRank."""
    return stats.top_k(pagerank(spark, folder), stats.rank_order(), last - first + 1, offset=first - 1)


def top_ranked_named(spark: SparkSession, folder: str, k: int = TOP_RANKED) -> DataFrame:
    """:func:`top_ranked` with page titles."""
    top = top_ranked(spark, folder, k)
    return attach_titles(top, _titles(spark, folder), bounded=True).select("pos", "id", "title", "rank")


def rank_comparison(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Weighted and unweighted PageRank side by side, with positions in both orderings."""
    graph = stored_graph(spark, folder)
    weighted = pr.pagerank(spark, graph, steps).ranks
    unweighted = pr.pagerank_unweighted(spark, graph, steps).ranks
    w_pos = stats.positions(spark, weighted, stats.rank_order(), "weighted_pos")
    u_pos = stats.positions(spark, unweighted, stats.rank_order(), "unweighted_pos")
    return w_pos.withColumnRenamed("rank", "weighted_rank").join(
        u_pos.withColumnRenamed("rank", "unweighted_rank"), "id"
    ).select("id", "weighted_rank", "unweighted_rank", "weighted_pos", "unweighted_pos")


def link_graph_markov_steps(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Random-walk distribution after ``steps`` steps from the uniform start, no teleport."""
    return pr.random_walk(spark, stored_graph(spark, folder), steps).ranks.select(
        "id", F.col("rank").alias("prob")
    )


def link_graph_markov_trace(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """Per step of the walk: remaining mass, mass on dangling vertices, largest change."""
    return pr.walk_trace(pr.random_walk(spark, stored_graph(spark, folder), steps))
