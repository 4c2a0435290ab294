"""PageRank and random walks over a :class:`~linkweave.operators.graph.LinkGraph`.

See :mod:`linkweave.operators.propagation` for the execution plan. The functions
here fix the update rules:

* :func:`pagerank` — weighted PageRank, teleport ``alpha`` (0.15), dangling mass
  spread evenly over all N vertices, exactly ``steps`` steps; ranks sum to 1::

      r_0(v)     = 1 / N
      m_t        = sum of r_t(u) over dangling u
      r_{t+1}(v) = alpha / N + (1 - alpha) * (m_t / N + sum over u->v of r_t(u) * w(u,v) / W(u))

* :func:`pagerank_converged` — the same recurrence, stopped at the first step whose
  L1 change is below ``tol`` or at ``cap`` steps;
* :func:`pagerank_unweighted` — link counts ignored, ``r' = 0.15 + 0.85 * inflow``
  from ``r_0 = 1`` with no dangling term, then rescaled to sum to N;
* :func:`random_walk` — ``x_{k+1}(v) = sum over u->v of x_k(u) * w(u,v) / W(u)`` from
  ``x_0 = 1/N``; mass that reaches a dangling vertex is lost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.graph import LinkGraph
from linkweave.operators.propagation import (
    MOST_LINKS,
    RankRun,
    RunResult,
    apply_step,
    build_transitions,
    distance_to_limit,
    library_pagerank_rule,
    random_walk_rule,
    weighted_pagerank_rule,
)


def pagerank(
    spark: SparkSession,
    graph: LinkGraph,
    steps: int = 10,
    alpha: float = 0.15,
    run_dir: str | None = None,
    hot_threshold: int = MOST_LINKS,
    keep_steps: bool = False,
) -> RunResult:
    """Weighted PageRank for exactly ``steps`` steps (resumable through ``run_dir``)."""
    return RankRun(spark, graph, weighted_pagerank_rule(alpha), run_dir, hot_threshold, keep_steps).run(steps)


def pagerank_converged(
    spark: SparkSession,
    graph: LinkGraph,
    tol: float = 1e-6,
    cap: int = 30,
    alpha: float = 0.15,
    run_dir: str | None = None,
    hot_threshold: int = MOST_LINKS,
) -> RunResult:
    """Weighted PageRank until the L1 change of a step falls below ``tol`` (at most ``cap`` steps)."""
    return RankRun(spark, graph, weighted_pagerank_rule(alpha), run_dir, hot_threshold).run(cap, tol=tol)


def pagerank_settled(
    spark: SparkSession,
    graph: LinkGraph,
    share: float,
    alpha: float = 0.15,
    cap: int = 500,
    start: DataFrame | None = None,
) -> RunResult:
    """Weighted PageRank until every rank is sure to lie within the fraction ``share`` of its limit.

    ``start`` gives other first ranks than 1/N: ``id, dangling, rank`` of every vertex, summing to 1.
    """
    run = RankRun(spark, graph, weighted_pagerank_rule(alpha), start=start)
    return run.run(cap, tol=share, measure=partial(distance_to_limit, alpha=alpha))


def pagerank_unweighted(
    spark: SparkSession,
    graph: LinkGraph,
    steps: int = 10,
    reset: float = 0.15,
    run_dir: str | None = None,
    hot_threshold: int = MOST_LINKS,
) -> RunResult:
    """Graph-library PageRank: unit weights, no dangling term, ranks rescaled to sum to N."""
    result = RankRun(spark, graph, library_pagerank_rule(reset), run_dir, hot_threshold).run(steps)
    last = result.log.filter(F.col("step") == result.steps).select("total_mass").first()
    total = last["total_mass"] if last else None
    factor = (result.n_nodes / total) if total else 1.0
    result.ranks = result.ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))
    return result


def random_walk(
    spark: SparkSession,
    graph: LinkGraph,
    steps: int = 10,
    run_dir: str | None = None,
    hot_threshold: int = MOST_LINKS,
) -> RunResult:
    """Distribution of a weighted random walk after ``steps`` steps from the uniform start."""
    return RankRun(spark, graph, random_walk_rule(), run_dir, hot_threshold).run(steps)


def trace(result: RunResult) -> DataFrame:
    """Per step ``t >= 1``: ``dangling_mass`` fed in (m_{t-1}), ``total_mass``, ``l1_change``."""
    return result.log.filter(F.col("step") >= 1).select(
        F.col("step").cast("int").alias("step"),
        F.col("spread_mass").alias("dangling_mass"),
        "total_mass",
        "l1_change",
    )


def walk_trace(result: RunResult) -> DataFrame:
    """Per step ``k >= 1``: ``total_mass``, ``dangling_mass`` (held by dangling vertices), ``max_change``."""
    return result.log.filter(F.col("step") >= 1).select(
        F.col("step").cast("int").alias("step"), "total_mass", "dangling_mass", "max_change"
    )


def initial_ranks(graph: LinkGraph, n_nodes: int) -> DataFrame:
    """``id, dangling, rank = 1/N`` for every vertex."""
    return graph.vertices.select("id", "dangling", F.lit(1.0 / n_nodes if n_nodes else 0.0).alias("rank"))


def rank_contributions(graph: LinkGraph, n_nodes: int) -> DataFrame:
    """Rank each vertex receives from its in-links when all start at 1/N (no teleport, no spread)."""
    ranks = initial_ranks(graph, n_nodes)
    trans = build_transitions(graph.edges, weighted=True)
    stepped = apply_step(ranks, trans, 0.0, 1.0, 0.0)
    return stepped.select("id", F.col("rank").alias("inflow"))


def pagerank_step(graph: LinkGraph, n_nodes: int, alpha: float = 0.15) -> DataFrame:
    """One weighted PageRank update of the initial ranks: ``id, dangling, rank``.

    The starting dangling mass is ``(number of dangling vertices) / N``,
    which are counted first.
    """
    if not n_nodes:
        return graph.vertices.select("id", "dangling", F.lit(0.0).alias("rank"))
    ranks = initial_ranks(graph, n_nodes)
    n_dangling = graph.vertices.filter(F.col("dangling")).count()
    spread = (n_dangling / n_nodes) / n_nodes
    trans = build_transitions(graph.edges, weighted=True)
    stepped = apply_step(ranks, trans, alpha / n_nodes, 1.0 - alpha, spread)
    return stepped.select("id", "dangling", "rank")
