"""Iterative rank propagation over a link graph: PageRank and plain random walks.

One step sends each vertex's value along its out-edges in proportion to the
transition probability and sums what arrives at each vertex::

    inflow(v)  = sum over edges u->v of r(u) * p(u, v)
    r'(v)      = base + scale * (spread + inflow(v))
    spread     = m / N when dangling mass is redistributed, else 0
    m          = sum of r(u) over dangling u

Weighted PageRank with teleport ``alpha`` uses ``base = alpha / N``,
``scale = 1 - alpha`` and ``p = weight / W(u)``; the graph-library variant uses
``base = 0.15``, ``scale = 0.85``, ``p = 1 / out_degree(u)`` and no spread; a
random walk without teleport uses ``base = 0`` and ``scale = 1``.

A run packs the graph into blocks of arrays (:mod:`linkweave.operators.link_blocks`) and sends only numbers between them.
Text ids, small graphs, and those with a page of more than ``hot_threshold`` links take tables of single links instead:

* the transition table ``T(src, salt, dst, p)`` is built once, written to the run folder and cached
  hash-partitioned by the key that every step joins on, so that only ranks are shuffled from then on;
* sources with more out-edges than ``hot_threshold`` are *salted*: their edges are spread over several salt values
  and their rank row is replicated once per salt, so no single task joins a hub's whole edge list. The threshold
  rises with the number of edges, which keeps the table of hot sources small enough to broadcast for any graph.
  Without such sources the key is ``src`` alone;
* contributions are summed per destination with map-side partial aggregation,
  which absorbs heavily linked destinations;
* every vertex is kept by a left join from the rank table, so pages without
  in-links still get ``base + scale * spread``.

Either way each finished step is written, as ``ranks/step=<t>`` or in blocks until the run ends; its statistics (total, dangling mass, L1 and largest change)
are observed during that same write and noted beside it, so a step costs one job. A run restarted on the same
folder resumes after the last complete step. Only scalars (N, masses, changes) reach the driver.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from linkweave.operators import link_blocks
from linkweave.operators.graph import LinkGraph
from linkweave.session import new_run_dir, path_exists, remove_made, shuffle_partitions, write_note

# Sources with more out-edges than this are split over several join tasks.
DEFAULT_HOT_THRESHOLD = 200_000
# A run keeps all links of a page together up to this many; see :class:`~linkweave.operators.link_blocks.LinkBlocks`.
MOST_LINKS = 4_000_000
# At most this many sources are salted, as their table is broadcast.
MAX_HOT_SOURCES = 1_000_000
# Edges of one cached partition of the transition table.
EDGES_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class UpdateRule:
    """``r'(v) = base + scale * (spread + inflow(v))``, started from ``init`` everywhere.

    Values given ``per_node`` are divided by N at run time.
    """

    init: float
    base: float
    scale: float
    spread_dangling: bool
    weighted: bool
    per_node_init: bool = False
    per_node_base: bool = False


def weighted_pagerank_rule(alpha: float = 0.15) -> UpdateRule:
    """Weighted PageRank with teleport probability ``alpha`` and dangling mass spread evenly."""
    return UpdateRule(
        init=1.0, base=alpha, scale=1.0 - alpha, spread_dangling=True, weighted=True,
        per_node_init=True, per_node_base=True,
    )


def library_pagerank_rule(reset: float = 0.15) -> UpdateRule:
    """Unweighted PageRank as graph libraries run it: start at 1, no dangling term."""
    return UpdateRule(init=1.0, base=reset, scale=1.0 - reset, spread_dangling=False, weighted=False)


def random_walk_rule() -> UpdateRule:
    """A plain weighted random walk from the uniform start; mass at dangling nodes is lost."""
    return UpdateRule(init=1.0, base=0.0, scale=1.0, spread_dangling=False, weighted=True, per_node_init=True)


@dataclass(frozen=True)
class Transitions:
    """Transition table ``table(src, salt, dst, p)``, hot sources ``hot(src, salts)`` and how many there are."""

    table: DataFrame
    hot: DataFrame
    n_hot: int

    @property
    def keys(self) -> list[str]:
        """The columns that a step joins ranks on."""
        return ["src", "salt"] if self.n_hot else ["src"]


def build_transitions(
    edges: DataFrame,
    weighted: bool = True,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    max_hot: int = MAX_HOT_SOURCES,
) -> Transitions:
    """Transition probabilities with salted hub sources (see module notes).

    The per-source totals are joined back to the edges twice: hub sources through a broadcast, every other source
    through a shuffle join that no longer contains any hub key. Of E edges, fewer than ``max_hot`` sources can have
    more than E / ``max_hot`` each, so raising the threshold to that bounds the broadcast table.
    """
    totals = edges.groupBy("src").agg(F.count("*").alias("d"), F.sum("weight").alias("w_total"))
    hot_threshold = max(hot_threshold, edges.count() // max_hot)
    hot = totals.filter(F.col("d") > hot_threshold).select(
        "src", "d", "w_total", F.ceil(F.col("d") / F.lit(hot_threshold)).cast("int").alias("salts")
    )
    n_hot = hot.count()
    prob = (F.col("weight") / F.col("w_total")) if weighted else (F.lit(1.0) / F.col("d"))
    cold_edges, cold_totals = edges, totals
    if n_hot:
        tagged = edges.join(F.broadcast(hot), "src", "left")
        cold_edges = tagged.filter(F.col("salts").isNull()).select("src", "dst", "weight")
        cold_totals = totals.filter(F.col("d") <= hot_threshold)
    table = cold_edges.join(cold_totals, "src").select("src", F.lit(0).alias("salt"), "dst", prob.alias("p"))
    if n_hot:
        salt = F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int")
        hot_part = tagged.filter(F.col("salts").isNotNull()).select("src", salt.alias("salt"), "dst", prob.alias("p"))
        table = hot_part.unionByName(table)
    return Transitions(table=table, hot=hot.select("src", "salts"), n_hot=n_hot)


def _keyed_ranks(ranks: DataFrame, trans: Transitions) -> DataFrame:
    """Ranks under the join keys: a hot source's rank stands once per salt value, any other once."""
    ranks = ranks.select(F.col("id").alias("src"), "rank")
    if not trans.n_hot:
        return ranks
    salts = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    return ranks.join(F.broadcast(trans.hot), "src", "left").select("src", "rank", F.explode(salts).alias("salt"))


def apply_step(ranks: DataFrame, trans: Transitions, base: float, scale: float, spread: float) -> DataFrame:
    """One update of ``ranks(id, dangling, rank)``; keeps the old value as ``prev``.

    Contributions and each vertex's own row are unioned and aggregated by id in a
    single shuffle, which both sums the inflow and keeps vertices without in-links.
    """
    parts = trans.table.join(_keyed_ranks(ranks, trans), trans.keys).select(
        F.col("dst").alias("id"),
        (F.col("rank") * F.col("p")).alias("part"),
        F.lit(None).cast("boolean").alias("dangling"),
        F.lit(None).cast("double").alias("prev"),
    )
    own = ranks.select("id", F.lit(0.0).alias("part"), "dangling", F.col("rank").alias("prev"))
    summed = parts.unionByName(own).groupBy("id").agg(
        F.sum("part").alias("inflow"), F.max("dangling").alias("dangling"), F.max("prev").alias("prev")
    )
    new_rank = F.lit(base) + F.lit(scale) * (F.lit(spread) + F.col("inflow"))
    return summed.select("id", "dangling", new_rank.alias("rank"), "prev")


@dataclass
class RunResult:
    """Final ranks, the per-step log and the folder that holds them."""

    ranks: DataFrame
    log: DataFrame
    run_dir: str
    steps: int
    n_nodes: int


class RankRun:
    """A resumable iterative run over one graph with one update rule.

    Inside ``run_dir`` every graph and rule has a folder of its own, so a run never continues from the ranks of
    another. It holds ``ranks/step=<t>`` and the notes ``steps/<t>.json``; a step counts as finished once its note is
    written. Passing the folder of an interrupted run continues after its last finished step.

    Ranks before the last finished step are deleted unless ``keep_steps`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        graph: LinkGraph,
        rule: UpdateRule,
        run_dir: str | None = None,
        hot_threshold: int = MOST_LINKS,
        keep_steps: bool = False,
        start: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.graph = graph
        self.rule = rule
        self.start = start
        self.keep_steps = keep_steps
        self.hot_threshold = hot_threshold
        root = (run_dir or new_run_dir(spark, "ranks")).rstrip("/")
        self.run_dir = f"{root}/{self._identity()}" if run_dir else root
        self._stats: dict[int, dict] = self._finished() if run_dir else {}
        self._trans: Transitions | None = None
        self._cached: DataFrame | None = None

    def _identity(self) -> str:
        """A name for the rule, the graph's edges and vertices, and the start."""
        tables = [self.graph.edges, self.graph.vertices, *([self.start] if self.start is not None else [])]
        sums = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
        return hashlib.sha256(repr((self.rule, [(n, str(total)) for n, total in sums])).encode()).hexdigest()[:16]

    def ranks_path(self, step: int) -> str:
        return f"{self.run_dir}/ranks/step={step:05d}"

    def _finished(self) -> dict[int, dict]:
        if not path_exists(self.spark, f"{self.run_dir}/steps"):
            return {}
        notes = self.spark.read.text(f"{self.run_dir}/steps", pathGlobFilter="*.json").collect()
        return {note["step"]: note for note in map(json.loads, (row.value for row in notes))}

    def _transitions(self) -> Transitions:
        if self._trans is None:
            built = build_transitions(self.graph.edges, self.rule.weighted, self.hot_threshold)
            path = f"{self.run_dir}/transitions"
            built.table.write.mode("overwrite").parquet(path)
            hot = built.hot
            if built.n_hot:
                hot.write.mode("overwrite").parquet(f"{self.run_dir}/hot_sources")
                hot = self.spark.read.parquet(f"{self.run_dir}/hot_sources")
            table = self.spark.read.parquet(path)
            n_parts = max(shuffle_partitions(self.spark), table.count() // EDGES_PER_PARTITION)
            self._cached = table.repartition(n_parts, *built.keys).persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.count()  # only a filled cache tells the planner how it is partitioned
            self._trans = Transitions(table=self._cached, hot=hot, n_hot=built.n_hot)
        return self._trans

    def _packed(self) -> link_blocks.LinkBlocks | None:
        """The graph in blocks of arrays; None for text ids, for few links, and where a page has too many of them."""
        if dict(self.graph.vertices.dtypes)["id"] != "bigint":
            return None
        degrees = self.graph.edges.groupBy("src").count()
        links, most = degrees.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
        return link_blocks.LinkBlocks(self.graph, links, self.rule.weighted) if links >= link_blocks.LEAST_LINKS and most <= self.hot_threshold else None

    def _write(self, df: DataFrame, path: str, step: int, stats: list) -> dict:
        obs = Observation(f"rank_step_{step}")
        df.observe(obs, *stats).write.mode("overwrite").parquet(path)
        self._stats[step] = {"step": step, **obs.get}
        write_note(self.spark, f"{self.run_dir}/steps/{step:05d}.json", json.dumps(self._stats[step]))
        return self._stats[step]

    def _done(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def run(self, steps: int, tol: float | None = None, measure: Callable[[dict, int], float] | None = None) -> RunResult:
        """Run until ``steps`` steps are finished, or until what is left to change drops below ``tol``.

        That is the sum of the last step's changes, or what ``measure`` makes of the step's statistics and N.
        """
        rule = self.rule
        n = self.graph.vertices.count()
        ready = [t for t in self._stats if t <= steps and self._done(self.ranks_path(t))]
        step = max(ready, default=0)
        if not ready:
            init = rule.init / n if (rule.per_node_init and n) else rule.init
            first = self.start if self.start is not None else self.graph.vertices.withColumn("rank", F.lit(float(init)))
            first = first.select("id", "dangling", "rank", F.lit(None).cast("double").alias("prev"))
            self._write(first, self.ranks_path(0), 0, _stat_columns())
        base = rule.base / n if (rule.per_node_base and n) else rule.base
        measure = measure or (lambda stats, n: stats["l1"])

        def settled() -> bool:
            stats = self._stats[step]
            return tol is not None and step > 0 and stats["l1"] is not None and measure(stats, n) < tol

        blocks = self._packed() if step < steps and n and not settled() else None
        state = lambda t: f"{self.run_dir}/blocks-{blocks.n}/step={t:05d}"
        rows = lambda t: self.spark.read.parquet(self.ranks_path(t)).select("id", "dangling", "rank")
        begun = step
        if blocks:
            step = max((t for t in self._stats if step < t <= steps and self._done(state(t))), default=step)
            if step == begun:
                blocks.start(rows(step)).write.mode("overwrite").parquet(state(step))
        while step < steps and n and not settled():
            stats = self._stats[step]
            spread = (stats["dangling"] or 0.0) / n if rule.spread_dangling else 0.0
            if blocks:
                now = blocks.step(self.spark.read.parquet(state(step)), base, rule.scale, spread)
                self._write(now, state(step + 1), step + 1, _block_stats())
            else:
                now = apply_step(rows(step), self._transitions(), base, rule.scale, spread)
                self._write(now, self.ranks_path(step + 1), step + 1, _stat_columns())
            if blocks and (step == begun or not self.keep_steps):
                remove_made(self.spark, state(step))
            if not self.keep_steps and step not in ready and (step == begun or not blocks):
                remove_made(self.spark, self.ranks_path(step))
            step += 1
        if blocks:
            for t in range(begun + 1 if self.keep_steps else max(step, begun + 1), step + 1):
                blocks.rows(self.spark.read.parquet(state(t))).write.mode("overwrite").parquet(self.ranks_path(t))
                remove_made(self.spark, state(t))
            blocks.release()
        if self._cached is not None:
            self._cached.unpersist()
            remove_made(self.spark, f"{self.run_dir}/transitions")
        ranks = self.spark.read.parquet(self.ranks_path(step)).select("id", "rank")
        return RunResult(ranks=ranks, log=self._log(step), run_dir=self.run_dir, steps=step, n_nodes=n)

    def _log(self, last: int) -> DataFrame:
        """Per-step statistics of steps 0..last, one row per step.

        ``spread_mass`` of step t is the dangling mass of step t-1 when the rule
        redistributes it (0 otherwise).
        """
        rows = []
        for step in range(last + 1):
            own = self._stats[step]
            spread = self._stats[step - 1]["dangling"] if step and self.rule.spread_dangling else 0.0
            rows.append((step, spread, own["total"], own["dangling"], own["l1"], own["maxc"]))
        return self.spark.createDataFrame(
            rows,
            "step int, spread_mass double, total_mass double, dangling_mass double, l1_change double, max_change double",
        )


def distance_to_limit(stats: dict, n_nodes: int, alpha: float) -> float:
    """How far any weighted PageRank can still be from its limit, as a fraction of itself.

    From one step to the next the largest relative change never grows, and the sum of all changes shrinks by the factor
    1 - ``alpha``. As no rank is below ``alpha`` / N, the sum is soon less than what the relative change would allow.
    """
    if not stats["relative"]:
        return 0.0
    steps = math.log(stats["l1"] * n_nodes / (alpha * stats["relative"])) / -math.log(1 - alpha)
    return stats["relative"] * (max(0.0, steps) + 1 / alpha)


def _stat_columns() -> list:
    change = F.abs(F.col("rank") - F.col("prev"))
    return [
        F.sum("rank").alias("total"),
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        F.sum(change).alias("l1"),
        F.max(change).alias("maxc"),
        F.max(F.try_divide(change, F.col("rank"))).alias("relative"),
    ]


def _block_stats() -> list:
    return [*(F.sum(name).alias(name) for name in ("total", "dangling", "l1")), *(F.max(name).alias(name) for name in ("maxc", "relative"))]
