"""A link graph packed into blocks of arrays, over which values are sent along the links many times.

Every page belongs to one block, with all its links. The pages that a block links to are listed once. In each round it
then sends one number for each of them, in that order, so neither page ids nor single links are shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from linkweave.operators.graph import LinkGraph
from linkweave.session import shuffle_partitions

# Most links of a block on average, and the fewest for which blocks pay.
LINKS_PER_BLOCK = 2_000_000
LEAST_LINKS = 50_000

# ``source`` is null in a block's own row; the others list the pages of the block that ``source`` links to.
BLOCKS = "block int, source int, ids binary, dangling binary, total binary, page binary, weight binary, first binary, sizes binary"
STATE = "block int, ranks binary, total double, dangling double, l1 double, maxc double, relative double"


def _block_of(ids: np.ndarray, n: int) -> np.ndarray:
    """The block that each page is in; ``_block_column`` is the same for a column."""
    return (ids ^ (ids.view(np.uint64) >> np.uint64(20)).view(np.int64)) % n


def _block_column(name: str, n: int) -> Column:
    return F.pmod(F.col(name).bitwiseXOR(F.shiftrightunsigned(name, 20)), F.lit(n)).cast("int").alias("block")


def _schema(text: str) -> pa.Schema:
    """The Arrow schema of columns listed as for Spark."""
    kinds = {"int": pa.int32(), "binary": pa.binary(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in text.split(", "))])


def _pack(links: pa.Table, pages: pa.Table, n: int, weighted: bool) -> pa.Table:
    """One block's own row, and a row for each block that it links to."""
    order = np.argsort(pages["id"].to_numpy())
    ids, dangling = pages["id"].to_numpy()[order], pages["dangling"].to_numpy()[order].astype(bool)
    block = pages["block"][0].as_py()
    dst = links["dst"].to_numpy()
    to = _block_of(dst, n)
    order = np.lexsort((dst, to))
    dst, to = dst[order], to[order]
    page = np.searchsorted(ids, links["src"].to_numpy()[order]).astype(np.int32)
    weight = links["weight"].to_numpy()[order] if weighted else np.ones(len(page), np.int64)
    total = np.maximum(np.bincount(page, weight, len(ids)), 1.0)
    first = np.flatnonzero(np.diff(dst, prepend=~dst[:1]))
    targets, sizes = dst[first], np.bincount(to[first], minlength=n)
    own = {
        "block": block, "ids": ids.tobytes(), "dangling": dangling.tobytes(), "total": total.tobytes(), "page": page.tobytes(),
        "weight": weight.astype(np.min_scalar_type(weight.max(initial=0))).tobytes(),
        "first": first.astype(np.int32).tobytes(), "sizes": sizes.astype(np.int32).tobytes(),
    }
    parts = np.split(targets, np.cumsum(sizes)[:-1])
    return pa.Table.from_pylist([own, *({"block": j, "source": block, "ids": part.tobytes()} for j, part in enumerate(parts) if len(part))], _schema(BLOCKS))


def _start(pages: pa.Table) -> pa.Table:
    order = np.argsort(pages["id"].to_numpy())
    ranks = pages["rank"].to_numpy()[order]
    held = ranks[pages["dangling"].to_numpy()[order].astype(bool)].sum()
    return pa.Table.from_pylist([{"block": pages["block"][0].as_py(), "ranks": ranks.tobytes(), "total": ranks.sum(), "dangling": held}], _schema(STATE))


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block sends to every other, and its ranks, which it sends to itself without a ``source``."""
    for batch in batches:
        for at in range(batch.num_rows):
            value = lambda name, kind: np.frombuffer(batch[name][at].as_buffer(), kind)
            block, ranks, page, sizes = batch["block"][at].as_py(), value("ranks", np.float64), value("page", np.int32), value("sizes", np.int32)
            weight = value("weight", f"u{len(batch['weight'][at].as_buffer()) // len(page)}") if len(page) else np.zeros(0)
            sent = (ranks / value("total", np.float64))[page] * weight
            sent = np.add.reduceat(sent, value("first", np.int32)) if len(page) else sent
            to = np.flatnonzero(sizes)
            parts = np.split(sent, np.cumsum(sizes[to])[:-1]) if len(to) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([block, *to], pa.int32()), pa.array([None, *[block] * len(to)], pa.int32()), pa.array([ranks.tobytes(), *(part.tobytes() for part in parts)], pa.binary())],
                ["to", "source", "ranks"],
            )


def _receive(sent: pa.Table, blocks: pa.Table, base: float, scale: float, spread: float) -> pa.Table:
    """The new ranks of one block, and what they sum to."""
    arrived = {source: part for source, part in zip(sent["source"].to_pylist(), sent["ranks"], strict=True)}
    listed = {source: part for source, part in zip(blocks["source"].to_pylist(), blocks["ids"], strict=True)}
    before, ids = np.frombuffer(arrived.pop(None).as_buffer()), np.frombuffer(listed[None].as_buffer(), np.int64)
    dangling = np.frombuffer(next(part for part in blocks["dangling"] if part.is_valid).as_buffer(), bool)
    inflow = np.zeros(len(ids))
    for source in sorted(arrived):
        inflow[np.searchsorted(ids, np.frombuffer(listed[source].as_buffer(), np.int64))] += np.frombuffer(arrived[source].as_buffer())
    ranks = base + scale * (spread + inflow)
    change = np.abs(ranks - before)
    relative = np.divide(change, ranks, out=np.zeros(len(ranks)), where=ranks != 0)
    return pa.Table.from_pylist([{
        "block": blocks["block"][0].as_py(), "ranks": ranks.tobytes(), "total": ranks.sum(), "dangling": ranks[dangling].sum(),
        "l1": change.sum(), "maxc": change.max(), "relative": relative.max(),
    }], _schema(STATE))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, dangling, ranks in zip(*(batch[name] for name in ("ids", "dangling", "ranks")), strict=True):
            columns = [np.frombuffer(part.as_buffer(), kind) for part, kind in ((ids, np.int64), (dangling, bool), (ranks, np.float64))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["id", "dangling", "rank"])


class LinkBlocks:
    """The blocks of a graph with ``n_links`` links, kept by the executors until :meth:`release`.

    The number of blocks grows with the links, so a block stays small. A page's links are all in one, so pages with
    many millions of them don't suit it; ids must be whole numbers.
    """

    def __init__(self, graph: LinkGraph, n_links: int, weighted: bool) -> None:
        spark = graph.edges.sparkSession
        self.n = max(min(4 * spark.sparkContext.defaultParallelism, n_links // LEAST_LINKS), n_links // LINKS_PER_BLOCK) | 1
        links = graph.edges.select(_block_column("src", self.n), "src", "dst", "weight").groupBy("block")
        pages = graph.vertices.select(_block_column("id", self.n), "id", "dangling").groupBy("block")
        pack = partial(_pack, n=self.n, weighted=weighted)
        packed = links.cogroup(pages).applyInArrow(lambda some, own: pack(some, own), BLOCKS)
        parts = max(shuffle_partitions(spark), self.n)
        self.table = packed.repartition(parts, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
        self.table.count()  # only a filled cache tells the planner how it is partitioned
        self.own = self.table.filter("source IS NULL")

    def start(self, ranks: DataFrame) -> DataFrame:
        """Blocks of the first ranks: ``id, dangling, rank`` of every page."""
        return ranks.select(_block_column("id", self.n), "id", "dangling", "rank").groupBy("block").applyInArrow(lambda pages: _start(pages), STATE)

    def step(self, state: DataFrame, base: float, scale: float, spread: float) -> DataFrame:
        """The blocks' next ranks: ``base + scale * (spread + inflow)``."""
        ready = self.own.join(state.select("block", "ranks").hint("shuffle_hash"), "block").select("block", "total", "page", "weight", "first", "sizes", "ranks")
        sent = ready.mapInArrow(_send, "to int, source int, ranks binary")
        receive = partial(_receive, base=base, scale=scale, spread=spread)
        blocks = self.table.select("block", "source", "ids", "dangling").groupBy("block")
        return sent.groupBy("to").cogroup(blocks).applyInArrow(lambda some, own: receive(some, own), STATE)

    def rows(self, state: DataFrame) -> DataFrame:
        """``id, dangling, rank`` of every page."""
        ready = self.own.select("block", "ids", "dangling").join(state.select("block", "ranks").hint("shuffle_hash"), "block")
        return ready.mapInArrow(_unpack, "id bigint, dangling boolean, rank double")

    def release(self) -> None:
        self.table.unpersist()
