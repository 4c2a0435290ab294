"""Mining hard negatives: for each positive of an anchor, the best rows of other labels within a share of its score.

The windows of one anchor's positives overlap. Their upper limits cut the scores into disjoint slots, so each row
belongs to one slot only. Every task keeps the best rows of each slot; merging the slots downwards from a positive's
own limit answers its window, however many windows a row lies in.

Anchors and rows meet in blocks, as matrix products. Each anchor block is copied to several groups of row blocks, so
that even few anchors occupy all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.llm.tables import stored
from linkweave.session import shuffle_partitions

ANCHORS = 512
ROWS = 4096
# Marks a free place among the best rows.
FREE = np.int64(-(2**63))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``ROWS`` rows whose vectors have one length."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            same = np.nonzero(lengths == length)[0]
            for at in range(0, len(same), ROWS):
                own = batch.take(pa.array(same[at : at + ROWS]))
                columns = [own["id"], own["label"], own["vector"].flatten()]
                yield pa.RecordBatch.from_pydict(
                    {name: [column.to_numpy(zero_copy_only=False).tobytes()] for name, column in zip(("ids", "labels", "vectors"), columns, strict=True)}
                )


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if bound >= 2**63:
        raise ValueError("scores exceed 64 bits; lower the scale or normalise the vectors")
    if bound < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


class Best:
    """The best ``keep`` rows seen so far for every anchor of a block and every slot of its scores."""

    def __init__(self, anchors: list[dict], keep: int):
        self.anchors = np.array([a["id"] for a in anchors], np.int64)
        self.labels = np.array([a["label"] for a in anchors], np.int64)
        self.vectors = np.array([a["vector"] for a in anchors], np.int64)
        # The upper limits of the slots, highest first, and the floor under the lowest. Without any, one slot holds the
        # rows of the anchor's own label.
        self.limits = np.array([a["limits"] for a in anchors], np.int64)
        self.slots, self.keep = max(1, self.limits.shape[1] - 1), keep
        self.ids, self.scores = (np.full((len(anchors), self.slots, keep), FREE) for _ in range(2))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        score = scores(self.vectors, vectors)
        fits = self.anchors[:, None] != ids
        if self.limits.shape[1]:
            fits &= (self.labels[:, None] != labels) & (score >= self.limits[:, -1:]) & (score <= self.limits[:, :1])
        else:
            fits &= self.labels[:, None] == labels
        anchor, row = np.nonzero(fits)
        score = score[anchor, row]
        slot = np.zeros(len(anchor), np.int64)
        for limit in self.limits.T[1:-1]:
            slot += score <= limit[anchor]
        able = score >= self.scores[anchor, slot, -1]
        self._merge(anchor[able] * self.slots + slot[able], ids[row[able]], score[able])

    def _merge(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        held = np.nonzero(self.ids != FREE)
        group = np.concatenate([held[0] * self.slots + held[1], group])
        ids, score = np.concatenate([self.ids[held], ids]), np.concatenate([self.scores[held], score])
        order = np.lexsort((ids, -score, group))
        group, ids, score = group[order], ids[order], score[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        top = place < self.keep
        at = group[top] // self.slots, group[top] % self.slots, place[top]
        self.ids[at], self.scores[at] = ids[top], score[top]

    def rows(self) -> pa.RecordBatch:
        anchor, slot, place = at = np.nonzero(self.ids != FREE)
        return pa.RecordBatch.from_pydict(
            {"anchor_id": self.anchors[anchor], "slot": slot.astype(np.int32), "id": self.ids[at], "score": self.scores[at]}
        )


def _best(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """Combine the row blocks that follow one another for an anchor block."""
    of, best = None, None
    for batch in batches:
        for i in range(len(batch)):
            if batch["of"][i] != of:
                if best:
                    yield best.rows()
                of, best = batch["of"][i], Best(batch["anchors"][i].as_py(), keep)
            ids, labels, vectors = (np.frombuffer(batch[name][i].as_py(), np.int64) for name in ("ids", "labels", "vectors"))
            if len(vectors) == len(ids) * best.vectors.shape[1]:
                best.add(ids, labels, vectors.reshape(len(ids), -1))
    if best:
        yield best.rows()


def _search(rows: DataFrame, anchors: DataFrame, keep: int) -> DataFrame:
    """``anchor_id, slot, id, score, place``: the best ``keep`` rows of the whole table for each anchor and slot."""
    blocks = max(1, -(-anchors.count() // ANCHORS))
    copies = max(1, -(-2 * shuffle_partitions(rows.sparkSession) // blocks))
    # Anchors are dealt by identifier and vector length; a block number stands for all lengths.
    gathered = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("length")).agg(
        F.collect_list(F.struct("id", "label", "vector", "limits")).alias("anchors")
    )
    copied = gathered.withColumn("of", F.struct("block", "length")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = rows.mapInArrow(_pack, "ids binary, labels binary, vectors binary").select(
        "*", F.pmod(F.xxhash64("ids"), F.lit(copies)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    found = (
        dealt.join(copied, ["block", "part"]).select("of", "anchors", "ids", "labels", "vectors").sortWithinPartitions("of")
        .mapInArrow(partial(_best, keep=keep), "anchor_id bigint, slot int, id bigint, score bigint")
    )
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For the rows that ``anchors`` selects: their best ``positives``, and the best ``negatives`` below each of these.

    ``vectors`` needs ``id, label`` (whole numbers) and ``vector``; other columns are ignored. Each component x counts as
    floor(``scale`` * x), and a score is the inner product with the anchor. Higher scores come first, then smaller ids.
    Positives share the anchor's label. A negative has another one, and a score of ``shares`` percent of the positive's.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Vectors are compared only
    with those of their own length. Ids should be unique: rows that repeat one are candidates each, an anchor that
    repeats is searched once, and no row is compared with its own id. An anchor without positives has no rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    chosen = rows.withColumn("anchor", F.coalesce(anchors, F.lit(False))).select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), whole, "anchor")
    rows = chosen.drop("anchor")
    sought = stored(chosen.filter("anchor").drop("anchor").dropDuplicates(["id"]), "anchors")

    found = _search(rows, sought.withColumn("limits", F.array().cast("array<bigint>")), positives)
    low, high = shares
    near = stored(
        found.select(
            "anchor_id",
            (F.col("place") - 1).alias("first_slot"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(f"-((-{low} * score - pmod(-{low} * score, 100)) div 100)").alias("least"),
            F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("most"),
        ),
        "positives",
    )
    # Anchors with fewer positives repeat their last limit, which leaves the further slots empty.
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("most"), asc=False).alias("most"), F.min("least").alias("least"))
    padded = F.concat("most", F.array_repeat(F.element_at("most", -1), F.lit(positives) - F.size("most")), F.array("least"))
    slots = _search(rows, sought.join(limits, "id").withColumn("limits", padded), negatives)

    window = Window.partitionBy("anchor_id", "first_slot").orderBy(F.desc("score"), "id")
    return (
        slots.join(near, "anchor_id").filter("slot >= first_slot")
        .withColumn("rank", F.row_number().over(window))
        .filter((F.col("rank") <= negatives) & (F.col("score") >= F.col("least")))
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
