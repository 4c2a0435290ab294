"""Removing long passages that occur more than once, found on a compacted De Bruijn graph of words.

Every run of ``length`` words is an edge of the graph, from its first ``length`` - 1 words to its last. Each edge is
named for the smallest hash among the short grams it holds, its landmark. Edges that follow one another with one
landmark form a path, which is a single row however many edges it has. A join on landmarks then tells paths apart:

* Where everyone who passes a landmark takes the same path, the graph doesn't branch. The path stays compact, and all
  its edges are repeated.
* Where paths part, equal ones stay compact too. One of each kind is taken apart into edges, and those that lie on
  several paths are repeated.

Finally the places in the source texts join what is repeated into long passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.lm_scoring import MEMORY, WordIds
from linkweave.llm.tables import stored, texts_in_python

# Words of a gram, and words hashed together.
GRAM = 10
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15 & ~7 | 5
LOW = np.uint64((1 << 20) - 1)


def powers() -> np.ndarray:
    """The powers of ``BASE`` modulo 2**64, and their inverses, for as many words as are hashed together."""
    both = np.ones((2, 2 * CHUNK), np.uint64)
    both[0, 1:], both[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return np.cumprod(both, axis=1, dtype=np.uint64)


class Words:
    """Hashes of all spans of up to ``CHUNK`` words."""

    def __init__(self, hashes: np.ndarray, powers: np.ndarray):
        power, self.inverse = powers
        self.sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * power[: len(hashes)], dtype=np.uint64))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def paths(words: Words, left: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Landmark, label, first word and number of edges of every path; ``left`` words remain in the text from each word on."""
    n = len(left)
    at = np.arange(n - GRAM + 1)
    grams = words.spans(at, at + GRAM)
    # The place of a gram stands in the low bits, which also settles ties for the first.
    landmark = (_minima(grams & ~LOW | at.astype(np.uint64), length - GRAM + 1) & LOW).astype(np.int64)
    edge = left[: len(landmark)] >= length
    new = edge.copy()
    new[1:] &= (landmark[1:] != landmark[:-1]) | ~edge[:-1]
    first = np.nonzero(new)[0]
    count = np.add.reduceat(edge, first, dtype=np.int64) if len(first) else first
    return grams[landmark[first]].view(np.int64), words.spans(first, first + count + length - 1).view(np.int64), first, count


def _hashed(text: bytes, ids: WordIds) -> np.ndarray:
    if len(ids) > MEMORY:
        ids.clear()
    words = text.split()
    return np.fromiter(map(ids.__getitem__, words), np.int64, len(words))


def _paths(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The paths of whole texts. Longer texts are hashed in overlapping pieces."""

    def out() -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(piece[3]) for piece in held])
        begin = np.cumsum(sizes) - sizes
        left = np.repeat(begin + sizes, sizes) - np.arange(sizes.sum())
        if len(left) < length:
            return
        landmark, label, first, count = paths(Words(np.concatenate([piece[3] for piece in held]), factors), left, length)
        owner = np.searchsorted(begin, first, "right") - 1
        doc, mark, offset = (np.array([piece[i] for piece in held])[owner] for i in range(3))
        yield pa.RecordBatch.from_pydict(
            {"landmark": landmark, "label": label, "doc": doc, "mark": mark.astype(np.int32), "at": (first - begin[owner] + offset) << 8 | count}
        )

    ids, factors, held, size = WordIds(), powers(), [], 0
    for batch in batches:
        for doc, mark, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            hashes = _hashed(text, ids)
            for offset in range(0, len(hashes) - length + 1, CHUNK // 2):
                piece = hashes[offset : offset + CHUNK // 2 + length - 1]
                held.append((doc, mark, offset, piece))
                size += len(piece)
                if size > CHUNK:
                    yield from out()
                    held, size = [], 0
    if held:
        yield from out()


def _edges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The single edges of the paths asked for in each text."""
    ids, factors = WordIds(), powers()
    for batch in batches:
        for doc, mark, text, asked in zip(*(batch[name] for name in ("doc", "mark", "text", "asked")), strict=True):
            landmark, at, alone = (asked.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            hashes = _hashed(text.as_py(), ids)
            order = np.argsort(at)
            landmark, alone, start, count = landmark[order], alone[order], at[order] >> 8, at[order] & 255
            # Texts of any length go through in pieces that begin at a path.
            done = 0
            while done < len(start):
                origin = start[done]
                end = np.searchsorted(start, origin + CHUNK)
                words = Words(hashes[origin : origin + CHUNK + 255 + length], factors)
                n = count[done:end]
                first = np.repeat(start[done:end] - origin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_pydict(
                    {
                        "landmark": np.repeat(landmark[done:end], n), "edge": words.spans(first, first + length).view(np.int64),
                        "doc": np.full(len(first), doc.as_py()), "mark": np.full(len(first), mark.as_py(), np.int32),
                        "at": (first + origin) << 8 | 1, "alone": np.repeat(alone[done:end], n),
                    }
                )
                done = end


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, gone in zip(batch["text"], batch["gone"], strict=True):
            words, spans = text.as_py().split(), []
            if gone.is_valid:
                at = np.sort(gone.values.to_numpy())
                start = at >> 8
                end = np.maximum.accumulate(start + (at & 255) + length - 1)
                new = np.append(True, start[1:] > end[:-1])
                spans = list(zip(start[new].tolist(), end[np.append(new[1:], True)].tolist(), strict=True))
            counts.append(len(words))
            removed.append([{"first": a, "n_words": b - a} for a, b in spans])
            edges = [0, *(x for span in spans for x in span), len(words)]
            kept.append(b" ".join(word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]).decode())
        passages = pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("n_words", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), passages, pa.array(kept, pa.string())], ["doc_id", "n_words", "removed", "text"])


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word inside a run of ``length`` words that occurs anywhere else too, in the same text included.

    Words stand between ASCII white space and are compared as they are. No copy of a repeated run stays, and runs are
    judged on the input. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text has no words. Each
    row is a document of its own, so repeated rows lose all words if they have ``length`` or more. ``length`` may be 20
    to 250.

    Returns ``doc_id, n_words, removed`` (the passages: ``first`` word, counted from 0, and ``n_words``) ``, text`` (the
    other words, joined by single spaces).
    """
    if not 2 * GRAM <= length <= 250:
        raise ValueError("length must be between 20 and 250")
    texts = texts_in_python(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("doc"),
        F.hash("text").alias("mark"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    place = ["doc", "mark", "at"]
    found = stored(
        texts.select("doc", "mark", "text").mapInArrow(partial(_paths, length=length), "landmark bigint, label bigint, doc bigint, mark int, at bigint"),
        "word-paths",
    )
    met = found.groupBy("landmark").agg(F.count(F.lit(1)).alias("n"), (F.min("label") != F.max("label")).alias("parts")).filter("n > 1")
    shared = stored(found.join(stored(met.drop("n"), "landmarks"), "landmark"), "shared-paths")
    parting = shared.filter("parts")
    kinds = stored(parting.groupBy("landmark", "label").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("one")), "path-kinds")
    asked = (
        kinds.select("one.doc", "one.mark", F.struct("landmark", "one.at", (F.col("n") == 1).alias("alone")).alias("path"))
        .groupBy("doc", "mark").agg(F.collect_list("path").alias("asked"))
    )
    edges = stored(
        texts.join(asked, ["doc", "mark"]).select("doc", "mark", "text", "asked")
        .mapInArrow(partial(_edges, length=length), "landmark bigint, edge bigint, doc bigint, mark int, at bigint, alone boolean"),
        "path-edges",
    )
    repeated = stored(edges.groupBy("landmark", "edge").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-edges")
    gone = (
        shared.filter("NOT parts").select(place)
        .unionByName(parting.join(kinds.filter("n > 1").select("landmark", "label"), ["landmark", "label"]).select(place))
        .unionByName(edges.filter("alone").join(repeated, ["landmark", "edge"]).select(place))
        .groupBy("doc", "mark").agg(F.collect_list("at").alias("gone"))
    )
    return (
        texts.join(gone, ["doc", "mark"], "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(partial(_remove, length=length), "doc_id bigint, n_words bigint, removed array<struct<first:bigint,n_words:bigint>>, text string")
    )
