"""Near-duplicate detection on SimHash fingerprints, joined by Golay-code fuzzy hashing.

A fingerprint of 64 bits is cut into four segments of 16. With at most three differing bits one segment is
untouched and two more have at most one error each. The perfect binary Golay code maps a segment to the index of
its nearest codeword; segments one bit apart always share an index among those of their one-bit neighbours. An
untouched segment and the indices of two others make a 40-bit key, several for each fingerprint, and fingerprints
that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import broadcast_if_small, stored, texts_in_python
from linkweave.operators.components import connected_components

MAX_BITS = 3
# Generator polynomial of the binary Golay code of 23 bits with 12 data bits.
GOLAY = 0b101011100011
# (untouched segment, segments with at most one error each); they cover every way to place three errors.
PLANS = ((1, 2, 3), (2, 1, 3), (2, 0, 3), (3, 0, 2), (3, 0, 1), (0, 1, 3), (0, 1, 2), (1, 0, 2))
# Fingerprints of one key compared within one task; larger groups are compared in pairs of blocks of this size.
BLOCK = 8192


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: each bit is the majority of that bit over the XXH64 of all word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one shingle; without words
    the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(42)))
    ones, n = np.zeros(64, np.int64), len(digests) // 8
    hashes = np.frombuffer(digests, np.uint8).reshape(n, 8)
    for at in range(0, n, 255 * 64):
        bits = np.unpackbits(hashes[at : at + 255 * 64], axis=1)
        # Sums of up to 255 rows fit a byte, which is the fast way to add them.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit segment: the index of its nearest codeword, and those of it and its one-bit neighbours.

    The second table has one row per segment, where repeated indices are replaced by -1.
    """

    def remainder(word: np.ndarray) -> np.ndarray:
        word = word.copy()
        for bit in range(22, 10, -1):
            word ^= np.where(word >> bit & 1, GOLAY << (bit - 11), 0)
        return word

    single = [1 << i for i in range(23)]
    errors = {0, *single, *(a | b for a in single for b in single), *(a | b | c for a in single for b in single for c in single)}
    errors = np.array(sorted(errors))
    repair = np.zeros(1 << 11, np.int64)
    repair[remainder(errors)] = errors
    words = np.arange(1 << 16) << 7
    nearest = ((words ^ repair[remainder(words)]) >> 11).astype(np.int64)
    segments = np.arange(1 << 16)
    near = np.sort(np.stack([nearest, *(nearest[segments ^ (1 << i)] for i in range(16))], axis=1), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = -np.sort(-near, axis=1)
    return nearest, near[:, : int((near >= 0).sum(1).max())]


def fuzzy_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs: any two fingerprints within three bits of each other share a key."""
    nearest, near = tables
    segments = [(prints >> (16 * i) & 0xFFFF).astype(np.int64) for i in range(4)]
    rows, keys = [], []
    for plan, (exact, x, y) in enumerate(PLANS):
        head = (plan << 16 | segments[exact]) << 24
        one, other = segments[x], segments[y]
        a = np.concatenate([np.broadcast_to(nearest[one][:, None], near[other].shape), near[one]], axis=1)
        b = np.concatenate([near[other], np.broadcast_to(nearest[other][:, None], near[one].shape)], axis=1)
        # The pair of both nearest indices stands in both halves; keep it in the first.
        twice = (a == nearest[one][:, None]) & (b == nearest[other][:, None])
        twice[:, : near.shape[1]] = False
        row, column = np.nonzero((a >= 0) & (b >= 0) & ~twice)
        rows.append(row)
        keys.append(head[row] | a[row, column] << 12 | b[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes is connected to by the pairs ``(a, b)``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def links(key: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints of equal key within ``max_bits`` of each other; ``key`` is sorted.

    The pairs form a forest, so a group of near copies yields as many as it has members, not as their square.
    """
    values, index = np.unique(prints, return_inverse=True)
    nodes = root = np.arange(len(values))
    starts = np.nonzero(np.append(True, key[1:] != key[:-1]))[0] if len(key) else np.arange(0)
    sizes = np.diff(np.append(starts, len(key)))
    ends = np.repeat(starts + sizes, sizes)
    at, step, pairs, held = np.arange(len(key)), 0, [], 0
    while len(at):
        step += 1
        at = at[at + step < ends[at]]
        # Unsigned, because the count of a signed number is that of its absolute value.
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
        pairs.append((index[close], index[close + step]))
        held += len(close)
        if held > 1 << 20 or not len(at):
            root = _forest(len(nodes), *(np.concatenate(side) for side in zip((nodes, root), *pairs, strict=True)))
            pairs, held = [], 0
    child = np.nonzero(root != nodes)[0]
    return values[child], values[root[child]]


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = golay_tables()
    for batch in batches:
        prints = batch.column(0).to_numpy()
        row, key = fuzzy_keys(prints, tables)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], ["key", "print"])


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int, block: int) -> Iterator[pa.RecordBatch]:
    """Link a partition sorted by key; a group over ``block`` rows is passed on in numbered blocks instead."""

    def out(a, b, key=None, number=None):
        n = len(a)
        columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([key] * n, pa.int64()), pa.array([number] * n, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "key", "block"])

    key, prints, number = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for batch in batches:
        if not len(batch):
            continue
        key = np.concatenate([key, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if number and key[-1] != key[0]:  # the group that was passed on in blocks ends here
            first = int(np.searchsorted(key, key[0], "right"))
            yield out(prints[:first], prints[:first], int(key[0]), number)
            key, prints, number = key[first:], prints[first:], 0
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield out(*links(key[:last], prints[:last], max_bits))
            key, prints = key[last:], prints[last:]
        while len(key) > block:
            yield out(prints[:block], prints[:block], int(key[0]), number)
            key, prints, number = key[block:], prints[block:], number + 1
    if number:
        yield out(prints, prints, int(key[0]), number)
    elif len(key):
        yield out(*links(key, prints, max_bits))


def _compare_blocks(group: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    prints = group["a"].to_numpy()
    a, b = links(np.zeros(len(prints), np.int64), prints, max_bits)
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``max_bits`` may be 0 to 3. Documents without
    words (null, empty or white space) have fingerprint zero and are linked like any other. ``component_id`` is the
    smallest ``doc_id`` of the group, and null only where no row of the group has one.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id, group_key`` (one number for each group)
    ``, text_key`` (hash of the text).
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    printed = F.pandas_udf(lambda texts: texts.map(lambda text: simhash(text, shingle)).astype("uint64").astype("int64"), "bigint")
    marked = stored(texts_in_python(docs).select("doc_id", F.xxhash64("text").alias("text_key"), printed("text").alias("print")), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    keyed = distinct.select("print").mapInArrow(_expand, "key bigint, print bigint")
    found = stored(
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_compare, max_bits=max_bits, block=block), "a bigint, b bigint, key bigint, block int"),
        "fingerprint-links",
    )
    blocks = found.filter("key IS NOT NULL")
    counts = blocks.groupBy("key").agg(F.max("block").alias("last"))
    crossed = (
        blocks.join(counts, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInPandas(lambda group: _compare_blocks(group, max_bits), "a bigint, b bigint")
    )
    component = connected_components(found.filter("key IS NULL").select("a", "b").unionByName(crossed))
    grouped = distinct.join(component.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("print", "component_id", F.col("component").alias("group_key")), "fingerprint-groups")
    return marked.join(broadcast_if_small(named), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "group_key", "text_key"
    )
