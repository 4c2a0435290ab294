"""Cutting a corpus into shards by extendible hashing.

A directory is indexed by the leading bits of each document's hash. Only a bucket over the byte limit is split on
one more bit, so shard sizes follow the data and adding documents moves few of them. The sizes are summed per
hash prefix in one pass; the directory never holds more than a small multiple of the number of shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import broadcast_if_small, stored

SPARE_BITS = 4


def assign_shards(docs: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Give every document a shard whose texts together stay within ``max_bytes``.

    The hash covers ``doc_id`` and ``text``, so a hot key cannot fill a bucket that no bit splits. Rows equal in
    both stay together. Only a shard of one such row or group may exceed the limit, which ``fits`` tells. A null
    text has no bytes. A shard is named by the hash bits that its documents share; one shard of all is ``''``.

    Returns ``doc_id, shard, n_bytes, shard_bytes, shard_docs, fits, hash`` (of ``doc_id`` and ``text``).
    """
    sized = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
            F.xxhash64("doc_id", "text").alias("hash"),
        ),
        "document-sizes",
    )
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(63, max(1, math.ceil(math.log2(max(1.0, total / max_bytes))) + SPARE_BITS))
    parts, rest, low = [], sized, 0
    while True:
        directory = stored(_directory(rest, low, bits, max_bytes), "shard-directory")
        placed = rest.withColumn("cell", _prefix(bits)).join(broadcast_if_small(directory), "cell")
        parts.append(
            placed.filter("settled").select(
                "doc_id",
                F.expr("if(depth = 0, '', lpad(bin(bucket), depth, '0'))").alias("shard"),
                "n_bytes",
                F.col("bytes").alias("shard_bytes"),
                F.col("docs").alias("shard_docs"),
                (F.col("bytes") <= max_bytes).alias("fits"),
                "hash",
            )
        )
        if directory.filter("NOT settled").isEmpty():
            break
        rest, low, bits = placed.filter("NOT settled").select("doc_id", "n_bytes", "hash"), bits, min(64, bits + 8)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _prefix(bits: int):
    return F.shiftrightunsigned("hash", 64 - bits) if bits < 64 else F.col("hash")


def _directory(rows: DataFrame, low: int, bits: int, max_bytes: int) -> DataFrame:
    """For each prefix of ``bits`` bits, the first bucket at ``low`` bits or more that fits, or one left to split."""
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(
        F.sum("n_bytes").alias("bytes"),
        F.count(F.lit(1)).alias("docs"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(bits)))).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
    )
    buckets = levels.groupBy("depth", "bucket").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("docs").alias("docs"),
        (F.min("lowest") == F.max("highest")).alias("single"),
    )
    done = (F.col("bytes") <= max_bytes) | F.col("single")
    # Buckets shrink with every bit, so the smallest settled depth is where splitting stopped.
    return (
        levels.select("cell", "depth", "bucket")
        .join(buckets, ["depth", "bucket"])
        .groupBy("cell")
        .agg(
            F.min(F.when(done, F.struct("depth", "bucket", "bytes", "docs"))).alias("leaf"),
        )
        .select("cell", F.col("leaf").isNotNull().alias("settled"), "leaf.*")
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write each shard's documents as files of their own under ``path``; refuses an existing path.

    ``shards`` is what ``assign_shards`` returned for ``docs``. Every row is written once, also rows that repeat a
    ``doc_id`` or have none.
    """
    named = shards.select("hash", F.concat(F.lit("b"), "shard").alias("shard")).distinct()
    placed = docs.drop("shard").join(named, F.xxhash64(docs["doc_id"], docs["text"]) == named["hash"]).drop(named["hash"])
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
