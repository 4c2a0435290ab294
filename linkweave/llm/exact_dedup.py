"""Exact deduplication by sorting the corpus on its normalised text.

Spark samples splitters and range-partitions the normalised texts, each partition is sorted externally, and
neighbouring rows are compared in full. A text whose copies exceed ``split_bytes`` is dealt over several
partitions first; the few runs it leaves are then joined into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkweave.llm.tables import broadcast_if_small, stored

ROW_BYTES = 64
RANGE_CHARS = 32


def exact_duplicates(docs: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when identical after each
    run of ASCII white space becomes one space; a null text counts as empty. The smallest ``doc_id`` of a group
    stays. Of repeated rows exactly one stays, and a null ``doc_id`` stays only where its whole group has none.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (of the normalised text) ``, text_key`` (hash of the
    text as it is).
    """
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("norm")
    ).withColumn("norm_key", F.xxhash64("norm"))
    # At most (bytes of the corpus / split_bytes) texts are this heavy.
    heavy = (
        texts.groupBy("norm_key")
        .agg(F.sum(F.octet_length("norm") + ROW_BYTES).alias("bytes"))
        .filter(F.col("bytes") > split_bytes)
        .select("norm_key", F.ceil(F.col("bytes") / split_bytes).alias("parts"))
    )
    dealt = texts.join(broadcast_if_small(stored(heavy, "heavy-texts")), "norm_key", "left").select(
        "doc_id", "text_key", "norm", "norm_key", F.left("norm", F.lit(RANGE_CHARS)).alias("head"), F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(-1)).alias("part")
    )
    # Splitters are sampled on a short head and the hash: the driver holds samples of bounded length, and texts that
    # share a long opening still spread over partitions.
    order = ("head", "norm_key", "part")
    run = Window.partitionBy(*order, "norm").orderBy(F.col("doc_id").asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = stored(
        dealt.repartitionByRange(*order).select(
            "doc_id",
            "text_key",
            (F.col("part") >= 0).alias("split"),
            F.sha2("norm", 256).alias("text_sha256"),
            F.min("doc_id").over(whole).alias("first_id"),
            F.count(F.lit(1)).over(whole).alias("n"),
            F.row_number().over(run).alias("place"),
        ),
        "text-runs",
    )
    joined = (
        runs.filter("split AND place = 1")
        .groupBy("split", "text_sha256")
        .agg(F.min("first_id").alias("group_first"), F.sum("n").alias("group_n"))
    )
    keep_id = F.when(F.col("split"), F.col("group_first")).otherwise(F.col("first_id"))
    return runs.join(broadcast_if_small(stored(joined, "split-groups")), ["split", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_n", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("first_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
        "text_key",
    )
