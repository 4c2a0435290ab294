"""Ordering, top-k, sampling, histograms and approximate summaries.

Top-k reports sort with ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of ``k`` rows per partition (no global sort). Positions over
a whole table are assigned by :func:`positions` with a distributed sort instead of a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rank_order(rank_col: str = "rank", id_col: str = "id", decimals: int = 10) -> list:
    """Order by rank rounded to ``decimals`` descending, then id ascending."""
    return [F.round(F.col(rank_col), decimals).desc(), F.col(id_col).asc()]


def top_k(df: DataFrame, order: list, k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1 .. offset + k`` of ``df`` in ``order``, with a 1-based ``pos``.

    Only ``offset + k`` rows per partition survive the first pass; the position is
    then numbered over those few rows.
    """
    head = df.orderBy(*order)
    if offset:
        head = head.offset(offset)
    head = head.limit(k)
    numbered = head.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))
    return numbered.select("pos", *[c for c in df.columns])


def positions(spark: SparkSession, df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Add a 1-based position over the whole table without a single-partition window.

    The table is range-partitioned and sorted by ``order``; each row records its
    partition and its offset inside it. The per-partition row counts (one row per
    partition, a bounded table) give each partition's starting position, which is
    broadcast back. The sorted table is checkpointed first so that partition
    membership is stable between the two passes.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    starts = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    joined = ordered.join(F.broadcast(starts), "_part")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    return joined.select(*[c for c in df.columns], pos.cast("bigint").alias(name))


def seeded_sample(df: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """``min(n, rows)`` distinct rows drawn without replacement by a seeded hash order.

    Every row is eligible and the draw is the same on a rerun over the same input.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.orderBy(key, F.col(id_col)).limit(n)


def equal_width_histogram(spark: SparkSession, df: DataFrame, column: str, bins: int, weight: str | None = None) -> DataFrame:
    """Equal-width bins ``bin, lo, hi, n`` over an integer column; all bins are listed.

    With ``weight`` a row stands for that many equal ones.

    ``lo0``/``hi0`` are the column's min and max (widened by 0.5 on both sides when
    equal). Value ``x`` falls in bin ``min(bins, 1 + floor(bins * (x - lo0) / (hi0 - lo0)))``,
    evaluated in exact integer arithmetic on doubled bounds, so the maximum lands in
    the last bin. No rows when the input is empty.
    """
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    if not stats or not stats["n"]:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = int(stats["lo"]), int(stats["hi"])
    lo2, hi2 = (2 * lo, 2 * hi) if lo != hi else (2 * lo - 1, 2 * hi + 1)
    lo0, width = lo2 / 2.0, (hi2 - lo2) / 2.0 / bins
    x2 = F.col(column).cast("bigint") * 2
    bin_no = F.least(F.lit(bins), F.lit(1) + F.floor((F.lit(bins) * (x2 - F.lit(lo2))) / F.lit(hi2 - lo2)))
    counts = df.filter(F.col(column).isNotNull()).groupBy(bin_no.cast("int").alias("bin")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def approx_quantiles(df: DataFrame, column: str, qs: list, accuracy: int = 10_000) -> DataFrame:
    """``q, value``: approximate quantiles; every value occurs in the column.

    Spark's quantile sketch keeps the rank error within ``1 / accuracy`` of the row
    count, and values never decrease as ``q`` grows.
    """
    arr = F.percentile_approx(F.col(column), F.array(*[F.lit(float(q)) for q in qs]), accuracy)
    qs_col = F.array(*[F.lit(float(q)) for q in qs])
    return df.agg(arr.alias("values")).select(
        F.inline(F.arrays_zip(qs_col.alias("q"), F.col("values").alias("value")))
    ).select(F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"))

