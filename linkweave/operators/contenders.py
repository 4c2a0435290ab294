"""The sources that can be among the k with most distinct neighbours, found without grouping any links.

A source has at least as many neighbours as its longest line names, and at most as many as all its lines name together.
Whoever stays below the k-th largest lower bound with the upper one is out. Both bounds need one small row for each source,
so only the links of the few that are left have to be shuffled and counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.session import new_run_dir

# Contenders that every task can hold as one hash table; more are joined with a shuffle.
MAX_BROADCAST = 500_000


def top_source_contenders(records: DataFrame, k: int) -> DataFrame:
    """``id`` of all sources in ``records`` (``id, entries``) that may be in the top ``k``, ties at its end included.

    Sources without links never are. With fewer than ``k`` others, all of those are contenders.
    """
    spark, path = records.sparkSession, new_run_dir(records.sparkSession, "contenders")
    named = F.size("entries")
    records.select("id", named.alias("n")).filter("n > 0").groupBy("id").agg(
        F.max("n").alias("least"), F.sum("n").alias("most")
    ).write.parquet(path)
    bounds = spark.read.parquet(path)
    best = bounds.select("least").orderBy(F.desc("least")).limit(k).agg(F.min("least"), F.count("*")).first()
    enough = best[0] if best[1] == k else 1
    left = bounds.filter(F.col("most") >= F.lit(enough)).select("id")
    return F.broadcast(left) if left.count() <= MAX_BROADCAST else left
