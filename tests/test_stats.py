"""Top-k ties, positions, samples and histograms."""

from __future__ import annotations

from samples import write_lines
from pyspark.sql import functions as F

from linkweave.operators import stats
from linkweave.plans import link_reports as lr


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(5, 1.0), (3, 1.0), (9, 2.0), (1, 0.5)], "id bigint, rank double")
    top = stats.top_k(df, stats.rank_order(), 2).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in top] == [(1, 9), (2, 3)]
    page = stats.top_k(df, stats.rank_order(), 2, offset=2).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in page] == [(3, 5), (4, 1)]


def test_positions_cover_the_whole_table(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 37).cast("double").alias("rank")).repartition(7)
    rows = stats.positions(spark, df, stats.rank_order(), "pos").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: r["pos"])
    assert [r["id"] for r in ordered] == [r["id"] for r in sorted(rows, key=lambda r: (-r["rank"], r["id"]))]


def test_sample_is_seeded_and_bounded(spark, fresh_dir):
    # Made-up lines: ten sources with degrees 1..10.
    write_lines(spark, fresh_dir, [f"{i}\t{{{', '.join(repr(str(100 + j)) + ': 1' for j in range(i))}}}" for i in range(1, 11)])
    everything = lr.sample_degrees(spark, fresh_dir, n=1000).collect()
    assert len(everything) == 10
    a = [r["id"] for r in lr.sample_degrees(spark, fresh_dir, n=4).collect()]
    b = [r["id"] for r in lr.sample_degrees(spark, fresh_dir, n=4).collect()]
    assert len(a) == 4 and sorted(a) == sorted(b)
    hist = {r["bin"]: r["n"] for r in lr.degree_histogram(spark, fresh_dir).collect()}
    assert hist == {b: 1 for b in range(1, 11)}


def test_histogram_of_equal_degrees(spark, fresh_dir):
    write_lines(spark, fresh_dir, ["1\t{'5': 1, '6': 1}", "2\t{'5': 1, '6': 2}"])
    hist = {r["bin"]: (r["lo"], r["hi"], r["n"]) for r in lr.degree_histogram(spark, fresh_dir).collect()}
    assert len(hist) == 10 and sum(v[2] for v in hist.values()) == 2
    assert hist[1][0] == 1.5 and hist[10][1] == 2.5 and hist[6][2] == 2
