"""Streaming jobs agree with the batch reports and resume without loss or repeats."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from samples import F3_LINES, write_lines

from linkweave.plans import link_reports as lr
from linkweave.streaming import link_stream as ls
from linkweave.streaming import weather_stream as ws


def _feed(folder, name, values, start):
    """Drop one Parquet file of lines into the watched folder, as an arriving dump file."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "line_no": pa.array(range(start, start + len(values)), pa.int64()),
            "file_name": pa.array(["test.txt"] * len(values)),
            "value": pa.array(values, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


def test_ingest_and_degrees_resume_over_new_files(spark, fresh_dir):
    incoming = fresh_dir + "/incoming"
    out = fresh_dir + "/out"
    # Made-up lines split over two arrivals; the second repeats a source and adds bad lines.
    first, second = F3_LINES[:5], F3_LINES[5:] + ["5\t{'2': 2}", "not a line", ""]
    _feed(incoming, "part-a", first, 1)
    for start in (ls.start_ingest, ls.start_out_degree, ls.start_graph_counts):
        ls.run_to_end(start(ls.line_stream(spark, incoming), out + "/" + start.__name__))
    _feed(incoming, "part-b", second, 100)
    for start in (ls.start_ingest, ls.start_out_degree, ls.start_graph_counts):
        ls.run_to_end(start(ls.line_stream(spark, incoming), out + "/" + start.__name__))

    batch_folder = fresh_dir + "/batch"
    write_lines(spark, batch_folder, first + second)
    records = sorted((r["id"], tuple(sorted(r["links"].items()))) for r in ls.ingested_records(spark, out + "/start_ingest").collect())
    expected = sorted((r["id"], tuple(sorted(r["links"].items()))) for r in lr.parse_adjacency_lines(spark, batch_folder).collect())
    assert records == expected
    assert ls.ingested_quarantine(spark, out + "/start_ingest").count() == 2
    degrees = sorted(tuple(r) for r in ls.current_out_degree(spark, out + "/start_out_degree").collect())
    assert degrees == sorted(tuple(r) for r in lr.out_degree(spark, batch_folder).collect())
    counts = ls.current_graph_counts(spark, out + "/start_graph_counts").first()
    assert counts["n_nodes"] == lr.count_nodes(spark, batch_folder).first()["n"]
    assert counts["n_dangling"] == lr.count_dangling(spark, batch_folder).first()["n"]
    assert counts["n_records"] == 13


def test_weather_sink_appends_each_row_once(spark, fresh_dir):
    import datetime

    from linkweave.plans.weather_reports import WEATHER_SCHEMA

    incoming = fresh_dir + "/incoming"
    t = datetime.datetime
    # Made-up observations in two arrivals; one arrives late, one is at the cutoff.
    batches = [
        [("A", t(2015, 1, 1, 1), "hourly", 1.0, None, None, None, None, None, None, t(2015, 1, 1, 2))],
        [
            ("B", t(2015, 1, 1, 5), "hourly", 2.0, None, None, None, None, None, None, t(2015, 1, 9)),
            ("C", t(2015, 1, 2), "hourly", 3.0, None, None, None, None, None, None, t(2015, 1, 2, 1)),
        ],
    ]
    for i, rows in enumerate(batches):
        staged = f"{fresh_dir}/staged-{i}"
        spark.createDataFrame(rows, WEATHER_SCHEMA).coalesce(1).write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.makedirs(incoming, exist_ok=True)
        os.rename(os.path.join(staged, part), os.path.join(incoming, f"part-{i}.parquet"))
        ws.start_cutoff_sink(ws.weather_stream(spark, incoming), fresh_dir + "/rows", fresh_dir + "/ck").awaitTermination()
    assert sorted(r["station"] for r in ws.sunk_rows(spark, fresh_dir + "/rows").collect()) == ["A", "B"]
