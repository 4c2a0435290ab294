"""Structured Streaming over adjacency lines as they arrive.

Lines are read with the file stream source (new Parquet files in a folder, picked up
in arrival order) and parsed with the same column expressions as the batch jobs.
Three jobs are provided:

* :func:`start_ingest` appends valid records to a records table and invalid lines
  to a quarantine, one folder per micro-batch;
* :func:`start_out_degree` keeps summed edge weights in Spark's state store and
  writes the changed edges of every micro-batch; :func:`current_out_degree` reads
  the latest weight of every edge and derives the out-degrees;
* :func:`start_graph_counts` keeps, per node, whether any line gave it a link and
  how many lines it sourced; :func:`current_graph_counts` turns that into record,
  node and dangling-node counts. A node counted as dangling stops being dangling
  as soon as a later line gives it a link.

Every job writes through ``foreachBatch`` into ``.../batch_id=<n>`` with overwrite, so
a micro-batch that is replayed after a stop (Spark replays the same input for the
same batch id from its checkpoint) replaces its own earlier output instead of
adding to it: no line is lost or written twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkweave.functions.adjacency import entries_to_map
from linkweave.session import STATE_STORE
from linkweave.sources.link_dump import LINE_SCHEMA, parsed_lines


# New files that one micro-batch takes in, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the rows of a Parquet table, which may be one file or a folder that part files arrive in.

    The file source takes folders and patterns, but not the path of a file. Putting the last character in brackets
    makes the path a pattern that only it matches, and works for both.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{path[:-1]}[{path[-1]}]")


def line_stream(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of raw lines (``line_no, file_name, value``) from the Parquet table at ``path``."""
    return file_stream(spark, path, LINE_SCHEMA, max_files)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append parsed records to ``<out>/records`` and bad lines to ``<out>/quarantine``."""
    parsed = parsed_lines(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("reason").isNull()).select(
            "line_no", "file_name", "id", entries_to_map("entries").alias("links")
        ).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/records", batch_id))
        batch.filter(F.col("reason").isNotNull()).select("line_no", "file_name", "value", "reason").write.mode(
            "overwrite"
        ).parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        batch.unpersist()

    return _start(parsed, write_batch, f"{out_dir}/_checkpoint", available_now, "adjacency_ingest")


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records").select("line_no", "file_name", "id", "links")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_no", "file_name", "value", "reason")


def start_out_degree(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running edge weights in the state store; changed edges go to ``<out>/edge_updates``."""
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    records = parsed_lines(lines).filter(F.col("reason").isNull())
    weights = (
        records.select(F.col("id").alias("src"), F.inline("entries"))
        .groupBy("src", "dst")
        .agg(F.sum("cnt").alias("weight"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/edge_updates", batch_id))

    stream = weights.writeStream.outputMode("update")
    writer = stream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint").queryName(
        "out_degree"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest weight of every edge seen so far: ``src, dst, weight``."""
    updates = spark.read.parquet(f"{out_dir}/edge_updates")
    return updates.groupBy("src", "dst").agg(F.max_by("weight", "batch_id").alias("weight"))


def current_out_degree(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, out_degree, out_links`` from the current edge weights."""
    return current_edges(spark, out_dir).groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("out_degree"), F.sum("weight").alias("out_links")
    )


def start_graph_counts(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Per node: has it a link, and how many lines did it source; changes go to ``<out>/node_updates``.

    Every line adds one row keyed by its source id (null for an invalid line) that
    counts the line; every neighbour adds a row that only declares the node.
    """
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    parsed = parsed_lines(lines)
    own = parsed.select(
        F.col("id"),
        F.coalesce(F.size("entries") > 0, F.lit(False)).alias("has_out"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    targets = parsed.filter(F.col("reason").isNull()).select(
        F.explode("entries.dst").alias("id"), F.lit(False).alias("has_out"), F.lit(0).cast("bigint").alias("lines")
    )
    state = own.unionByName(targets).groupBy("id").agg(
        F.max("has_out").alias("has_out"), F.sum("lines").alias("lines")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/node_updates", batch_id))

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .queryName("graph_counts")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_graph_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: ``n_records``, ``n_nodes`` and ``n_dangling`` from the latest node states."""
    updates = spark.read.parquet(f"{out_dir}/node_updates")
    latest = updates.groupBy("id").agg(
        F.max_by("has_out", "batch_id").alias("has_out"), F.max_by("lines", "batch_id").alias("lines")
    )
    return latest.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_records"),
        F.count("id").alias("n_nodes"),
        F.count(F.when(F.col("id").isNotNull() & ~F.col("has_out"), F.lit(1))).alias("n_dangling"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
