"""Writing a built graph to durable storage and reading it back.

Reports that read the graph more than once, and all iterative jobs, store it first: the dump is parsed once, a lost
executor never parses it again, and later passes scan compact Parquet columns. The links are stored once, as the
aggregated rows from which the edges are read; beside them lies only the much smaller vertex table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.operators.graph import LinkGraph, edges_from_rows, graph_rows, init_graph, out_degree, vertices_from_rows
from linkweave.session import new_run_dir


def store_graph(spark: SparkSession, records: DataFrame, folder: str | None = None) -> LinkGraph:
    """Build the graph of parsed records into ``folder`` (a fresh work folder unless given) and read it back."""
    folder = folder or new_run_dir(spark, "graph")
    graph_rows(records).write.mode("overwrite").parquet(f"{folder}/links")
    vertices_from_rows(spark.read.parquet(f"{folder}/links")).write.mode("overwrite").parquet(f"{folder}/vertices")
    return read_graph(spark, folder)


def read_graph(spark: SparkSession, folder: str) -> LinkGraph:
    return LinkGraph(
        edges=edges_from_rows(spark.read.parquet(f"{folder}/links")), vertices=spark.read.parquet(f"{folder}/vertices")
    )


# Bytes of a row group of the page store, which is the least that a lookup reads.
LOOKUP_BYTES = 4 << 20


def store_pages(graph: LinkGraph, folder: str) -> None:
    """Write ``id, rank, neighbors, out_degree, out_links`` of every vertex to ``folder``, in order of ``id``.

    The files' statistics then tell a lookup which few row groups may hold a page; see :func:`find_pages`.
    """
    links = out_degree(graph).select("id", "out_links")
    records = init_graph(graph, graph.vertices.count()).join(links, "id", "left")
    ordered = records.withColumn("out_links", F.coalesce("out_links", F.lit(0))).repartitionByRange("id").sortWithinPartitions("id")
    ordered.write.option("parquet.block.size", LOOKUP_BYTES).parquet(folder)


def find_pages(spark: SparkSession, folder: str, *ids: int) -> DataFrame:
    """The stored records of the given pages."""
    return spark.read.parquet(folder).filter(F.col("id").isin(*ids))


def files_identity(spark: SparkSession, path: str) -> str:
    """A short name for the present files of a table: their paths, sizes and times of change, not their contents."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{total[0]}-{int(total[1] or 0) % 2**64:016x}"
