"""Reading the raw adjacency dump and splitting it into records and quarantine.

The dump is a table of raw text lines (``line_no``, ``file_name``, ``value``), as
found in Parquet, or plain text files read with :func:`read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.functions.adjacency import entries_to_map, with_parsed_links

# The raw dump as stored in Parquet: one row per line of the original text files.
LINE_SCHEMA = "line_no bigint, file_name string, value string"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_link_lines(spark: SparkSession, folder: str, spread: bool = True) -> DataFrame:
    """Read the ``link_lines`` table with its explicit three-column schema.

    With ``spread`` (for jobs that parse the lines) a dump of few splits is first
    spread over all cores; reports that only count or show raw lines skip it.
    """
    lines = spark.read.schema(LINE_SCHEMA).parquet(table_path(folder, "link_lines"))
    return spread_lines(spark, lines) if spread else lines


def spread_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Spread raw lines over all cores when the scan yields fewer splits than cores.

    Parsing is the CPU-heavy step of every job. A dump stored as a few large,
    unsplittable row groups would be parsed by a handful of tasks; such a dump is
    redistributed round-robin first. A dump of many files or row groups already
    gives at least one split per core and is left as scanned (no shuffle).
    """
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, keeping the source file name.

    ``value`` holds the line without its line break; ``file_name`` is the base name
    of the file the line came from. Text files carry no line numbers, so none are
    invented here.
    """
    return spark.read.schema("value string").text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file_name"), "value"
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``id``, sorted last-wins ``entries`` and a failure ``reason``."""
    return with_parsed_links(lines, "value")


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid lines only, with ``entries`` (``array<struct<dst, cnt>>``)."""
    return parsed_lines(lines).filter(F.col("reason").isNull()).drop("reason")


def lines_of_sources(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines that begin with one of ``ids`` (``id``), valid or not, picked before any of them is parsed."""
    leading = F.regexp_extract("value", r"^[^-+0-9]*([-+]?[0-9]+)", 1).try_cast("bigint")
    return lines.join(ids.select(F.col("id").alias("source")), leading == F.col("source"), "left_semi")


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """One row per valid line: ``line_no, file_name, id, links``.

    ``links`` maps each neighbour id to its count on that line (last occurrence of a
    repeated key wins). Copied lines stay separate rows.
    """
    return valid_records(lines).select("line_no", "file_name", "id", entries_to_map("entries").alias("links"))


def bad_adjacency_lines(lines: DataFrame) -> DataFrame:
    """One row per invalid line, with its raw text unchanged and a short reason."""
    return (
        parsed_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("line_no", "file_name", "value", "reason")
    )


def split_tsv_fields(lines: DataFrame) -> DataFrame:
    """Split each raw line on TAB without trimming anything.

    ``id_text`` is the text before the first TAB and ``links_text`` the text after it
    up to the next TAB; both are null when the line has no TAB. ``n_fields`` counts
    the TAB-separated fields (1 for a line without TAB).
    """
    fields = F.split(F.col("value"), "\t", -1)
    has_tab = F.size(fields) > 1
    return lines.select(
        "line_no",
        F.when(has_tab, F.get(fields, 0)).alias("id_text"),
        F.when(has_tab, F.get(fields, 1)).alias("links_text"),
        F.size(fields).cast("int").alias("n_fields"),
    )
