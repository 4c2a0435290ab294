"""Helpers the corpus operators share: stored intermediate tables, size-checked broadcasts, text normal forms."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkweave.session import new_run_dir, remove_made, store_table

# ASCII white space: space and the controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

BATCH_BYTES = 6 << 20

# Rows of a few numbers each that every executor can hold as one hash table.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Intermediate tables of one run in the shared work folder, which go as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession, kind: str):
        self.spark, self.folder, self.paths = spark, new_run_dir(spark, kind), []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; it must not be lazy on tables that were removed."""
        self.paths.append(f"{self.folder}/{len(self.paths)}")
        return store_table(df, self.paths[-1])

    def keep_last(self, count: int, first: int = 0) -> None:
        """Remove all tables but the ``count`` stored last and the ``first`` ones."""
        for i, path in enumerate(self.paths[: len(self.paths) - count]):
            if path and i >= first:
                remove_made(self.spark, path)
                self.paths[i] = None


def texts_in_python(docs: DataFrame) -> DataFrame:
    """Have Spark hand rows to Python in batches of a few megabytes, however long the texts are.

    This sets the session's ``spark.sql.execution.arrow.maxBytesPerBatch``; a longer text makes a batch of its own.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when a stored table's counted rows stay within ``max_rows``.

    Beyond that the join shuffles both sides, and adaptive execution splits skewed keys.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_order(doc_id: Column) -> Column:
    """Identifiers as a total order in which a missing one comes last."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(2**63 - 1))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` reads it, also inside its lambdas."""
    return F.transform(F.array(value), body)[0]
