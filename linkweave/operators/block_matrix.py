"""Products of matrices that are too large for one task, held as a table of square blocks.

A table has a row for each block that isn't all zero: ``key`` (several matrices may share a table), ``i, j`` (place of
the block) and ``data`` (its numbers, row by row). A row vector is a matrix with blocks of a single row. In a product
each pair of blocks that meet is multiplied by NumPy, and the results for one place are added up as they stream by, so
a task holds three blocks at most, however large the matrices are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "key bigint, i int, j int, data binary"


def _row(key: int, i: int, j: int, data: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([key], pa.int64()), pa.array([i], pa.int32()), pa.array([j], pa.int32()), pa.array([data.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["key", "i", "j", "data"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for at in range(len(batch)):
            yield [column[at].as_py() for column in batch.columns]


def _fill(batches: Iterator[pa.RecordBatch], size: int, height: int) -> Iterator[pa.RecordBatch]:
    for key, i, j, entries in _rows(batches):
        block = np.zeros((height, size))
        for entry in entries:
            block[entry["row"], entry["col"]] += entry["value"]
        yield _row(key, i, j, block)


def to_blocks(entries: DataFrame, size: int, vector: bool = False) -> DataFrame:
    """Blocks of ``size`` rows and columns from ``key, row, col, value``; entries of one place are added up."""
    inside = F.struct((F.col("row") % size).alias("row"), (F.col("col") % size).alias("col"), "value")
    place = [F.floor(F.col(name) / size).cast("int").alias(part) for name, part in (("row", "i"), ("col", "j"))]
    gathered = entries.groupBy("key", *place).agg(F.collect_list(inside).alias("entries"))
    return gathered.mapInArrow(partial(_fill, size=size, height=1 if vector else size), BLOCK)


def _products(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for key, i, j, left, right in _rows(batches):
        product = np.frombuffer(left).reshape(-1, size) @ np.frombuffer(right).reshape(size, size)
        if product.any():
            yield _row(key, i, j, product)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, total = None, None
    for *other, data in _rows(batches):
        if other != place:
            if place:
                yield _row(*place, total)
            place, total = other, np.frombuffer(data).copy()
        else:
            total += np.frombuffer(data)
    if place:
        yield _row(*place, total)


def product(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    """The blocks of ``left`` times ``right``, for every key that both have."""
    met = left.select("key", "i", F.col("j").alias("inner"), F.col("data").alias("left")).join(
        right.select("key", F.col("i").alias("inner"), "j", F.col("data").alias("right")), ["key", "inner"]
    )
    parts = met.select("key", "i", "j", "left", "right").mapInArrow(partial(_products, size=size), BLOCK)
    return parts.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_sums, BLOCK)


def _entries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for key, i, j, data in _rows(batches):
        block = np.frombuffer(data).reshape(-1, size)
        row, col = np.nonzero(block)
        yield pa.RecordBatch.from_pydict({"key": np.full(len(row), key), "row": row + i * size, "col": col + j * size, "value": block[row, col]})


def to_entries(blocks: DataFrame, size: int) -> DataFrame:
    """``key, row, col, value`` of all numbers but zeros."""
    return blocks.mapInArrow(partial(_entries, size=size), "key bigint, row bigint, col bigint, value double")
