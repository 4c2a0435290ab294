"""Small tables, paths and published ranks that the link-graph tests share."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """A folder of the test tables (``sf0.001``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_lines(spark, folder: str, values: list) -> str:
    """Write ``values`` as the ``link_lines`` table of ``folder`` (line numbers from 1)."""
    rows = [(i + 1, "test-0000.txt", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "line_no bigint, file_name string, value string").coalesce(1).write.parquet(
        os.path.join(folder, "link_lines.parquet")
    )
    return folder


def write_small_graphs(spark, folder: str, rows: list) -> str:
    """Write ``(graph_id, src, dst)`` rows as the ``small_graphs`` table of ``folder``."""
    spark.createDataFrame(rows, "graph_id bigint, src string, dst string").coalesce(1).write.parquet(
        os.path.join(folder, "small_graphs.parquet")
    )
    return folder


# The reconstructed eleven-node weighted graph; node 1 is dangling and has no line.
F3_LINES = [
    "2\t{'3': 1}",
    "3\t{'2': 1}",
    "4\t{'1': 1, '2': 1}",
    "5\t{'2': 1, '4': 3, '6': 1}",
    "6\t{'2': 1, '5': 2}",
    "7\t{'2': 1, '5': 1}",
    "8\t{'2': 1, '5': 1}",
    "9\t{'2': 1, '5': 1}",
    "10\t{'5': 1}",
    "11\t{'5': 1}",
]

# Weighted PageRank after 20 steps with teleport 0.15 (published values for F3).
F3_PAGERANK_20 = {
    1: 0.04255740809817991,
    2: 0.3620640495978871,
    3: 0.333992700474142,
    4: 0.06030963508473455,
    5: 0.08506399429624555,
    6: 0.03138662354831139,
    **{i: 0.01692511778009981 for i in range(7, 12)},
}

# Unweighted graph-library PageRank after 10 steps, rescaled to sum to N.
F3_UNWEIGHTED_10 = {
    1: 0.3605997348,
    2: 3.9601743288,
    3: 4.0398735474,
    4: 0.4301507841,
    5: 0.8897397951,
    6: 0.4301507841,
    **{i: 0.1778622052 for i in range(7, 12)},
}
