"""linkweave: link-graph analytics on Spark DataFrames.

Parses raw adjacency dumps, builds vertex, edge and transition tables, reports
degree and dangling-node statistics, runs Markov-chain power iteration and ranks
pages with weighted and unweighted PageRank, nearly all as Spark SQL plans. Also
covers the small flat-table work around the graph: cleaning a page
index, filtering and round-tripping weather observations, and streaming ingest.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
