"""Graph operators: building, degrees, statistics, PageRank and random walks."""
