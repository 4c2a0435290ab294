"""DuckDB statements of what the small-graph reports return, for tests.

Nodes are every ``src`` and non-null ``dst`` of a graph; edges the distinct
``(src, dst)`` pairs. PageRank is unrolled over its twenty steps.
"""

from __future__ import annotations

SMALL_GRAPH_CTES = """
WITH nodes AS (
    SELECT DISTINCT graph_id, src AS node FROM small_graphs
    UNION
    SELECT DISTINCT graph_id, dst FROM small_graphs WHERE dst IS NOT NULL
), edges AS (
    SELECT DISTINCT graph_id, src, dst FROM small_graphs WHERE dst IS NOT NULL
), degree AS (
    SELECT graph_id, src, count(*) AS d FROM edges GROUP BY graph_id, src
), sizes AS (
    SELECT graph_id, count(*)::DOUBLE AS n FROM nodes GROUP BY graph_id
)
"""

SMALL_GRAPH_ADJACENCY_MATRIX_SQL = SMALL_GRAPH_CTES + """
SELECT a.graph_id, a.node AS row_label, b.node AS col_label,
       (CASE WHEN e.src IS NULL THEN 0 ELSE 1 END)::INTEGER AS value
FROM nodes a JOIN nodes b ON a.graph_id = b.graph_id
LEFT JOIN edges e ON e.graph_id = a.graph_id AND e.src = a.node AND e.dst = b.node
"""

SMALL_GRAPH_TRANSITIONS_SQL = SMALL_GRAPH_CTES + """
SELECT e.graph_id, e.src, e.dst, 1.0 / d.d AS prob FROM edges e JOIN degree d USING (graph_id, src)
"""

SMALL_GRAPH_ADJACENCY_LIST_SQL = SMALL_GRAPH_CTES + """
, lists AS (SELECT graph_id, src, list_sort(list(dst)) AS neighbors FROM edges GROUP BY graph_id, src)
SELECT n.graph_id, n.node, coalesce(l.neighbors, []::VARCHAR[]) AS neighbors
FROM nodes n LEFT JOIN lists l ON l.graph_id = n.graph_id AND l.src = n.node
"""


def _small_pagerank_sql(steps: int = 20, alpha: float = 0.15) -> str:
    parts = [
        """r0 AS MATERIALIZED (
    SELECT n.graph_id, n.node, d.d IS NULL AS dangling, 1.0 / s.n AS rank
    FROM nodes n JOIN sizes s USING (graph_id)
    LEFT JOIN degree d ON d.graph_id = n.graph_id AND d.src = n.node
)"""
    ]
    for t in range(steps):
        parts.append(
            f"""r{t + 1} AS MATERIALIZED (
    SELECT r.graph_id, r.node, r.dangling,
           {alpha}::DOUBLE / s.n + (1.0 - {alpha}::DOUBLE) * (coalesce(m.m, 0.0) / s.n + coalesce(c.inflow, 0.0)) AS rank
    FROM r{t} r JOIN sizes s USING (graph_id)
    LEFT JOIN (SELECT graph_id, sum(rank) AS m FROM r{t} WHERE dangling GROUP BY graph_id) m USING (graph_id)
    LEFT JOIN (
        SELECT e.graph_id, e.dst, sum(p.rank / d.d) AS inflow
        FROM edges e JOIN degree d USING (graph_id, src)
        JOIN r{t} p ON p.graph_id = e.graph_id AND p.node = e.src
        GROUP BY e.graph_id, e.dst
    ) c ON c.graph_id = r.graph_id AND c.dst = r.node
)"""
        )
    return SMALL_GRAPH_CTES + ", " + ",\n".join(parts) + f"\nSELECT graph_id, node, rank FROM r{steps}"


SMALL_GRAPH_PAGERANK_SQL = _small_pagerank_sql(20)
