"""DuckDB statements of what the reports over all dump files return, for tests."""

from __future__ import annotations

from linkweave.plans.link_reports_sql import GRAPH_CTES

FILE_OVERLAP_SQL = GRAPH_CTES.replace("FROM link_lines", "FROM (FROM link_lines UNION ALL FROM mirror_lines)") + """,
file_edges AS (
    SELECT DISTINCT file_name, e.id AS src, dst FROM line_entries e JOIN records USING (line_no)
), file_sizes AS (
    SELECT file_name, count(*) AS n FROM file_edges GROUP BY file_name
), pairs AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_common
    FROM file_edges a JOIN file_edges b ON a.src = b.src AND a.dst = b.dst AND a.file_name < b.file_name
    GROUP BY ALL
)
SELECT file_a, file_b, n_common, a.n + b.n - n_common AS n_either, n_common / (a.n + b.n - n_common) AS share
FROM pairs JOIN file_sizes a ON a.file_name = file_a JOIN file_sizes b ON b.file_name = file_b
"""

CRAWL_GROWTH_SQL = GRAPH_CTES + """,
dated AS (
    SELECT line_no, id, crawled_at::DATE AS day FROM records LEFT JOIN line_crawls USING (line_no)
), node_days AS (
    SELECT id, min(day) AS day
    FROM (SELECT id, day FROM dated UNION ALL SELECT dst, day FROM line_entries JOIN dated USING (line_no)) GROUP BY id
), edge_days AS (
    SELECT e.id, dst, min(day) AS day FROM line_entries e JOIN dated USING (line_no) GROUP BY e.id, dst
)
SELECT day, count(*) AS n_lines,
       (SELECT count(*) FROM node_days n WHERE n.day IS NOT DISTINCT FROM d.day),
       (SELECT count(*) FROM edge_days e WHERE e.day IS NOT DISTINCT FROM d.day)
FROM dated d GROUP BY day
"""
