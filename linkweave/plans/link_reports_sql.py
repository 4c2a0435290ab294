"""DuckDB statements of what the link-graph reports return, for tests.

Each constant is a complete query over the raw tables (``link_lines``,
``page_titles``) registered as views under their own names. They restate the line
format, the graph and the iterations in plain SQL, independently of the Spark
plans, so a test can run both and compare. Iterations are unrolled: one
materialised CTE per step.
"""

from __future__ import annotations

# Validity of a line and its entries, in the same terms as the line format: white
# space stripped at both ends, exactly one TAB, a bigint source id, a braced dict of
# quoted bigint keys with positive counts; the last occurrence of a repeated key wins.
GRAPH_CTES = r"""
WITH stripped AS (
    SELECT line_no, file_name, value,
           trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS line
    FROM link_lines
), split_fields AS (
    SELECT *, string_split(line, chr(9)) AS f FROM stripped
), staged AS (
    SELECT line_no, file_name, value, line, len(f) AS n_fields,
           trim(f[1], ' ') AS id_text,
           CASE WHEN len(f) >= 2 THEN trim(f[2], ' ') END AS body
    FROM split_fields
), bodies AS (
    SELECT *,
           CASE WHEN body IS NULL OR length(body) < 2 THEN []::VARCHAR[]
                WHEN trim(substring(body, 2, length(body) - 2), ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(substring(body, 2, length(body) - 2), ',') END AS raw_entries
    FROM staged
), parsed AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN 'null line'
            WHEN line = '' THEN 'empty line'
            WHEN n_fields < 2 THEN 'no TAB separator'
            WHEN n_fields > 2 THEN 'more than one TAB'
            WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+') OR TRY_CAST(id_text AS BIGINT) IS NULL
                THEN 'source id is not a bigint'
            WHEN NOT (length(body) >= 2 AND body LIKE '{%}') THEN 'links are not a braced dict'
            WHEN len(list_filter(raw_entries,
                     lambda e: NOT regexp_full_match(e, ' *(''[+-]?[0-9]+''|"[+-]?[0-9]+") *: *[0-9]+ *'))) > 0
                THEN 'malformed dict entry'
            WHEN len(list_filter(raw_entries,
                     lambda e: TRY_CAST(regexp_extract(e, '^ *[''"]([+-]?[0-9]+)[''"]', 1) AS BIGINT) IS NULL
                          OR coalesce(TRY_CAST(regexp_extract(e, ': *([0-9]+) *$', 1) AS BIGINT), 0) <= 0)) > 0
                THEN 'key out of range or count not positive'
        END AS reason
    FROM bodies
), records AS (
    SELECT line_no, file_name, TRY_CAST(id_text AS BIGINT) AS id, raw_entries
    FROM parsed WHERE reason IS NULL
), raw_entry_rows AS (
    SELECT line_no, id, unnest(raw_entries) AS e, generate_subscripts(raw_entries, 1) AS pos
    FROM records
), line_entries AS (
    SELECT line_no, id,
           TRY_CAST(regexp_extract(e, '^ *[''"]([+-]?[0-9]+)[''"]', 1) AS BIGINT) AS dst,
           arg_max(TRY_CAST(regexp_extract(e, ': *([0-9]+) *$', 1) AS BIGINT), pos) AS cnt
    FROM raw_entry_rows
    GROUP BY line_no, id, dst
), edges AS (
    SELECT id AS src, dst, sum(cnt)::BIGINT AS weight FROM line_entries GROUP BY id, dst
), sources AS (
    SELECT DISTINCT src FROM edges
), vertices AS (
    SELECT id FROM records UNION SELECT dst FROM line_entries
), flagged AS (
    SELECT v.id, s.src IS NULL AS dangling
    FROM vertices v LEFT JOIN sources s ON v.id = s.src
), nn AS (
    SELECT count(*)::DOUBLE AS n FROM vertices
), out_deg AS (
    SELECT src AS id, count(*)::BIGINT AS out_degree, sum(weight)::BIGINT AS out_links
    FROM edges GROUP BY src
), in_deg AS (
    SELECT dst AS id, count(*)::BIGINT AS in_degree, sum(weight)::BIGINT AS in_links
    FROM edges GROUP BY dst
), trans AS (
    SELECT e.src, e.dst, e.weight::DOUBLE / t.total AS p
    FROM edges e JOIN (SELECT src, sum(weight)::DOUBLE AS total FROM edges GROUP BY src) t USING (src)
), titles AS (
    SELECT page_id, max(CASE WHEN regexp_replace(title, '^\s+|\s+$', '', 'g') <> ''
                             THEN regexp_replace(title, '^\s+|\s+$', '', 'g') END) AS title
    FROM page_titles GROUP BY page_id
)
"""

RAW_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM link_lines"

HEAD_LINES_SQL = "SELECT line_no, file_name, value FROM link_lines ORDER BY line_no LIMIT 10"

SPLIT_TSV_FIELDS_SQL = """
SELECT line_no,
       CASE WHEN len(string_split(value, chr(9))) > 1 THEN string_split(value, chr(9))[1] END AS id_text,
       CASE WHEN len(string_split(value, chr(9))) > 1 THEN string_split(value, chr(9))[2] END AS links_text,
       len(string_split(value, chr(9)))::INTEGER AS n_fields
FROM link_lines
"""

BAD_ADJACENCY_LINES_SQL = GRAPH_CTES + """
SELECT line_no, file_name, value, reason FROM parsed WHERE reason IS NOT NULL
"""

COUNT_NODES_SQL = GRAPH_CTES + "SELECT count(*)::BIGINT AS n FROM vertices"

COUNT_DANGLING_SQL = GRAPH_CTES + "SELECT count(*)::BIGINT AS n FROM flagged WHERE dangling"

DANGLING_NODES_SQL = GRAPH_CTES + "SELECT id FROM flagged WHERE dangling"

NODE_TYPE_SHARE_SQL = GRAPH_CTES + """
, counts AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE dangling) AS d FROM flagged
)
SELECT 'regular' AS node_type, (total - d)::BIGINT AS n,
       round(100.0 * (total - d) / nullif(total, 0), 1)::DOUBLE AS pct FROM counts
UNION ALL
SELECT 'dangling', d::BIGINT, round(100.0 * d / nullif(total, 0), 1)::DOUBLE FROM counts
"""

OUT_DEGREE_SQL = GRAPH_CTES + "SELECT id, out_degree, out_links FROM out_deg"

IN_DEGREE_SQL = GRAPH_CTES + "SELECT id, in_degree, in_links FROM in_deg"

AVG_OUT_DEGREE_SQL = GRAPH_CTES + """
SELECT avg(out_degree)::DOUBLE AS avg_out_degree, avg(out_links)::DOUBLE AS avg_out_links FROM out_deg
"""

TOP_OUT_DEGREE_SQL = GRAPH_CTES + """
SELECT (row_number() OVER (ORDER BY out_degree DESC, id))::INTEGER AS pos, id, out_degree, out_links
FROM out_deg ORDER BY out_degree DESC, id LIMIT 10
"""

TOP_OUT_DEGREE_NAMED_SQL = GRAPH_CTES + """
, top AS (
    SELECT (row_number() OVER (ORDER BY out_degree DESC, id))::INTEGER AS pos, id, out_degree, out_links
    FROM out_deg ORDER BY out_degree DESC, id LIMIT 10
)
SELECT top.pos, top.id, titles.title, top.out_degree, top.out_links
FROM top LEFT JOIN titles ON titles.page_id = top.id
"""

TOP_IN_DEGREE_NAMED_SQL = GRAPH_CTES + """
, top AS (
    SELECT (row_number() OVER (ORDER BY in_degree DESC, id))::INTEGER AS pos, id, in_degree, in_links
    FROM in_deg ORDER BY in_degree DESC, id LIMIT 20
)
SELECT top.pos, top.id, titles.title, top.in_degree, top.in_links
FROM top LEFT JOIN titles ON titles.page_id = top.id
"""

OUT_DEGREE_LOOKUP_SQL = GRAPH_CTES + """
SELECT id, out_degree, out_links FROM out_deg
WHERE id = (SELECT id FROM out_deg ORDER BY out_degree DESC, id LIMIT 1)
"""

LINK_EDGES_SQL = GRAPH_CTES + "SELECT src, dst, weight FROM edges"

VERTEX_TABLE_SQL = GRAPH_CTES + "SELECT id FROM vertices"

VERTEX_TABLE_SOURCES_ONLY_SQL = GRAPH_CTES + "SELECT DISTINCT id FROM records"

ADJACENCY_MATRIX_SQL = GRAPH_CTES + "SELECT src, dst, 1 AS value FROM edges"

TRANSITION_MATRIX_SQL = GRAPH_CTES + "SELECT src, dst, p AS prob FROM trans"

PAGE_INDEX_SQL = GRAPH_CTES + "SELECT page_id, title FROM titles"

NAMED_VERTICES_SQL = GRAPH_CTES + """
SELECT v.id, titles.title FROM vertices v LEFT JOIN titles ON titles.page_id = v.id
"""

DEGREE_HISTOGRAM_SQL = GRAPH_CTES + """
, bounds AS (
    SELECT CASE WHEN min(out_degree) = max(out_degree) THEN 2 * min(out_degree) - 1
                ELSE 2 * min(out_degree) END AS lo2,
           CASE WHEN min(out_degree) = max(out_degree) THEN 2 * max(out_degree) + 1
                ELSE 2 * max(out_degree) END AS hi2,
           count(*) AS p
    FROM out_deg
), binned AS (
    SELECT least(10, 1 + (10 * (2 * o.out_degree - b.lo2)) // (b.hi2 - b.lo2))::INTEGER AS bin, count(*) AS n
    FROM out_deg o, bounds b GROUP BY 1
), all_bins AS (
    SELECT range::INTEGER AS bin FROM range(1, 11)
)
SELECT a.bin,
       b.lo2 / 2.0 + (a.bin - 1) * ((b.hi2 - b.lo2) / 2.0 / 10) AS lo,
       b.lo2 / 2.0 + a.bin * ((b.hi2 - b.lo2) / 2.0 / 10) AS hi,
       coalesce(binned.n, 0)::BIGINT AS n
FROM all_bins a CROSS JOIN bounds b LEFT JOIN binned USING (bin)
WHERE b.p > 0
"""

INIT_GRAPH_SQL = GRAPH_CTES + """
, lists AS (SELECT src, list_sort(list(dst)) AS neighbors FROM edges GROUP BY src)
SELECT v.id, 1.0 / nn.n AS rank, coalesce(l.neighbors, []::BIGINT[]) AS neighbors,
       len(coalesce(l.neighbors, []::BIGINT[]))::BIGINT AS out_degree
FROM vertices v CROSS JOIN nn LEFT JOIN lists l ON l.src = v.id
"""

ADJACENCY_LIST_SQL = GRAPH_CTES + """
, lists AS (SELECT src, list_sort(list(dst)) AS neighbors FROM edges GROUP BY src)
SELECT v.id, coalesce(l.neighbors, []::BIGINT[]) AS neighbors
FROM vertices v LEFT JOIN lists l ON l.src = v.id
"""

RANK_CONTRIBUTIONS_SQL = GRAPH_CTES + """
, inflows AS (SELECT t.dst, sum((1.0 / nn.n) * t.p) AS inflow FROM trans t CROSS JOIN nn GROUP BY t.dst)
SELECT v.id, coalesce(i.inflow, 0.0)::DOUBLE AS inflow FROM vertices v LEFT JOIN inflows i ON i.dst = v.id
"""


def _weighted_pagerank_steps(steps: int, alpha: float = 0.15) -> str:
    """CTEs ``r0 .. r<steps>`` of weighted PageRank (dangling mass spread over all N)."""
    parts = [
        "r0 AS MATERIALIZED (SELECT f.id, f.dangling, 1.0 / nn.n AS rank FROM flagged f CROSS JOIN nn)"
    ]
    for t in range(steps):
        parts.append(
            f"""r{t + 1} AS MATERIALIZED (
    SELECT f.id, f.dangling,
           {alpha}::DOUBLE / nn.n + (1.0 - {alpha}::DOUBLE) * (
               (SELECT coalesce(sum(rank), 0.0) FROM r{t} WHERE dangling) / nn.n + coalesce(c.inflow, 0.0)
           ) AS rank
    FROM flagged f CROSS JOIN nn
    LEFT JOIN (SELECT t.dst, sum(r.rank * t.p) AS inflow FROM trans t JOIN r{t} r ON r.id = t.src GROUP BY t.dst) c
           ON c.dst = f.id
)"""
        )
    return ",\n".join(parts)


def _random_walk_steps(steps: int) -> str:
    """CTEs ``x0 .. x<steps>`` of the weighted walk without teleport."""
    parts = ["x0 AS MATERIALIZED (SELECT f.id, f.dangling, 1.0 / nn.n AS prob FROM flagged f CROSS JOIN nn)"]
    for k in range(steps):
        parts.append(
            f"""x{k + 1} AS MATERIALIZED (
    SELECT f.id, f.dangling, coalesce(c.inflow, 0.0) AS prob
    FROM flagged f
    LEFT JOIN (SELECT t.dst, sum(x.prob * t.p) AS inflow FROM trans t JOIN x{k} x ON x.id = t.src GROUP BY t.dst) c
           ON c.dst = f.id
)"""
        )
    return ",\n".join(parts)


PAGERANK_STEP_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(1) + "\nSELECT id, rank FROM r1"

RANK_MASS_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(1) + """
SELECT coalesce(sum(rank) FILTER (WHERE dangling), 0.0)::DOUBLE AS dangling_mass,
       coalesce(sum(rank), 0.0)::DOUBLE AS total_mass
FROM r1
"""

PAGERANK_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(10) + "\nSELECT id, rank FROM r10"

PAGERANK_TRACE_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(10) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT {t}::INTEGER AS step,
       (SELECT coalesce(sum(rank), 0.0) FROM r{t - 1} WHERE dangling)::DOUBLE AS dangling_mass,
       (SELECT sum(rank) FROM r{t})::DOUBLE AS total_mass,
       (SELECT sum(abs(a.rank - b.rank)) FROM r{t} a JOIN r{t - 1} b USING (id))::DOUBLE AS l1_change"""
    for t in range(1, 11)
)

TOP_RANKED_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(10) + """
SELECT (row_number() OVER (ORDER BY round(rank, 10) DESC, id))::INTEGER AS pos, id, rank
FROM r10 ORDER BY round(rank, 10) DESC, id LIMIT 20
"""

RANK_SLICE_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(10) + """
SELECT (row_number() OVER (ORDER BY round(rank, 10) DESC, id))::INTEGER AS pos, id, rank
FROM r10 ORDER BY round(rank, 10) DESC, id LIMIT 20 OFFSET 20
"""

TOP_RANKED_NAMED_SQL = GRAPH_CTES + ", " + _weighted_pagerank_steps(10) + """
, top AS (
    SELECT (row_number() OVER (ORDER BY round(rank, 10) DESC, id))::INTEGER AS pos, id, rank
    FROM r10 ORDER BY round(rank, 10) DESC, id LIMIT 20
)
SELECT top.pos, top.id, titles.title, top.rank FROM top LEFT JOIN titles ON titles.page_id = top.id
"""

LINK_GRAPH_MARKOV_STEPS_SQL = GRAPH_CTES + ", " + _random_walk_steps(10) + "\nSELECT id, prob FROM x10"

LINK_GRAPH_MARKOV_TRACE_SQL = GRAPH_CTES + ", " + _random_walk_steps(10) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT {k}::INTEGER AS step,
       (SELECT sum(prob) FROM x{k})::DOUBLE AS total_mass,
       (SELECT coalesce(sum(prob) FILTER (WHERE dangling), 0.0) FROM x{k})::DOUBLE AS dangling_mass,
       (SELECT max(abs(a.prob - b.prob)) FROM x{k} a JOIN x{k - 1} b USING (id))::DOUBLE AS max_change"""
    for k in range(1, 11)
)

RECIPROCAL_LINKS_SQL = GRAPH_CTES + """
SELECT f.src AS a, f.dst AS b, f.weight AS weight_ab, r.weight AS weight_ba
FROM edges f JOIN edges r ON r.src = f.dst AND r.dst = f.src
WHERE f.src < f.dst
"""

TITLE_COVERAGE_SQL = GRAPH_CTES + """
, joined AS (
    SELECT v.id IS NOT NULL AS in_graph, t.title FROM vertices v FULL JOIN titles t ON t.page_id = v.id
), counts AS (
    SELECT count(*) FILTER (WHERE in_graph)::BIGINT AS n_vertices,
           count(*) FILTER (WHERE in_graph AND title IS NOT NULL)::BIGINT AS n_titled,
           count(*) FILTER (WHERE in_graph AND title IS NULL)::BIGINT AS n_untitled,
           count(*) FILTER (WHERE NOT in_graph)::BIGINT AS n_index_only
    FROM joined
)
SELECT *, round(100.0 * n_titled / nullif(n_vertices, 0), 1)::DOUBLE AS pct_titled FROM counts
"""
