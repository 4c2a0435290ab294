"""Reference SQL for DuckDB: independent statements of what the reports return.

Maps a report name to a DuckDB query over the raw tables, registered as views
under their table names, so tests can compare a Spark report with a second,
unrelated implementation. Reports whose result is not fixed (samples, estimates,
files on storage, streaming state) have none.
"""

from __future__ import annotations

from linkweave.plans import dump_reports_sql as D
from linkweave.plans import link_reports_sql as L
from linkweave.plans import small_graph_reports_sql as S
from linkweave.plans import weather_reports_sql as W


def reference_sql() -> dict[str, str]:
    """``report name -> DuckDB SQL``."""
    return {
        "raw_line_count": L.RAW_LINE_COUNT_SQL,
        "head_lines": L.HEAD_LINES_SQL,
        "split_tsv_fields": L.SPLIT_TSV_FIELDS_SQL,
        "bad_adjacency_lines": L.BAD_ADJACENCY_LINES_SQL,
        "count_nodes": L.COUNT_NODES_SQL,
        "count_dangling": L.COUNT_DANGLING_SQL,
        "dangling_nodes": L.DANGLING_NODES_SQL,
        "node_type_share": L.NODE_TYPE_SHARE_SQL,
        "out_degree": L.OUT_DEGREE_SQL,
        "in_degree": L.IN_DEGREE_SQL,
        "avg_out_degree": L.AVG_OUT_DEGREE_SQL,
        "top_out_degree": L.TOP_OUT_DEGREE_SQL,
        "top_out_degree_named": L.TOP_OUT_DEGREE_NAMED_SQL,
        "top_in_degree_named": L.TOP_IN_DEGREE_NAMED_SQL,
        "out_degree_lookup": L.OUT_DEGREE_LOOKUP_SQL,
        "link_edges": L.LINK_EDGES_SQL,
        "vertex_table": L.VERTEX_TABLE_SQL,
        "vertex_table_sources_only": L.VERTEX_TABLE_SOURCES_ONLY_SQL,
        "adjacency_matrix": L.ADJACENCY_MATRIX_SQL,
        "transition_matrix": L.TRANSITION_MATRIX_SQL,
        "adjacency_list": L.ADJACENCY_LIST_SQL,
        "page_index": L.PAGE_INDEX_SQL,
        "named_vertices": L.NAMED_VERTICES_SQL,
        "degree_histogram": L.DEGREE_HISTOGRAM_SQL,
        "init_graph": L.INIT_GRAPH_SQL,
        "sort_by_key": L.INIT_GRAPH_SQL + " ORDER BY id",
        "rank_contributions": L.RANK_CONTRIBUTIONS_SQL,
        "pagerank_step": L.PAGERANK_STEP_SQL,
        "rank_mass": L.RANK_MASS_SQL,
        "pagerank": L.PAGERANK_SQL,
        "pagerank_trace": L.PAGERANK_TRACE_SQL,
        "top_ranked": L.TOP_RANKED_SQL,
        "rank_slice": L.RANK_SLICE_SQL,
        "top_ranked_named": L.TOP_RANKED_NAMED_SQL,
        "link_graph_markov_steps": L.LINK_GRAPH_MARKOV_STEPS_SQL,
        "link_graph_markov_trace": L.LINK_GRAPH_MARKOV_TRACE_SQL,
        "reciprocal_links": L.RECIPROCAL_LINKS_SQL,
        "title_coverage": L.TITLE_COVERAGE_SQL,
        "weather_profile": W.WEATHER_PROFILE_SQL,
        "scan_weather": W.SCAN_WEATHER_SQL,
        "weather_before_cutoff": W.WEATHER_BEFORE_CUTOFF_SQL,
        "weather_max_timestamp": W.WEATHER_MAX_TIMESTAMP_SQL,
        "weather_cutoff_roundtrip": W.WEATHER_CUTOFF_ROUNDTRIP_SQL,
        "small_graph_adjacency_matrix": S.SMALL_GRAPH_ADJACENCY_MATRIX_SQL,
        "small_graph_transitions": S.SMALL_GRAPH_TRANSITIONS_SQL,
        "small_graph_adjacency_list": S.SMALL_GRAPH_ADJACENCY_LIST_SQL,
        "small_graph_pagerank": S.SMALL_GRAPH_PAGERANK_SQL,
    }
