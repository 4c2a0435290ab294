"""Plan shape: no Python evaluation, top-k without a global sort, pruned scans."""

from __future__ import annotations

from samples import data_dir

from linkweave.plans import link_reports as lr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark):
    plan = _plan(lr.top_out_degree(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(lr.count_nodes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
