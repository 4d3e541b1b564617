"""Physical plans of the read-only jobs: no row-at-a-time or scalar Python
in any plan (the monotone repair's grouped pandas step is the one grouped
Python operator), no window without a partition key, projections and the
key filter pushed into the feed scan, and a single feed scan wherever one
pass suffices."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from dailypanel.plans import jobs

from .conftest import data_root

STORING = {
    "raw_ingest", "export_all", "audit_storage", "full_refresh", "feed_validation", "quarantined_rows", "clean_feed",
    "monthly_rollup", "quarterly_rollup", "yearly_rollup", "risk_mart", "growth_mart", "ranking_mart", "yearly_mart", "peak_mart",
}
# Fitting k-means runs Spark jobs while the plan is built; it is covered elsewhere.
EAGER = {"country_curve_clusters"}
GROUPED_PANDAS = {"monotone_cumulative_repair"}
# Jobs whose plans list more than one feed scan: three independent period
# rollups (the shared cleaning shuffle is reused at run time), and hot_keys, whose total is a scalar subquery that reuses the
# query's shuffle at run time (checked below). overlapping_waves joins the waves with
# themselves; rejected_row_repair looks at the distinct keys first, then at the rows.
MULTI_SCAN = {"rollup_consistency", "hot_keys", "overlapping_waves", "rejected_row_repair"}

READ_ONLY = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STORING | EAGER
)
FEED_SCAN = re.compile(r"FileScan parquet \[([^\]]*)\].*epidemiology\.parquet")


def _plan(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    plan = _plan(spark, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert ("FlatMapGroupsInPandas" in plan) == (name in GROUPED_PANDAS)
    assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without partition key"
    scans = FEED_SCAN.findall(plan)
    assert scans
    if name not in MULTI_SCAN:
        assert len(scans) == 1, f"{len(scans)} feed scans"


def test_scans_read_only_needed_columns(spark):
    scans = FEED_SCAN.findall(_plan(spark, "level_counts"))
    assert [s.split("#")[0] for s in scans] == ["location_key"]
    assert "PushedFilters: [IsNotNull(location_key)]" in _plan(spark, "preview")


def test_hot_keys_reads_the_feed_once(spark):
    df = jobs.hot_keys(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "ReusedExchange" in final
