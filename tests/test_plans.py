"""Physical-plan properties of the headline jobs."""

from __future__ import annotations

import re

from volsmith.plans import  tick_queries


def _plan(df) -> str:
    # Cached results of earlier tests would replace parts of the plan; plan from scratch.
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rv_scan_reads_only_level_one(spark, root01):
    plan = _plan(tick_queries.bucket_realized_volatility(spark, root01))
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert schemas and all("bid_price2" not in s and "ask_size2" not in s for s in schemas)
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_ticks_go_by_the_sort_that_windows_need(spark, root01):
    plan = _plan(tick_queries.tick_log_returns(spark, root01))
    # A hash table of snapshots would hold a task's rows a second time.
    assert "Aggregate" not in plan and len(re.findall(r"\bSort \[", plan)) == 1
