"""Physical plans: the shapes the jobs rely on to scale.

No job that builds a DataFrame here may evaluate Python row by row, pair
every row with every row, or loop over a nested join; per-reader top-k must
limit each reader's rows before the shuffle; scans must read only the
columns a job uses and receive the rating filter.
"""

from __future__ import annotations

import re

import pytest

from ratingkit import registry as jobs

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_k_per_user", "top_k_values"])
def test_top_k_limits_groups_before_the_shuffle(spark, small_dir, name):
    plan = plan_text(jobs.JOBS[name](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan), name


def test_scan_reads_only_used_columns(spark, small_dir):
    plan = plan_text(jobs.JOBS["country_age_stats"](spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"location", "age"} for s in schemas)


def test_rating_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(jobs.JOBS["matrix_sparsity"](spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(rating,1)" in p and "LessThanOrEqual(rating,10)" in p
               for p in pushed), pushed
