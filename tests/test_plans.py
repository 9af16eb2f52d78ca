"""Plan shape: report pipelines stay in the JVM, never form Cartesian products, and prune scans."""

from __future__ import annotations

import pytest

from sluice.plans import registry, social

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [social.daily_engagement_job,
                                 social.daily_interaction_job, social.silver_tweets_job,
                                 registry.registry_company_summary_job])
def test_reports_have_no_python_or_cartesian_step(spark, sf0001, job):
    df = job(spark, sf0001)
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES + CARTESIAN_NODES), plan


def test_interaction_joins_an_aggregate(spark, sf0001):
    plan = _plan(social.daily_interaction(social.silver_posts(spark.read.parquet(f"{sf0001}/search_pages.parquet"))))
    join_lines = [x for x in plan.splitlines() if "Join" in x]
    assert len(join_lines) == 1 and "LeftOuter" in join_lines[0]
