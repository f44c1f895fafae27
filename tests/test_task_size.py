"""Queries over the whole history give each task a bounded number of rows, with unchanged results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators import latest

from .conftest import norm_rows


def dealt_tasks(df) -> int:
    """Into how many tasks a plan deals the facts by repository."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return max([int(line.rsplit(",", 1)[1]) for line in plan.splitlines() if "RepartitionByExpression [repo_id" in line], default=1)


@pytest.mark.parametrize("name", ["company_total_stars", "weekly_company_growth", "company_daily_rollup", "repo_daily_growth"])
def test_history_is_dealt_out_by_rows(spark, mid_dir, monkeypatch, name):
    query = getattr(jobs, name)
    whole = norm_rows(query(spark, mid_dir).collect())
    rows = spark.read.parquet(f"{mid_dir}/repo_snapshots.parquet").count()
    monkeypatch.setattr(latest, "TASK_ROWS", rows // 9)
    dealt = query(spark, mid_dir)
    assert dealt_tasks(dealt) >= 9
    assert sorted(norm_rows(dealt.collect()), key=str) == sorted(whole, key=str)


@pytest.mark.parametrize("name", ["join_repo_company", "repo_rank_history"])
def test_rows_of_the_history_stay_in_small_tasks(spark, mid_dir, monkeypatch, name):
    query = getattr(jobs, name)
    whole = norm_rows(query(spark, mid_dir).collect())
    monkeypatch.setattr(latest, "TASK_ROWS", len(whole) // 9)
    dealt = query(spark, mid_dir)
    if name == "join_repo_company":
        broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a real history is never the small side
        per_task = dealt.groupBy(F.spark_partition_id()).count().collect()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        assert len(per_task) >= 9 and max(r["count"] for r in per_task) < len(whole) / 3
    assert sorted(norm_rows(dealt.collect()), key=str) == sorted(whole, key=str)
