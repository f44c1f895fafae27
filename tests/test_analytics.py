"""History reports against plain SQL on DuckDB; approximate reports against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import analytics as A

from .conftest import assert_same, duck

CASES = {
    "star_growth_leaders": (A.STAR_GROWTH_LEADERS_SQL, True),
    "company_daily_rollup": (A.COMPANY_DAILY_ROLLUP_SQL, False),
    "language_share_trend": (A.LANGUAGE_SHARE_TREND_SQL, False),
    "snapshot_gap_report": (A.SNAPSHOT_GAP_REPORT_SQL, False),
    "stale_repositories": (A.STALE_REPOSITORIES_SQL, False),
    "repo_rank_history": (A.REPO_RANK_HISTORY_SQL, False),
    "company_activity_leaders": (A.COMPANY_ACTIVITY_LEADERS_SQL, False),
    "weekly_company_growth": (A.WEEKLY_COMPANY_GROWTH_SQL, False),
    "primary_language_drift": (A.PRIMARY_LANGUAGE_DRIFT_SQL, False),
    "language_first_seen": (A.LANGUAGE_FIRST_SEEN_SQL, False),
    "star_growth_totals": (A.STAR_GROWTH_TOTALS_SQL, False),
    "new_repos_per_day": (A.NEW_REPOS_PER_DAY_SQL, False),
    "language_bytes_growth": (A.LANGUAGE_BYTES_GROWTH_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    sql, ordered = CASES[name]
    got = getattr(jobs, name)(spark, tables_dir)
    assert_same(got, duck(tables_dir).sql(sql).fetchall(), ordered=ordered)


def test_language_shares_sum_to_one(spark, mid_dir):
    per_date = jobs.language_share_trend(spark, mid_dir).groupBy("snapshot_date").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in per_date.collect())


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_diversity_within_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {r.company_name: r.language_count for r in jobs.company_language_diversity(spark, tables_dir).collect()}
    approx = {r.company_name: r.language_count for r in jobs.approx_company_language_diversity(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, c in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - c) <= math.ceil(0.05 * c)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = duck(tables_dir).sql(
        "SELECT c.company_name, list(crm.stars ORDER BY crm.stars) FROM "
        "(SELECT DISTINCT ON (repo_id) repo_id, stars FROM repo_snapshots ORDER BY repo_id, snapshot_date DESC) crm "
        "JOIN repos r ON r.id = crm.repo_id JOIN companies c ON c.company_id = r.company_id GROUP BY 1").fetchall()
    exact = dict(rows)
    got = {r.company_name: r for r in jobs.approx_star_quantiles(spark, tables_dir).collect()}
    assert exact.keys() == got.keys()
    for k, values in exact.items():
        n = len(values)
        assert got[k].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_star_forecast_beats_the_latest_stars(spark, mid_dir):
    landed = jobs.dedupe_first_wins(spark, mid_dir)  # what was fetched a week after the history ends
    last_day = landed.agg(F.max("run_date")).first()[0]
    actual = landed.filter(F.col("run_date") == F.lit(last_day)).select(F.col("id").alias("repo_id"), "stargazers_count")
    both = jobs.star_forecast(spark, mid_dir).join(jobs.current_repo_metrics(spark, mid_dir), "repo_id").join(actual, "repo_id")
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("stargazers_count")))
    forecast, latest = both.agg(off("predicted_stars"), off("stars")).first()
    assert forecast < latest
