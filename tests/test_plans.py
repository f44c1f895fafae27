"""Physical plans of the read-only queries: no Python UDF, no Cartesian product or
nested-loop join, and scans that read only the columns they need."""

from __future__ import annotations

import pytest

from starledger import jobs

READ_ONLY = [
    "repo_daily_growth", "company_total_stars", "current_repo_metrics", "current_repo_languages", "top_languages",
    "top_repos_per_company", "language_popularity_by_company", "company_top_forked_repos", "most_open_issues_repos",
    "company_largest_repos", "repo_activity_score", "company_language_diversity", "join_repo_company",
    "join_language_name", "latest_language_map", "repo_listing_scan", "language_payload_scan",
    "validate_repo_records", "dedupe_last_wins", "dedupe_first_wins", "changed_since", "project_companies",
    "project_repos", "fresh_repo_snapshots", "attach_languages", "explode_languages", "carry_forward_metrics",
    "carry_forward_languages", "hybrid_repo_snapshot", "check_not_null", "check_unique_keys", "check_foreign_keys",
    "check_payload_shape", "check_empty_accounts", "star_growth_leaders", "company_daily_rollup",
    "language_share_trend", "snapshot_gap_report", "stale_repositories", "repo_rank_history",
    "weekly_company_growth", "primary_language_drift", "language_first_seen", "new_repos_per_day",
    "repo_name_history", "company_login_history", "late_page_report", "approx_company_language_diversity",
    "approx_star_quantiles", "repo_transfer_report", "account_coverage_report", "language_bytes_growth",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_udf_or_cartesian_product(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plans {marker}"


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = physical_plan(jobs.star_growth_leaders(spark, small_dir))
    snapshot_scans = [line for line in plan.splitlines() if "repo_snapshots.parquet" in line]
    assert snapshot_scans
    for line in snapshot_scans:
        assert "ReadSchema: struct<repo_id:bigint,snapshot_date:date,stars:bigint>" in line
        assert "LessThanOrEqual(snapshot_date" in line


def test_dimension_and_cursor_writes_do_not_read_the_facts(spark, small_dir):
    batch = jobs.next_batch(spark, small_dir)
    for frame in [batch.insert_companies, batch.insert_repos, batch.new_cursors]:
        assert not any("snapshots.parquet" in f for f in frame.inputFiles())
