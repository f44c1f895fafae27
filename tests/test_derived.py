"""Periods, activity summaries, change log, growth breaks and language sets against plain versions of them."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from starledger import jobs
from starledger.plans import activity, breaks, changes, periods
from starledger.plans import analytics as A
from starledger.plans import load as L
from starledger.plans import maintenance as M
from starledger.plans import recovery as R
from starledger.session import checkpoint_dir

from .conftest import assert_same, duck

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_periods_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(jobs.compact_history(spark, tables_dir), duck(tables_dir).sql(periods.COMPACT_HISTORY_SQL).fetchall())


def test_periods_are_compared_with_the_facts_in_one_shuffle_of_them(spark, small_dir):
    wh = jobs.seeded_warehouse(spark, small_dir)
    periods.compact_history(wh)
    unlike = periods.unlike_rows(wh, "repo_snapshots")
    plan = unlike._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert unlike.isEmpty()
    run = wh.begin("derive")
    stored = wh.table("repo_periods")
    one = stored.orderBy("repo_id", "valid_from").limit(1)
    run.replace("repo_periods", stored.unionByName(one))  # made-up damage: one period stands twice
    run.commit()
    assert periods.unlike_rows(wh, "repo_snapshots").count() == one.first().run_dates


def test_periods_end_where_a_run_date_lacks_the_repository(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    # Run dates 0, 1, 4, 5; repository 1 lacks the third, repository 2 returns to its first value.
    facts = [(1, day(0), 5), (1, day(0), 5), (1, day(1), 5), (1, day(5), 5), (2, day(0), None), (2, day(1), 3), (2, day(4), None), (2, day(5), None)]
    got = periods.value_periods(spark.createDataFrame(facts, "repo_id bigint, snapshot_date date, stars bigint"))
    assert sorted(map(tuple, got.select("repo_id", "valid_from", "valid_to", "stars", "run_dates").collect()), key=str) == [
        (1, day(0), day(1), 5, 2), (1, day(5), day(5), 5, 1), (2, day(0), day(0), None, 1), (2, day(1), day(1), 3, 1), (2, day(4), day(5), None, 2)
    ]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_active_repositories_stay_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    con.execute("""
        CREATE TABLE rows AS
        WITH s AS (SELECT DISTINCT * FROM repo_snapshots),
        marked AS (SELECT *, lag(snapshot_date) OVER w IS NOT NULL AND
            (stars, forks, open_issues) IS DISTINCT FROM (lag(stars) OVER w, lag(forks) OVER w, lag(open_issues) OVER w) AS active
          FROM s WINDOW w AS (PARTITION BY repo_id ORDER BY snapshot_date))
        SELECT company_name, snapshot_date, repo_id, active FROM marked JOIN repos r ON r.id = repo_id JOIN companies USING (company_id)""")
    want = {tuple(r[:3]): r[3] for r in con.sql("""
        WITH g AS (SELECT DISTINCT company_name, snapshot_date FROM rows)
        SELECT g.company_name, g.snapshot_date, n, count(DISTINCT repo_id) FILTER (active)
        FROM g CROSS JOIN (VALUES (7), (30), (90)) d(n) JOIN rows r ON r.company_name IS NOT DISTINCT FROM g.company_name
          AND r.snapshot_date BETWEEN g.snapshot_date - n + 1 AND g.snapshot_date GROUP BY ALL""").fetchall()}
    got = {tuple(r[:3]): r[3] for r in jobs.active_repositories(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= math.ceil(0.05 * n) for k, n in want.items())


def test_one_summary_answers_any_period(spark):
    rows = [(i, DAY + dt.timedelta(days=d), i if d < 1 + i % 3 else -i, 0, 0) for i in range(1, 4001) for d in range(4)]
    snapshots = spark.createDataFrame(rows, "repo_id bigint, snapshot_date date, stars bigint, forks bigint, open_issues int")
    repos = snapshots.selectExpr("repo_id AS id", "'r' AS name", "1L AS company_id").distinct()
    companies = spark.createDataFrame([(1, None)], "company_id bigint, company_name string")
    sketches = activity.daily_activity(snapshots, repos, companies)
    for first, last, n in [(0, 0, 0), (1, 1, 1333), (1, 2, 2667), (2, 3, 2667), (0, 3, 4000)]:
        [found] = activity.active_between(sketches, DAY + dt.timedelta(days=first), DAY + dt.timedelta(days=last)).collect()
        assert abs(found.active_repos - n) <= math.ceil(0.05 * n)


def _cuts_by_trying_all(rates):
    """The same choice among all possible plans."""
    n = len(rates)
    spread = lambda a, b: float(((rates[a:b] - rates[a:b].mean()) ** 2).sum())
    whole = spread(0, n)
    if np.ptp(rates) == 0:
        return []
    plans = []
    for k in range(max(1, n // breaks.SHORTEST)):
        for cuts in itertools.combinations(range(breaks.SHORTEST, n - breaks.SHORTEST + 1), k):
            edges = [0, *cuts, n]
            if not cuts or all(b - a >= breaks.SHORTEST for a, b in zip(edges, edges[1:])):
                plans.append((sum(map(spread, edges, edges[1:])) + k * breaks.PRICE * whole, k, list(cuts)))
    least = min(p[0] for p in plans)
    return min((k, cuts) for total, k, cuts in plans if total <= least + breaks.TIE * whole)[1]


def test_cuts_are_the_best_of_all_plans():
    rng = np.random.default_rng(5)
    for n in (6, 13, 14, 20, 27, 30):
        rates = np.vstack([
            rng.integers(0, 3, (12, n)),  # few values, so that ties occur
            np.repeat(rng.integers(0, 9, (8, 5)), 7, axis=1)[:, :n] + rng.normal(0, 0.3, (8, n)),
            np.full((1, n), 1 / 3),
            np.arange(n)[None] % 2,
        ]).astype(float)
        assert breaks.best_cuts(rates) == [_cuts_by_trying_all(r) for r in rates]
        assert breaks.best_cuts(rates + 1000) == breaks.best_cuts(rates)


def test_planted_breaks_are_found_and_steady_growth_has_none(spark):
    def history(repo_id, rates, gap=()):
        stars, rows = 100, [(repo_id, DAY, 100)]
        for i, rate in enumerate(rates, 1):
            stars += rate
            if i not in gap:
                rows.append((repo_id, DAY + dt.timedelta(days=i), stars))
        return rows

    given = history(1, [2] * 20 + [9] * 20, gap=(5, 30)) + history(2, [3] * 40) + history(3, [1] * 20 + [500] + [1] * 20) + history(4, [1] * 3)
    frame = spark.createDataFrame(given + given[:30], "repo_id bigint, snapshot_date date, stars bigint")
    assert [tuple(r) for r in breaks.star_growth_breaks(frame).collect()] == [(1, DAY + dt.timedelta(days=21), 2.0, 9.0)]
    assert breaks.star_growth_breaks(frame.limit(0)).collect() == []


def test_language_sets_match_a_count_of_all_sets(spark):
    checkpoint_dir(spark)
    rng = np.random.default_rng(3)
    names = {1: "Go", 2: "C", 3: "Rust", 4: "Python", 5: "C++", 6: "Go"}
    used = {repo: {int(i) for i in rng.choice([1, 1, 2, 3, 4, 5, 6], rng.integers(1, 5))} for repo in range(60)}
    rows = [(repo, DAY, i, 10) for repo, own in used.items() for i in own] + [(99, DAY, 77, 1)]
    facts = spark.createDataFrame(rows, "repo_id bigint, snapshot_date date, language_id bigint, bytes bigint")
    languages = spark.createDataFrame(list(names.items()), "language_id bigint, language_name string")
    baskets = [{names[i] for i in own} for own in used.values()]
    share = lambda chosen: sum(chosen <= b for b in baskets) / len(baskets)
    for percent in (0.5, 20):
        want = {}
        for size in range(2, 6):
            for chosen in itertools.combinations(sorted(set(names.values())), size):
                support = share(set(chosen))
                if support * 60 >= max(2, math.ceil(0.6 * percent)):
                    want[chosen] = (round(support * 60), support, support / math.prod(share({c}) for c in chosen))
        got = {tuple(r.languages): r[1:] for r in A.languages_used_together(facts, languages, percent).collect()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())
    assert A.languages_used_together(facts.limit(0), languages).collect() == []


def _state(wh):
    languages = {r.repo_id: r.languages for r in jobs.V.latest_language_map(wh.table("language_snapshots")).collect()}
    return {r.repo_id: (r.stars, r.forks, r.open_issues, languages.get(r.repo_id)) for r in jobs.V.current_repo_metrics(wh.table("repo_snapshots")).collect()}


def test_change_log_leads_from_each_state_to_the_next(spark, odd_dir):
    t = jobs._t(spark, odd_dir)
    given = t.pages(), t.payloads(), t.accounts()
    wh = jobs.seeded_warehouse(spark, odd_dir)
    states = [_state(wh)]
    changes.start_log(wh)
    changes.start_log(wh)  # a second start changes nothing
    for day in L.pending_run_dates(wh, given[0])[2:5]:  # the second of them fails its gate
        if L.load_run_date(wh, *given, day).published:
            states.append(_state(wh))
    for correct in (lambda: R.undo_last_run(wh), lambda: R.reload_failed_dates(wh, *given), lambda: M.remove_account(wh, wh.table("repos").first().company_id)):
        correct()
        states.append(_state(wh))
    log = {}
    for r in changes.change_log(wh).collect():
        assert log.setdefault(r.publish_no, {}).setdefault(r.repo_id, r) is r
    assert set(log) <= set(range(1, len(states))) and {r.change for own in log.values() for r in own.values()} >= {"changed", "removed"}
    for n, (before, after) in enumerate(itertools.pairwise(states), 1):
        copy = dict(before)
        for repo_id, r in log.get(n, {}).items():
            assert before.get(repo_id) != after.get(repo_id)
            assert r.change == ("removed" if repo_id not in after else "changed" if repo_id in before else "added")
            copy[repo_id] = (r.stars, r.forks, r.open_issues, r.languages)
            if r.change == "removed":
                assert copy.pop(repo_id) == (None,) * 4
        assert copy == after


def test_only_repositories_that_a_run_touched_are_compared(spark, small_dir):
    wh = jobs.seeded_warehouse(spark, small_dir)
    L.keep_current_tables(wh)
    run = wh.begin("derive")
    run.replace("current_repo_metrics", wh.table("current_repo_metrics").selectExpr("repo_id", "snapshot_date", "stars + 1 AS stars", "forks", "open_issues"))
    after = wh.with_run(run)
    touched = wh.table("current_repo_metrics").select("repo_id").orderBy("repo_id").limit(3)
    found = {r.repo_id for r in changes.state_changes(wh, after, touched).collect()}
    assert found == {r.repo_id for r in touched.collect()}
    assert changes.state_changes(wh, after).count() > 3
