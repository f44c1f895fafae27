"""Reports over the snapshot history beyond the twelve views.

The same rules hold as in the views: identical repeated fact rows count once,
company names group case-sensitively with NULL names as one group, text sorts
bytewise, and facts are reduced per key before they meet a dimension.  Every
aggregate here is decomposable (partial aggregation before the shuffle), so a
company or language holding a large share of the rows is combined on the map
side rather than in one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.latest import rank_within_groups, spread_by_key, tasks_for, top_n_per_group
from .views import company_total_stars, current_repo_languages, current_repo_metrics, language_dimension, repo_daily_growth, repo_dimension


def month_of(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month holding ``day``."""
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def star_growth_leaders(
    snapshots: DataFrame, repos: DataFrame, companies: DataFrame, month_start: dt.date, month_end: dt.date, n: int = 20
) -> DataFrame:
    """The ``n`` repositories that gained the most stars during one month.

    Gain = stars at the latest snapshot after ``month_start`` up to
    ``month_end`` minus stars at the latest snapshot on or before
    ``month_start``.  Both come from one conditional ``max_by`` aggregate per
    repository over the dates up to ``month_end``.
    """
    d = F.col("snapshot_date")
    before = d <= F.lit(month_start)
    during = (d > F.lit(month_start)) & (d <= F.lit(month_end))
    per_repo = (
        snapshots.filter(d <= F.lit(month_end))
        .groupBy("repo_id")
        .agg(
            F.max_by(F.when(before, F.col("stars")), F.when(before, d)).alias("base"),
            F.max(F.when(before, d)).alias("base_date"),
            F.max_by(F.when(during, F.col("stars")), F.when(during, d)).alias("last"),
            F.max(F.when(during, d)).alias("last_date"),
        )
        .filter(F.col("base_date").isNotNull() & F.col("last_date").isNotNull())
        .select("repo_id", (F.col("last") - F.col("base")).alias("gain"))
    )
    top = (
        per_repo.join(repo_dimension(repos, companies), "repo_id")
        .orderBy(F.desc("gain"), F.asc("repo_name"), F.asc("repo_id"))
        .limit(n)
    )
    # The window below sees at most n rows.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("gain"), F.asc("repo_name"), F.asc("repo_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "company_name", "repo_name", "repo_id", "gain").orderBy("rank")


def company_daily_rollup(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company name and day: repository count and totals of stars, forks and open issues."""
    per_repo = (
        spread_by_key(snapshots, "repo_id")
        .join(repo_dimension(repos, companies), "repo_id")
        .groupBy("company_name", "snapshot_date", "repo_id")
        .agg(F.max("stars").alias("stars"), F.max("forks").alias("forks"), F.max("open_issues").alias("open_issues"))
    )
    return per_repo.groupBy("company_name", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("repo_count"),
        F.sum("stars").cast("bigint").alias("total_stars"),
        F.sum("forks").cast("bigint").alias("total_forks"),
        F.sum(F.col("open_issues").cast("bigint")).cast("bigint").alias("total_open_issues"),
    )


def language_share_trend(language_snapshots: DataFrame, languages: DataFrame) -> DataFrame:
    """Each language's share of all recorded bytes on each snapshot date.

    The share's denominator is a window over the per-date totals, which hold
    one row per language and date.
    """
    per_pair = (
        language_snapshots.join(language_dimension(languages), "language_id")
        .groupBy("snapshot_date", "language_id", "language_name", "repo_id")
        .agg(F.max("bytes").alias("bytes"))
    )
    per_lang = per_pair.groupBy("snapshot_date", "language_name").agg(F.sum("bytes").cast("bigint").alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy("snapshot_date"))
    return per_lang.select(
        "snapshot_date", "language_name", "bytes", (F.col("bytes").cast("double") / total.cast("double")).alias("share")
    )


def snapshot_gap_report(snapshots: DataFrame) -> DataFrame:
    """Per repository: first and last snapshot dates, dates present and dates missing between."""
    days = snapshots.select("repo_id", "snapshot_date").distinct()
    per_repo = days.groupBy("repo_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("present"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_repo.withColumn("missing", (span - F.col("present")).cast("bigint"))


def stale_repositories(snapshots: DataFrame, min_days: int = 30) -> DataFrame:
    """Repositories whose metrics have not changed for at least ``min_days`` up to their latest snapshot.

    One window per repository finds the latest values and the last date that
    differs from them; the following aggregate runs on the same partitioning.
    """
    w = Window.partitionBy("repo_id")
    latest = {c: F.max_by(c, "snapshot_date").over(w) for c in ["stars", "forks", "open_issues"]}
    differs = ~(
        F.col("stars").eqNullSafe(latest["stars"])
        & F.col("forks").eqNullSafe(latest["forks"])
        & F.col("open_issues").eqNullSafe(latest["open_issues"])
    )
    marked = snapshots.select(
        "repo_id",
        "snapshot_date",
        "stars",
        F.max(F.when(differs, F.col("snapshot_date"))).over(w).alias("last_change"),
    )
    settled = F.col("last_change").isNull() | (F.col("snapshot_date") > F.col("last_change"))
    per_repo = marked.groupBy("repo_id").agg(
        F.min(F.when(settled, F.col("snapshot_date"))).alias("unchanged_since"),
        F.max("snapshot_date").alias("last_date"),
        F.max_by("stars", "snapshot_date").alias("stars"),
    )
    return (
        per_repo.withColumn("stale_days", F.datediff("last_date", "unchanged_since").cast("int"))
        .filter(F.col("stale_days") >= min_days)
        .select("repo_id", "unchanged_since", "last_date", "stale_days", "stars")
    )


def repo_rank_history(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """Each repository's daily rank by stars within its company name.

    One company can own a large share of all repositories, so its daily group
    is ranked with ``rank_within_groups``, which spreads a group over many
    tasks instead of sorting it in one.
    """
    tasks = tasks_for(snapshots)
    facts = spread_by_key(snapshots.select("repo_id", "snapshot_date", "stars"), "repo_id", tasks)
    rows = facts.join(repo_dimension(repos, companies), "repo_id").dropDuplicates(["repo_id", "snapshot_date"])
    order = [F.desc("stars"), F.asc("repo_name"), F.asc("repo_id")]
    ranked = rank_within_groups(rows, ["company_name", "snapshot_date"], order, tasks=tasks)
    return ranked.select("snapshot_date", "company_name", "repo_id", "stars", "rank")


def company_activity_leaders(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """Per Monday-started week, companies ranked by how much the activity score of their repositories grew.

    The score of a repository is its stars, forks and open issues at its latest
    snapshot up to the week's end.  Each repository gives only what its score
    changed by in a week, so a company's score is a running sum of changes and
    no repository is repeated for the weeks without a snapshot of it.
    """
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date").alias("week_start")
    points = F.col("stars") + F.col("forks") + F.col("open_issues").cast("bigint")
    ends = snapshots.groupBy("repo_id", week).agg(F.max_by(points, "snapshot_date").alias("score"))
    earlier = F.lag("score", 1, 0).over(Window.partitionBy("repo_id").orderBy("week_start"))
    changes = (
        ends.withColumn("growth", F.col("score") - earlier)
        .join(repo_dimension(repos, companies), "repo_id")
        .groupBy("company_name", "week_start")
        .agg(F.sum("growth").alias("growth"))
    )
    weeks = snapshots.select(week).distinct()
    span = weeks.agg(F.max("week_start").alias("newest"))
    later = (
        changes.groupBy("company_name")
        .agg(F.min("week_start").alias("week_start"))
        .join(F.broadcast(span))  # one row
        .select("company_name", F.explode(F.expr("sequence(week_start, newest, interval 7 days)")).alias("week_start"))
        .join(weeks, "week_start", "left_semi")
        .withColumn("growth", F.lit(0).cast("bigint"))
    )
    filled = changes.unionByName(later).groupBy("company_name", "week_start").agg(F.sum("growth").alias("growth"))
    per_company = Window.partitionBy("company_name").orderBy("week_start")
    scored = filled.select(
        "week_start",
        "company_name",
        F.sum("growth").over(per_company).alias("score"),
        "growth",
        F.row_number().over(per_company).alias("nth"),
    ).filter("nth > 1")
    ranked = rank_within_groups(scored, ["week_start"], [F.desc("growth"), F.asc_nulls_last("company_name")])
    return ranked.select("week_start", "rank", "company_name", "score", "growth")


COMPANY_ACTIVITY_LEADERS_SQL = """
WITH weeks AS (SELECT DISTINCT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start FROM repo_snapshots),
ends AS (SELECT week_start, week_start + 6 AS day FROM weeks UNION SELECT week_start, week_start - 1 FROM weeks),
points AS (
  SELECT e.week_start, e.day, s.repo_id, arg_max(s.stars + s.forks + s.open_issues, s.snapshot_date) AS score
  FROM ends e JOIN repo_snapshots s ON s.snapshot_date <= e.day GROUP BY ALL),
totals AS (
  SELECT p.week_start, c.company_name,
    sum(score) FILTER (p.day > p.week_start) AS score, sum(score) FILTER (p.day < p.week_start) AS before
  FROM points p JOIN repos r ON r.id = p.repo_id JOIN companies c USING (company_id) GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY score - before DESC, company_name NULLS LAST),
  company_name, score, score - before
FROM totals WHERE before IS NOT NULL
"""


def star_forecast(snapshots: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Each repository's stars ``days_ahead`` days after the newest stored date, at least 0.

    The average daily change over its history is carried on from its latest
    stars.  A repository with a single snapshot keeps its stars.
    """
    newest = snapshots.agg(F.max("snapshot_date").alias("newest"))
    ends = snapshots.groupBy("repo_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.min_by("stars", "snapshot_date").alias("first_stars"),
        F.max_by("stars", "snapshot_date").alias("stars"),
    )
    days = F.greatest(F.datediff("last_date", "first_date"), F.lit(1))
    ahead = F.datediff("newest", "last_date") + days_ahead
    predicted = F.col("stars") + (F.col("stars") - F.col("first_stars")) / days * ahead
    return ends.join(F.broadcast(newest)).select(  # one row
        "repo_id", F.greatest(predicted.cast("double"), F.lit(0.0)).alias("predicted_stars")
    )


def weekly_company_growth(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """Star growth per company name within each Monday-started week, from the daily totals."""
    daily = company_total_stars(snapshots, repos, companies).withColumn(
        "week_start", F.date_trunc("week", F.col("snapshot_date")).cast("date")
    )
    weekly = daily.groupBy("company_name", "week_start").agg(
        F.min_by("total_stars", "snapshot_date").alias("stars_start"),
        F.max_by("total_stars", "snapshot_date").alias("stars_end"),
    )
    return weekly.withColumn("growth", (F.col("stars_end") - F.col("stars_start")).cast("bigint"))


def primary_language_drift(repos: DataFrame, language_snapshots: DataFrame, languages: DataFrame) -> DataFrame:
    """Repositories whose stored primary language differs from their largest current language."""
    named = current_repo_languages(language_snapshots).join(language_dimension(languages), "language_id")
    largest = top_n_per_group(named, ["repo_id"], [F.desc("bytes"), F.asc("language_name")], 1).select(
        "repo_id", F.col("language_name").alias("current_language"), F.col("bytes").alias("current_bytes")
    )
    stored = repos.filter(F.col("language").isNotNull()).select(
        F.col("id").alias("repo_id"), F.col("language").alias("stored_language")
    )
    return (
        stored.join(largest, "repo_id")
        .filter(F.col("stored_language") != F.col("current_language"))
        .select("repo_id", "stored_language", "current_language", "current_bytes")
    )


def language_first_seen(language_snapshots: DataFrame, languages: DataFrame) -> DataFrame:
    """When each language first appeared, how many repositories had it that day, and how many now.

    Current rows keep dropped languages, so the repositories using a language
    now are all that ever recorded it.  The per-language first date (one row
    per language) is joined back to the per-pair first dates.
    """
    pairs = language_snapshots.groupBy("language_id", "repo_id").agg(F.min("snapshot_date").alias("pair_first"))
    named = pairs.join(language_dimension(languages), "language_id")  # a name stored under two ids is one language
    pairs = named.groupBy("language_name", "repo_id").agg(F.min("pair_first").alias("pair_first"))
    first = pairs.groupBy("language_name").agg(F.min("pair_first").alias("first_date"))
    return (
        pairs.join(first, "language_name")
        .groupBy("language_name", "first_date")
        .agg(
            F.count_if(F.col("pair_first") == F.col("first_date")).cast("bigint").alias("repos_first_day"),
            F.count(F.lit(1)).cast("bigint").alias("repos_now"),
        )
    )


def star_growth_totals(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """Star growth by company, primary language and month, with every subtotal.

    Growth is first summed per repository and month, so the eight levels of
    the cube are built from few rows.  A column is NULL where its flag says that
    the row sums over it; NULL beside a false flag is a missing name or language.
    """
    owners = repos.select(F.col("id").alias("repo_id"), "language", "company_id").join(companies.select("company_id", "company_name"), "company_id")
    monthly = (
        repo_daily_growth(snapshots)
        .groupBy("repo_id", F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.sum(F.coalesce("star_growth", F.lit(0))).alias("growth"), F.max(F.coalesce(F.col("star_growth") > 0, F.lit(False))).alias("grew"))
    )
    over = lambda c: (F.grouping(c) == 1)
    return (
        monthly.join(owners, "repo_id")
        .cube("company_name", "language", "month")
        .agg(
            over("company_name").alias("all_companies"),
            over("language").alias("all_languages"),
            over("month").alias("all_months"),
            F.sum("growth").cast("bigint").alias("star_growth"),
            F.count_distinct(F.when(F.col("grew"), F.col("repo_id"))).cast("bigint").alias("growing_repos"),
        )
    )


def languages_used_together(language_snapshots: DataFrame, languages: DataFrame, least_percent: float = 0.5) -> DataFrame:
    """Sets of two or more languages that at least two repositories and ``least_percent`` of all have together.

    Frequent sets of any size come from Spark's FP-growth, which shares the
    work out by language.  Lift compares a set's support with what its
    languages would have by chance; it takes the supports of single languages,
    at most one per stored language.
    """
    named = current_repo_languages(language_snapshots).join(language_dimension(languages), "language_id")
    baskets = named.filter(F.col("language_name").isNotNull()).groupBy("repo_id").agg(F.collect_set("language_name").alias("items"))
    baskets = baskets.select("items").checkpoint()  # read several times
    total = baskets.count()
    least = max(2, math.ceil(round(total * least_percent / 100, 6)))
    # Half a repository less, so that rounding cannot move the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets)
    support = F.col("freq") / F.lit(float(total))
    sets = model.freqItemsets.filter(F.col("freq") >= least)
    single = sets.filter(F.size("items") == 1).select(F.struct(F.col("items")[0], support).alias("entry"))
    supports = single.agg(F.map_from_entries(F.collect_list("entry")).alias("supports"))
    by_chance = F.aggregate("languages", F.lit(1.0), lambda product, name: product * F.col("supports")[name])
    return (
        sets.filter(F.size("items") > 1)
        .join(F.broadcast(supports))  # one row
        .select(F.array_sort("items").alias("languages"), F.col("freq").alias("repo_count"), support.alias("support"), "supports")
        .withColumn("lift", F.col("support") / by_chance)
        .drop("supports")
    )


def new_repos_per_day(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """How many repositories each company name started tracking on each date."""
    starts = snapshots.groupBy("repo_id").agg(F.min("snapshot_date").alias("start_date"))
    return (
        starts.join(repo_dimension(repos, companies), "repo_id")
        .groupBy("company_name", "start_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_repos"))
    )


def approx_company_language_diversity(
    language_snapshots: DataFrame, repos: DataFrame, companies: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct current languages per company name (HyperLogLog++, one pass).

    Unlike the exact count it needs no second aggregation over
    (company, language) pairs; ``rsd`` bounds the relative error.
    """
    cur = current_repo_languages(language_snapshots).join(repo_dimension(repos, companies), "repo_id")
    return cur.groupBy("company_name").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("language_id", rsd)).cast("bigint").alias("language_count")
    )


def approx_star_quantiles(
    snapshots: DataFrame, repos: DataFrame, companies: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current stars per company name."""
    cur = current_repo_metrics(snapshots).join(repo_dimension(repos, companies), "repo_id")
    q = F.percentile_approx("stars", [0.5, 0.9, 0.99], accuracy)
    out = cur.groupBy("company_name").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return out.select(
        "company_name",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# -- the same queries in plain SQL ----------------------------------------------------
# What each report returns, in plain SQL over the stored tables.  The growth
# month is the calendar month of the newest stored snapshot.

_S = "(SELECT DISTINCT * FROM repo_snapshots)"
_DIM = "repos r JOIN companies c ON c.company_id = r.company_id"

STAR_GROWTH_LEADERS_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', MAX(snapshot_date)) AS DATE) AS ms,
                  CAST(last_day(MAX(snapshot_date)) AS DATE) AS me FROM repo_snapshots),
s AS {_S},
base AS (SELECT DISTINCT ON (repo_id) repo_id, stars FROM s, m WHERE snapshot_date <= m.ms
         ORDER BY repo_id, snapshot_date DESC),
fin AS (SELECT DISTINCT ON (repo_id) repo_id, stars FROM s, m WHERE snapshot_date > m.ms AND snapshot_date <= m.me
        ORDER BY repo_id, snapshot_date DESC),
g AS (SELECT c.company_name, r.name AS repo_name, r.id AS repo_id, fin.stars - base.stars AS gain
      FROM base JOIN fin ON fin.repo_id = base.repo_id JOIN {_DIM} ON r.id = base.repo_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gain DESC, repo_name, repo_id) AS INTEGER) AS rank,
       company_name, repo_name, repo_id, gain
FROM g ORDER BY rank LIMIT 20
"""

COMPANY_DAILY_ROLLUP_SQL = f"""
SELECT c.company_name, s.snapshot_date, CAST(COUNT(DISTINCT s.repo_id) AS BIGINT) AS repo_count,
       CAST(SUM(s.stars) AS BIGINT) AS total_stars, CAST(SUM(s.forks) AS BIGINT) AS total_forks,
       CAST(SUM(s.open_issues) AS BIGINT) AS total_open_issues
FROM {_S} s JOIN {_DIM} ON r.id = s.repo_id
GROUP BY c.company_name, s.snapshot_date
"""

LANGUAGE_SHARE_TREND_SQL = """
WITH j AS (SELECT s.snapshot_date, l.language_name, s.bytes
           FROM (SELECT DISTINCT * FROM language_snapshots) s JOIN languages l ON l.language_id = s.language_id),
g AS (SELECT snapshot_date, language_name, CAST(SUM(bytes) AS BIGINT) AS bytes FROM j GROUP BY 1, 2)
SELECT snapshot_date, language_name, bytes,
       CAST(bytes AS DOUBLE) / CAST(SUM(bytes) OVER (PARTITION BY snapshot_date) AS DOUBLE) AS share
FROM g
"""

SNAPSHOT_GAP_REPORT_SQL = """
SELECT repo_id, MIN(snapshot_date) AS first_date, MAX(snapshot_date) AS last_date,
       CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) AS present,
       CAST(date_diff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 - COUNT(DISTINCT snapshot_date) AS BIGINT)
         AS missing
FROM repo_snapshots GROUP BY repo_id
"""

STALE_REPOSITORIES_SQL = """
WITH latest AS (SELECT DISTINCT ON (repo_id) repo_id, snapshot_date AS last_date, stars, forks, open_issues
                FROM repo_snapshots ORDER BY repo_id, snapshot_date DESC),
changed AS (SELECT s.repo_id, MAX(s.snapshot_date) AS last_change FROM repo_snapshots s JOIN latest l USING (repo_id)
            WHERE s.stars IS DISTINCT FROM l.stars OR s.forks IS DISTINCT FROM l.forks
               OR s.open_issues IS DISTINCT FROM l.open_issues GROUP BY s.repo_id),
settled AS (SELECT s.repo_id, MIN(s.snapshot_date) AS unchanged_since FROM repo_snapshots s
            LEFT JOIN changed c USING (repo_id)
            WHERE c.last_change IS NULL OR s.snapshot_date > c.last_change GROUP BY s.repo_id)
SELECT l.repo_id, st.unchanged_since, l.last_date,
       CAST(date_diff('day', st.unchanged_since, l.last_date) AS INTEGER) AS stale_days, l.stars
FROM latest l JOIN settled st USING (repo_id)
WHERE date_diff('day', st.unchanged_since, l.last_date) >= 30
"""

REPO_RANK_HISTORY_SQL = f"""
SELECT s.snapshot_date, c.company_name, s.repo_id, s.stars,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.company_name, s.snapshot_date
                               ORDER BY s.stars DESC, r.name, s.repo_id) AS INTEGER) AS rank
FROM {_S} s JOIN {_DIM} ON r.id = s.repo_id
"""

WEEKLY_COMPANY_GROWTH_SQL = f"""
WITH daily AS (SELECT c.company_name, s.snapshot_date, SUM(s.stars) AS total_stars
               FROM {_S} s JOIN {_DIM} ON r.id = s.repo_id GROUP BY 1, 2),
w AS (SELECT *, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start FROM daily)
SELECT company_name, week_start,
       CAST(arg_min(total_stars, snapshot_date) AS BIGINT) AS stars_start,
       CAST(arg_max(total_stars, snapshot_date) AS BIGINT) AS stars_end,
       CAST(arg_max(total_stars, snapshot_date) - arg_min(total_stars, snapshot_date) AS BIGINT) AS growth
FROM w GROUP BY company_name, week_start
"""

PRIMARY_LANGUAGE_DRIFT_SQL = """
WITH cur AS (SELECT DISTINCT ON (repo_id, language_id) repo_id, language_id, bytes
             FROM language_snapshots ORDER BY repo_id, language_id, snapshot_date DESC),
named AS (SELECT cur.repo_id, l.language_name, cur.bytes FROM cur JOIN languages l USING (language_id)),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_id ORDER BY bytes DESC, language_name) AS rn
                       FROM named) WHERE rn = 1)
SELECT r.id AS repo_id, r.language AS stored_language, t.language_name AS current_language, t.bytes AS current_bytes
FROM repos r JOIN top t ON t.repo_id = r.id
WHERE r.language IS NOT NULL AND r.language <> t.language_name
"""

LANGUAGE_FIRST_SEEN_SQL = """
WITH j AS (SELECT s.*, l.language_name FROM language_snapshots s JOIN languages l USING (language_id)),
f AS (SELECT language_name, MIN(snapshot_date) AS first_date FROM j GROUP BY 1)
SELECT f.language_name, f.first_date,
       (SELECT CAST(COUNT(DISTINCT repo_id) AS BIGINT) FROM j
        WHERE j.language_name = f.language_name AND j.snapshot_date = f.first_date) AS repos_first_day,
       (SELECT CAST(COUNT(DISTINCT repo_id) AS BIGINT) FROM j WHERE j.language_name = f.language_name) AS repos_now
FROM f
"""

STAR_GROWTH_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT repo_id, snapshot_date, stars FROM repo_snapshots),
g AS (SELECT repo_id, snapshot_date, stars - LAG(stars) OVER (PARTITION BY repo_id ORDER BY snapshot_date) AS growth FROM s),
j AS (SELECT g.repo_id, growth, company_name, language, CAST(date_trunc('month', snapshot_date) AS DATE) AS month
      FROM g JOIN repos r ON r.id = g.repo_id JOIN companies c ON c.company_id = r.company_id)
SELECT company_name, language, month, GROUPING(company_name) = 1 AS all_companies, GROUPING(language) = 1 AS all_languages,
       GROUPING(month) = 1 AS all_months, CAST(SUM(COALESCE(growth, 0)) AS BIGINT) AS star_growth,
       CAST(COUNT(DISTINCT repo_id) FILTER (WHERE growth > 0) AS BIGINT) AS growing_repos
FROM j GROUP BY CUBE (company_name, language, month)
"""

NEW_REPOS_PER_DAY_SQL = f"""
WITH st AS (SELECT repo_id, MIN(snapshot_date) AS start_date FROM repo_snapshots GROUP BY repo_id)
SELECT c.company_name, st.start_date, CAST(COUNT(*) AS BIGINT) AS new_repos
FROM st JOIN {_DIM} ON r.id = st.repo_id
GROUP BY c.company_name, st.start_date
"""


def language_bytes_growth(
    language_snapshots: DataFrame, languages: DataFrame, month_start: dt.date, month_end: dt.date
) -> DataFrame:
    """Per language, total bytes at the start and end of a month and the change.

    For every (repository, language) pair: bytes at its latest snapshot up to
    ``month_start`` and up to ``month_end`` (one ``max_by`` aggregate per pair).
    Per language the sums of each, the growth, and how many repositories had
    the language at each end.  A pair first seen during the month counts only
    at its end; one without rows during the month keeps its bytes.
    """
    d = F.col("snapshot_date")
    before = d <= F.lit(month_start)
    pairs = (
        language_snapshots.filter(d <= F.lit(month_end))
        .groupBy("language_id", "repo_id")
        .agg(
            F.max_by(F.when(before, F.col("bytes")), F.when(before, d)).alias("start_bytes"),
            F.max_by("bytes", d).alias("end_bytes"),
        )
    )
    per_language = pairs.groupBy("language_id").agg(
        F.coalesce(F.sum("start_bytes"), F.lit(0)).cast("bigint").alias("bytes_start"),
        F.coalesce(F.sum("end_bytes"), F.lit(0)).cast("bigint").alias("bytes_end"),
        F.count("start_bytes").cast("bigint").alias("repos_start"),
        F.count("end_bytes").cast("bigint").alias("repos_end"),
    )
    return per_language.join(language_dimension(languages), "language_id").select(
        "language_name",
        "bytes_start",
        "bytes_end",
        (F.col("bytes_end") - F.col("bytes_start")).alias("growth"),
        "repos_start",
        "repos_end",
    )


LANGUAGE_BYTES_GROWTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', MAX(snapshot_date)) AS DATE) AS ms,
                  CAST(last_day(MAX(snapshot_date)) AS DATE) AS me FROM repo_snapshots),
s AS (SELECT DISTINCT * FROM language_snapshots),
st AS (SELECT DISTINCT ON (language_id, repo_id) language_id, repo_id, bytes FROM s, m
       WHERE snapshot_date <= m.ms ORDER BY language_id, repo_id, snapshot_date DESC),
en AS (SELECT DISTINCT ON (language_id, repo_id) language_id, repo_id, bytes FROM s, m
       WHERE snapshot_date <= m.me ORDER BY language_id, repo_id, snapshot_date DESC),
per AS (
  SELECT language_id, CAST(SUM(start_bytes) AS BIGINT) AS bytes_start, CAST(SUM(end_bytes) AS BIGINT) AS bytes_end,
         CAST(COUNT(start_bytes) AS BIGINT) AS repos_start, CAST(COUNT(end_bytes) AS BIGINT) AS repos_end
  FROM (SELECT COALESCE(st.language_id, en.language_id) AS language_id, st.bytes AS start_bytes, en.bytes AS end_bytes
        FROM st FULL OUTER JOIN en ON st.language_id = en.language_id AND st.repo_id = en.repo_id)
  GROUP BY language_id)
SELECT l.language_name, COALESCE(bytes_start, 0) AS bytes_start, COALESCE(bytes_end, 0) AS bytes_end,
       COALESCE(bytes_end, 0) - COALESCE(bytes_start, 0) AS growth, repos_start, repos_end
FROM per JOIN languages l USING (language_id)
"""
