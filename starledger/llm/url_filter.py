"""Which web pages to allow: rules on urls, and trust passed along links between hosts.

A rule decides for the urls that it fits.  Other pages follow their host.
Trust flows from hosts whose pages the rules mostly allow to the hosts that
they link to; distrust flows backwards, from mostly blocked hosts to those
that link to them.  Both are personalised PageRank over the host graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.storage import saved

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Share of a rank that moves on along links.
DAMPING = 0.85
#: Ranks have settled once none has changed by more than this share of itself over ROUNDS rounds.
SETTLED = 0.001
ROUNDS = 5
#: A host is blocked when distrust makes up more than this share of its trust and distrust.
DISTRUST_SHARE = 0.5


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    rules are pairs like ("example.com/en/", "block").  A rule fits its host
    and all subdomains, for paths that start with its own.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def propagate(edges: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """(kind, host, rank): personalised PageRank of each kind's seeds (kind, host, weight) over its edges (kind, source, target, share).

    The share of an edge is its part of its source's links.  The ranks of a
    host without links end there.  Rounds go on until the ranks have settled,
    and so until every host that links lead to has one.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = saved(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("start")), "seeds")
    ranks = start.withColumnRenamed("start", "rank")
    if edges.isEmpty():
        return ranks
    stayed = start.select("kind", "host", (F.col("start") * (1 - DAMPING)).alias("rank"))
    while True:
        before = ranks.withColumnRenamed("rank", "was")
        for _ in range(ROUNDS):
            moved = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"]).groupBy("kind", F.col("target").alias("host")).agg((F.sum(F.col("rank") * F.col("share")) * DAMPING).alias("rank"))
            ranks = moved.unionByName(stayed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = saved(ranks, "ranks")
        change = F.abs(F.col("rank") - F.coalesce("was", F.lit(0.0)))
        if ranks.join(before, ["kind", "host"], "left").where(change > settled * F.col("rank")).isEmpty():
            return ranks


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, host_distrust) for every page.

    verdict is the rule's, or else that of the host: block when distrust makes
    up more than DISTRUST_SHARE of what reached it, allow otherwise, and allow
    for hosts that neither reached.  A url that is null or has no `://` has an
    empty host and path, fits no rule and is allowed.  Repeated rows are judged
    each; a link counts once a page.
    """
    url = F.col(url_col)
    placed = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), F.col(html_col).alias("html"))
    placed = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    links = placed.where("host <> ''").select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("to"))
    links = links.select("host", F.lower("to").alias("to")).where("host <> to").groupBy("host", "to").agg(F.count(F.lit(1)).alias("n"))
    links = saved(links, "host-links")
    both = links.select(F.lit("trust").alias("kind"), F.col("host").alias("source"), F.col("to").alias("target"), "n").unionByName(links.select(F.lit("distrust").alias("kind"), F.col("to").alias("source"), F.col("host").alias("target"), "n"))
    edges = both.join(both.groupBy("kind", "source").agg(F.sum("n").alias("all")), ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("share"))

    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = placed.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0.5")
    ranks = propagate(edges, seeds)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    distrust = ranks.groupBy("host").agg((of("distrust") / (of("distrust") + of("trust"))).alias("host_distrust"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("host_distrust") > DISTRUST_SHARE, "block").otherwise("allow"))
    return placed.drop("html").join(distrust, "host", "left").select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "host_distrust")


#: Top-level domains and language sections of the crawl, by what is wanted from them.
CRAWL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every crawled page."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), CRAWL_RULES)
