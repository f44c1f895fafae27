"""The twelve views and their joins over a small history whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.schemas import warehouse_schema

from .conftest import assert_same

def test_latest_language_map_matches_current_languages(spark, mid_dir):
    maps = jobs.latest_language_map(spark, mid_dir)
    flat = maps.select("repo_id", F.explode("languages").alias("language_id", "bytes"))
    assert_same(flat, jobs.current_repo_languages(spark, mid_dir).collect())


class Tables:
    """A tiny in-memory warehouse built from tuples."""

    def __init__(self, spark, rows: dict):
        self.frames = {t: spark.createDataFrame(r, warehouse_schema(t)) for t, r in rows.items()}

    def table(self, name):
        return self.frames[name]


def d(n: int) -> dt.date:
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def hand_built(spark):
    names = {11: "anvil", 12: "bolt", 13: "cog", 14: "drill", 15: "edge", 16: "file",
             21: "anvil", 22: "leaf", 23: "moss", 24: "nest", 25: "oak", 26: "pine"}
    repos = [(i, 1 if i < 20 else 2, n, f"x/{n}", None, None, None) for i, n in names.items()]
    snaps = [
        (11, d(1), 10, 4, 1), (11, d(2), 15, 5, 2), (11, d(4), 12, 9, 3), (12, d(1), 7, 8, 11),
        (13, d(2), 6, 7, 10), (14, d(2), 5, 6, 9), (15, d(2), 4, 2, 8), (16, d(2), 3, 2, 7),
        (21, d(1), 20, 1, 6), (21, d(2), 20, 1, 6), (22, d(2), 2, 3, 5), (23, d(2), 1, 0, 4),
        (24, d(4), 0, 0, 0), (25, d(4), 0, 0, 0),
        (11, d(2), 15, 5, 2),  # an identical copy, which must count once
    ]
    langs = [
        (11, d(1), 1, 100), (11, d(1), 3, 500), (11, d(4), 3, 600), (12, d(1), 2, 650),
        (21, d(1), 3, 300), (21, d(2), 3, 250), (22, d(2), 2, 250),
    ]
    return Tables(spark, {
        "companies": [(1, "acme"), (2, "birch"), (3, "cedar")],
        "repos": repos,
        "repo_snapshots": snaps,
        "languages": [(1, "C"), (2, "Go"), (3, "Python"), (4, "Rust")],
        "language_snapshots": langs,
    })


def test_growth_law(spark, mid_dir):
    g = jobs.repo_daily_growth(spark, mid_dir)
    per_repo = g.groupBy("repo_id").agg(
        F.sum("star_growth").alias("s"), F.min_by("stars", "snapshot_date").alias("first"),
        F.max_by("stars", "snapshot_date").alias("last"))
    assert per_repo.filter(F.coalesce(F.col("s"), F.lit(0)) != F.col("last") - F.col("first")).count() == 0
