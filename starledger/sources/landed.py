"""Landed listing pages and language payloads, parsed with declared schemas.

A listing page's ``body`` is the JSON text of one response: normally an array
of up to 100 repository records, sometimes an error object or truncated text.
Pages are parsed where they sit (no shuffle); only the projected fields of each
record leave the scan, never the raw body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import page_shape
from ..schemas import REPO_RECORD

PAGE_KEY = ["run_date", "account", "page"]
RECORD_KEY = PAGE_KEY + ["pos"]
ARRIVAL_ORDER = ["account", "page", "pos"]

RECORD_COLUMNS = [
    "id",
    "owner_id",
    "owner_login",
    "name",
    "full_name",
    "language",
    "created_at",
    "updated_at",
    "stargazers_count",
    "forks_count",
    "open_issues_count",
]


def parse_listing_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page body that is a JSON array.

    Bodies that are objects or unparsable give no rows.  ``pos`` is the
    element's 0-based index.  An absent key, a JSON null, a NULL owner or an
    owner ``{}`` gives NULL fields.  Narrow: no shuffle.
    """
    arrays = pages.filter(page_shape(F.col("body")) == "array")
    exploded = arrays.select(
        "run_date",
        "account",
        "page",
        F.posexplode(F.from_json("body", T.ArrayType(REPO_RECORD))).alias("pos", "r"),
    )
    return exploded.select(
        "run_date",
        "account",
        "page",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        F.col("r.owner.id").alias("owner_id"),
        F.col("r.owner.login").alias("owner_login"),
        *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS[3:]],
    )


def repo_listing_scan(pages: DataFrame) -> DataFrame:
    """Every landed record once, keyed by (run_date, account, page, pos).

    A page that landed twice gives its records once: its copies are identical,
    so a hash aggregate over the projected records removes them without a sort.
    A page repeating another page's body keeps its own rows.
    """
    return parse_listing_records(pages).select(*RECORD_KEY, *RECORD_COLUMNS).distinct()


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """One language map per (run_date, owner_login, repo_name): the highest ``fetch_seq``."""
    return payloads.groupBy("run_date", "owner_login", "repo_name").agg(
        F.max("fetch_seq").alias("fetch_seq"), F.max_by("languages", "fetch_seq").alias("languages")
    )


def account_scope(tracked: DataFrame, companies: DataFrame) -> DataFrame:
    """The names a run processes: the given accounts, else every stored company name."""
    given = tracked.select("account").filter(F.col("account").isNotNull()).distinct()
    if not given.isEmpty():
        return given
    return companies.select(F.col("company_name").alias("account")).filter(F.col("account").isNotNull()).distinct()
