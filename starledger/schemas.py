"""Declared schemas of the warehouse tables and of the landed inputs.

Nothing in this package infers a schema: every read names its columns and
types, so a malformed or partial file can never change a table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six stored warehouse tables, in their declared column order.  The
# boolean is the column's nullability in the warehouse model.
WAREHOUSE_COLUMNS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "companies": [
        ("company_id", T.LongType(), False),
        ("company_name", T.StringType(), True),
    ],
    "repos": [
        ("id", T.LongType(), False),
        ("company_id", T.LongType(), False),
        ("name", T.StringType(), False),
        ("full_name", T.StringType(), False),
        ("language", T.StringType(), True),
        ("created_at", T.TimestampNTZType(), True),
        ("updated_at", T.TimestampNTZType(), True),
    ],
    "repo_snapshots": [
        ("repo_id", T.LongType(), False),
        ("snapshot_date", T.DateType(), False),
        ("stars", T.LongType(), False),
        ("forks", T.LongType(), False),
        ("open_issues", T.IntegerType(), False),
    ],
    "ingestion_state": [
        ("source", T.StringType(), False),
        ("last_run", T.TimestampNTZType(), True),
    ],
    "languages": [
        ("language_id", T.LongType(), False),
        ("language_name", T.StringType(), False),
    ],
    "language_snapshots": [
        ("repo_id", T.LongType(), False),
        ("snapshot_date", T.DateType(), False),
        ("language_id", T.LongType(), False),
        ("bytes", T.LongType(), False),
    ],
}

WAREHOUSE_TABLES = list(WAREHOUSE_COLUMNS)

# Primary keys (and the one extra unique key on language names).
PRIMARY_KEYS: dict[str, list[str]] = {
    "companies": ["company_id"],
    "repos": ["id"],
    "repo_snapshots": ["repo_id", "snapshot_date"],
    "ingestion_state": ["source"],
    "languages": ["language_id"],
    "language_snapshots": ["repo_id", "snapshot_date", "language_id"],
}
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    **{t: [k] for t, k in PRIMARY_KEYS.items()},
    "languages": [["language_id"], ["language_name"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("repos", "company_id", "companies", "company_id"),
    ("repo_snapshots", "repo_id", "repos", "id"),
    ("language_snapshots", "repo_id", "repos", "id"),
    ("language_snapshots", "language_id", "languages", "language_id"),
]

# Fact tables are laid out by snapshot date.
FACT_TABLES = ["repo_snapshots", "language_snapshots"]


def warehouse_schema(table: str, *, enforce_nullability: bool = False) -> T.StructType:
    """StructType of a warehouse table.

    File reads ignore NOT NULL in a supplied schema, so by default every field
    is declared nullable; the check queries report violations instead.
    """
    return T.StructType(
        [
            T.StructField(name, dtype, nullable if enforce_nullability else True)
            for name, dtype, nullable in WAREHOUSE_COLUMNS[table]
        ]
    )


def columns(table: str) -> list[str]:
    return [name for name, _, _ in WAREHOUSE_COLUMNS[table]]


# Landed inputs, as they arrive.
LISTING_PAGES = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LANGUAGE_PAYLOADS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("owner_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("languages", T.MapType(T.StringType(), T.LongType())),
    ]
)

# Every page of a run date as its source sent it; a run date's rows arrive together.
PAGE_MANIFEST = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("records", T.IntegerType()),
        T.StructField("body_sha256", T.StringType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

TRACKED_ACCOUNTS = T.StructType([T.StructField("account", T.StringType())])

# The fields of one repository record in a listing page that the load reads.
# Timestamps stay text here: declaring them as timestamps would turn ISO text
# ending in "Z" into NULL for timestamp_ntz.
REPO_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField(
            "owner",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("login", T.StringType()),
                ]
            ),
        ),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("open_issues_count", T.IntegerType()),
    ]
)

LANDED_SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "language_payloads": LANGUAGE_PAYLOADS,
    "tracked_accounts": TRACKED_ACCOUNTS,
    "page_manifest": PAGE_MANIFEST,
}
