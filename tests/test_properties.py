"""Property tests: generated rows, Spark operators against brute-force Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.operators.latest import rank_within_groups
from starledger.operators.versions import version_intervals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

observations = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None]), st.integers(0, 9)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[2]),
)


def brute_versions(rows):
    out = []
    for key in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[2])
        starts = [seq[0]] + [cur for prev, cur in zip(seq, seq[1:]) if prev[1] != cur[1]]
        for i, s in enumerate(starts):
            out.append((key, s[1], s[2], starts[i + 1][2] if i + 1 < len(starts) else None))
    return sorted(out, key=repr)


@SETTINGS
@given(observations)
def test_version_intervals_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string, d int")
    got = sorted((tuple(r) for r in version_intervals(df, ["k"], ["v"], "d").collect()), key=repr)
    assert got == brute_versions(rows)


ranked_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "x", None]), st.integers(0, 5)),
    min_size=1,
    max_size=80,
)


@SETTINGS
@given(ranked_rows)
def test_rank_within_groups_matches_brute_force(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(3)
    got = {r.id: r.rank for r in rank_within_groups(df, ["g"], [F.desc("v"), F.asc("id")]).collect()}
    want = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == want
