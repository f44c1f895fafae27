"""A manifest of a dataset as a Merkle tree, and proofs that single rows belong to it.

Every row is a leaf, every group of rows a tree of its own, and the roots of
the groups are the leaves of one more tree.  The trees are stored as records
that lead from a digest to the digests of its children.  Proofs are read from
them from the top down: the requests go together from the root along the
digits of their ranks, and each level adds the children they pass by.  Only
nodes on the way to a request are opened, each of them once, so no task reads
more for a large group than for many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.storage import saved

#: Children of a node.
FAN = 16
_PATH = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with their rank in order within their tree, from 0, and the number n of rows of the tree."""
    by = ["tree", *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    placed = saved(placed, "ordered-leaves").withColumns({"part": F.shiftright("at", 33), "at": F.col("at").bitwiseAND((1 << 33) - 1)})
    spans = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("own"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")  # a row per partition that holds some of the tree
    before = F.sum("own").over(tree.orderBy("part")) - F.col("own") - F.col("first")
    spans = spans.select("tree", "part", before.alias("before"), F.sum("own").over(tree).alias("n"))
    return placed.join(spans, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("before")).drop("at", "part", "before")


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """(records of each level above the leaves, roots) of the trees of leaves (tree, rank, n, digest)."""
    nodes, levels = leaves.select("tree", "rank", "n", "digest"), []
    roots = nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        parents = nodes.where("n > 1").groupBy("tree", F.floor(F.col("rank") / FAN).alias("rank")).agg(F.ceil(F.max("n") / FAN).alias("n"), run["digest"].alias("children"))
        nodes = saved(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "tree-level")
        levels.append(nodes.select("digest", "children"))
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        most = -(-most // FAN)
    return levels, roots


def _passed(position: Column) -> Column:
    """The path, and the children left and right of the one at position."""
    before, after = F.slice("children", F.lit(1), position), F.slice("children", position + 2, F.lit(FAN))
    return F.concat("path", F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))))


def _descended(levels: list[DataFrame], roots: DataFrame, requests: DataFrame) -> DataFrame:
    """(tree, request, path) per row of requests (tree, rank, request).

    roots has tree, digest, height and the path that leads to each root.  A
    path lists per level, from the top, the siblings before and after.
    """
    asked = requests.groupBy("tree", F.floor(F.col("rank") / FAN).alias("index")).agg(F.collect_list(F.struct((F.col("rank") % FAN).cast("int").alias("digit"), "request")).alias("asked"))
    start = roots.select("tree", F.lit(0).cast("long").alias("index"), "digest", "path", "height")
    found = start.where("height = 0").join(asked, ["tree", "index"]).select("tree", "path", F.explode("asked").alias("one")).select("tree", "one.request", "path")
    frontier = None
    for height in range(len(levels), 0, -1):
        entering = start.where(F.col("height") == height).drop("height")
        frontier = frontier.unionByName(entering) if frontier else entering
        records = levels[height - 1].groupBy("digest").agg(F.first("children").alias("children"))  # equal digests have equal children
        opened = frontier.join(records, "digest")
        if height == 1:
            reached = opened.join(asked, ["tree", "index"]).select("tree", "path", "children", F.explode("asked").alias("one"))
            return found.unionByName(reached.select("tree", "one.request", _passed(F.col("one.digit")).alias("path")))
        wanted = asked.select("tree", F.floor(F.col("index") / FAN ** (height - 2)).alias("index")).distinct()
        children = opened.select("tree", "index", "path", "children", F.posexplode("children").alias("digit", "digest"))
        frontier = children.select("tree", (F.col("index") * FAN + F.col("digit")).alias("index"), "digest", _passed(F.col("digit")).alias("path")).join(wanted, ["tree", "index"], "left_semi")
    return found


def proofs(rows: DataFrame) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) per row of rows (id, grouping, leaf, shown).

    leaf is the digest that the manifest stores and shown the digest of the
    row as presented, null where it is the same.  Leaves are ordered by id
    within their grouping, nulls first, and groupings by their text.
    proof_sha256 is the digest of the siblings from the leaf up to the root;
    folded_root is the root that shown and these siblings lead to, and verified
    tells whether it is the true one.  Repeated rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("grouping").cast("string")), F.lit("0"))
    leaves = saved(_numbered(rows.select("id", "shown", F.col("leaf").alias("digest"), tree.alias("tree")), ["id", "digest"]), "leaves")
    levels, subroots = _grown(leaves)
    subroots = saved(subroots, "subroots")
    tops = saved(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "height"), ["name"]), "top-leaves")
    top_levels, top = _grown(tops)

    nothing = F.array().cast(_PATH).alias("path")
    to_subroots = _descended(top_levels, top.select("*", nothing), tops.select("tree", "rank", F.struct("name", "digest", "height").alias("request")))
    starts = saved(to_subroots.select(F.col("request.name").alias("tree"), "request.digest", "request.height", "path"), "subroot-paths")
    paths = _descended(levels, starts, leaves.select("tree", "rank", F.struct("id", "digest", "shown").alias("request")))

    ends = subroots.select("tree", F.col("digest").alias("subroot")).join(top.select(F.col("digest").alias("root")))  # one root
    siblings = F.reverse("path")
    folded = F.aggregate(siblings, F.coalesce("request.shown", "request.digest"), lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))
    proof = F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)
    done = paths.select("tree", F.col("request.id").alias("id"), F.col("request.digest").alias("leaf"), proof.alias("proof_sha256"), folded.alias("folded_root"))
    return done.join(ends, "tree").select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
