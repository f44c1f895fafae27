"""Document rates that bring a mixture of sources to target weights.

A document may belong to several domains in part.  A classifier learned from
labelled documents gives the probability of each domain; least squares by
projected gradient then finds a rate for every document, never negative, such
that the expected tokens of each domain match its target.  All of it is
DataFrame expressions.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.storage import saved

_log = logging.getLogger(__name__)

#: Labelled documents of each domain that the classifier learns from.
MOST_PER_DOMAIN = 8000
#: Every word counts for the bucket that its hash falls into.
BUCKETS = 1 << 16
_PLACES = 1 << 40
#: Buckets whose counts the driver reads as Python numbers at a time.
_BATCH_BUCKETS = 1 << 12
#: Fitting ends without all targets met after so many rounds in which the total gap did not shrink by a hundredth.
PATIENCE = 10
#: Largest difference from a domain's target, as a share of the target, at which fitting stops.
TOLERANCE = 0.001


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def _buckets(words: Column) -> Column:
    """The distinct buckets of all words."""
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


@dataclass(frozen=True)
class DomainModel:
    """Log odds of domains for each bucket of words, counted once in a text; buckets never met say nothing."""

    domains: list[str]
    priors: list[float]
    odds: list[list[float]] = field(repr=False)

    def log_odds(self, words: Column) -> Column:
        """An array with the log odds of each domain, in the order of domains."""
        rows = ",".join(json.dumps(own) for own in self.odds)
        table = F.from_json(F.lit(f"[{rows}]"), "array<array<double>>")  # a constant, read once
        return F.aggregate(_buckets(words), F.array(*map(F.lit, self.priors)), lambda a, b: F.zip_with(a, table[b], lambda x, y: x + y))

    @staticmethod
    def normalised(sums: Column) -> Column:
        raised = F.transform(sums, lambda x: F.exp(x - F.array_max(sums)))
        return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, y: a + y))


def train_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> DomainModel:
    """Learn from at most MOST_PER_DOMAIN labelled ids of each domain, those that hash lowest.

    Every domain with a labelled document takes part, however rare it is.  The
    driver gets a number for each bucket and domain.
    """
    rows = labelled.where(F.col(domain_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain")).distinct()
    rows = rows.join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi").withColumn("place", F.pmod(F.xxhash64("id"), F.lit(_PLACES)))
    rows = saved(rows, "labelled-ids")
    shares = {r.domain: r.n for r in rows.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    domains = sorted(shares)
    if not domains:
        return DomainModel([], [], [])
    highest = F.create_map(*[F.lit(x) for d, n in shares.items() for x in (d, min(_PLACES, 2 * MOST_PER_DOMAIN * _PLACES // n))])[F.col("domain")]  # leaves about twice as many as needed to sort
    lowest = Window.partitionBy("domain").orderBy("place", "id")
    sample = rows.where(F.col("place") < highest).withColumn("nth", F.row_number().over(lowest)).where(F.col("nth") <= MOST_PER_DOMAIN).select("id", "domain")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    texts = saved(texts.select("domain", _buckets(_words(F.col("text"))).alias("buckets")), "labelled-words")
    sizes = {r.domain: r.n for r in texts.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    met = texts.select("domain", F.explode("buckets").alias("bucket")).groupBy("bucket")
    counts = met.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.count_if(F.col("domain") == d) for d in domains]).alias("own"))
    odds = [[0.0] * len(domains)] * BUCKETS
    for batch in counts.toArrow().to_batches(_BATCH_BUCKETS):
        for bucket, met_in, own in zip(*(batch.column(name).to_pylist() for name in ("bucket", "n", "own"))):
            # A bucket counts once more in each domain at its overall rate, so that what a small domain has not shown yet says little.
            odds[bucket] = [round(math.log((n + met_in / total) / (sizes[d] + 1)), 4) for n, d in zip(own, domains)]
    return DomainModel(domains, [math.log(shares[d] / sum(shares.values())) for d in domains], odds)


def _rate(steps: list[list[float]]) -> Column:
    """The rate of a row with posteriors p after the given gradient steps, each followed by the projection on rates of 0 or more."""
    if not steps:
        return F.lit(1.0)
    slope = lambda step: F.aggregate(F.zip_with("p", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - slope(step)))


def fit_rates(members: DataFrame, targets: list[float]) -> tuple[list[list[float]], list[float]]:
    """(steps, tokens): the steps for _rate and the tokens by domain that they lead to.

    members has n (tokens) and p (posteriors), targets are tokens by domain.
    Starting from 1, the rates of all documents follow the projected gradient
    of the squared gaps, each divided by its domain's tokens.  A document's
    slope, for each of its tokens, is the mean of the relative gaps under its
    posteriors; with that scale a step of 1 never overshoots.  A rate follows
    from the row and the few numbers of each step, so no round writes a table:
    each is one aggregation to a sum per domain.  It ends when the targets are
    met or nothing gets better.
    """
    total = lambda x: [F.sum(x * F.col("p")[i]) for i in range(len(targets))]
    sizes = [s or 0.0 for s in members.agg(*total(F.col("n"))).first()]
    steps, have = [], sizes
    best, least, idle = (steps, have), math.inf, 0
    while _unmet(have, targets):
        gap = math.sqrt(sum((h - t) ** 2 / s for h, t, s in zip(have, targets, sizes) if s))
        if gap < 0.99 * least:
            best, least, idle = (steps, have), gap, 0
        elif (idle := idle + 1) >= PATIENCE:
            return best
        steps = [*steps, [(h - t) / s if s else 0.0 for h, t, s in zip(have, targets, sizes)]]
        have = [s or 0.0 for s in members.withColumn("rate", _rate(steps)).agg(*total(F.col("n") * F.col("rate"))).first()]
    return steps, have


def _unmet(have: list[float], targets: list[float]) -> list[int]:
    return [i for i, (h, t) in enumerate(zip(have, targets)) if abs(h - t) > TOLERANCE * max(t, 1.0)]


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells apart rows that share an id or have none."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _members(docs: DataFrame, model: DomainModel, text_col: str) -> DataFrame:
    """docs with n, the number of words, and p, the posteriors."""
    given = docs.withColumn("w", _words(F.col(text_col)))
    given = given.select(*[F.col(f"`{c}`") for c in docs.columns], F.size(F.array_remove("w", "")).alias("n"), model.log_odds(F.col("w")).alias("sums"))
    return given.withColumn("p", DomainModel.normalised(F.col("sums"))).drop("sums")


def token_targets(members: DataFrame, domains: list[str], weights: dict[str, float] | None) -> list[float]:
    """The tokens of all members shared out by weights; without weights, by the square roots of what the domains have."""
    have = [s or 0.0 for s in members.agg(*[F.sum(F.col("n") * F.col("p")[i]) for i in range(len(domains))]).first()]
    own = [weights.get(d, 0.0) for d in domains] if weights else [h**0.5 for h in have]
    return [sum(have) * w / (sum(own) or 1.0) for w in own]


def _copies(rate: Column) -> Column:
    """A whole number of copies whose mean over documents is the rate, fixed by row_key."""
    part = F.pmod(F.xxhash64("row_key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (F.floor(rate) + (part < rate - F.floor(rate)).cast("long")).cast("int")


def _rated(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None, id_col: str, text_col: str, domain_col: str) -> DataFrame:
    """(id, row_key, n_words, domain, posterior, rate, copies) per document."""
    model = train_domains(docs, labelled, id_col, text_col, domain_col)
    given = docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    if not model.domains:
        return given.select("id", "row_key", F.size(F.array_remove(_words(F.col("text")), "")).alias("n_words"), F.lit(None).cast("string").alias("domain"), F.lit(None).cast("double").alias("posterior"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = saved(_members(given, model, "text").select("id", "row_key", "n", "p"), "domain-members")
    targets = token_targets(members, model.domains, weights)
    steps, tokens = fit_rates(members, targets)
    for i in _unmet(tokens, targets):
        _log.warning("domain %s gets %.0f tokens, its target is %.0f", model.domains[i], tokens[i], targets[i])
    for domain in sorted(set(weights or {}) - set(model.domains)):
        _log.warning("domain %s has a weight but no labelled document", domain)
    likeliest = F.array(*map(F.lit, model.domains))[(F.array_position("p", F.array_max("p")) - 1).cast("int")]
    rated = members.withColumn("rate", _rate(steps))
    return rated.select("id", "row_key", F.col("n").alias("n_words"), likeliest.alias("domain"), F.array_max("p").alias("posterior"), "rate", _copies(F.col("rate")).alias("copies"))


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """(id, n_words, domain, posterior, rate, copies) per document.

    domain is the likeliest one and posterior its probability.  A document
    without text has no words, the domains' shares as posteriors, and a rate
    like any other.  Without a labelled document every rate is 1.  A domain
    whose target cannot be met is logged with what it gets.
    """
    return _rated(docs, labelled, weights, id_col, text_col, domain_col).withColumnRenamed("id", id_col).drop("row_key")


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """docs with each row repeated, or left out, as its rate asks; the columns are unchanged."""
    rates = _rated(docs, labelled, weights, id_col, text_col, domain_col).groupBy("row_key").agg(F.max("copies").alias("copies"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = docs.select(row.alias("row"), _row_key(id_col, text_col).alias("row_key")).join(rates.where("copies > 0"), "row_key")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that even out the languages of the documents, smaller ones up and larger ones down."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return document_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")))
