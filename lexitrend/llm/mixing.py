"""Rates at which to take documents, so that a mix of domains gets the tokens it should.

A document may belong to several domains in part. A classifier learned from
labelled documents gives each document a probability for each domain, and the
rates are the nonnegative least-squares solution nearest to taking every
document once.

Projected-gradient steps find it: each raises a price for the tokens of domains
that have too many and lowers it for those that have too few. A document's rate
is 1 less its share of the prices, and never negative. So a step costs one pass
over a narrow table, of which a few sums for each pair of domains come back;
these also tell how far to go. Steps go on until all totals match, or none brings
them nearer to their targets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.llm.common import stored, unused_name, with_row_ids

#: About as many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Words that the classifier looks at: those that tell most about the domain.
FEATURES = 4_096
#: A word of fewer training documents is no feature.
MIN_DOCUMENTS = 5
#: Log-likelihood by which a feature's split over the domains beats chance, at least. Words of a few documents often
#: stand in one domain only by accident, and a long text has many of them.
MIN_EVIDENCE = 15
SMOOTHING = 0.1
#: The fit ends when even steps shortened by this factor bring no domain nearer to its target.
LARGEST_DAMPING = 1_000
#: Share of all tokens by which a domain may miss its target.
TOLERANCE = 1e-4


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"\s+"))


def _telling_words(words: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """``(domain, word)`` -> ``(word, weights)``: how much likelier than overall the word is in each domain, as a log."""
    counts = words.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(sizes)])
    own = [F.col(f"n{i}") for i in range(len(sizes))]
    overall = (sum(own) + SMOOTHING) / (sum(sizes.values()) + 2 * SMOOTHING)
    ratios = [F.log((c + SMOOTHING) / (n + 2 * SMOOTHING) / overall) for c, n in zip(own, sizes.values())]
    told = sum(c * r for c, r in zip(own, ratios))
    ranked = counts.where(sum(own) >= MIN_DOCUMENTS).select("word", F.array(*ratios).alias("weights"), told.alias("told"))
    return ranked.where(F.col("told") >= MIN_EVIDENCE).orderBy(F.desc("told"), "word").limit(FEATURES).select("word", "weights")


def domain_posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(row_id, doc_id, text)`` and ``(doc_id, domain)`` -> ``(row_id, doc_id, tokens, posterior)`` and the domains.

    ``posterior`` has a probability for each domain, in the order returned.
    ``tokens`` counts what white space separates. Null and empty texts have no
    tokens and get the domains' shares among the labels, as do texts without
    any telling word. Labels with a null or for unknown documents teach
    nothing. Without any label there are no domains.
    """
    labels = labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain").distinct()
    parts = max(1, -(-labels.count() // TRAINING_DOCUMENTS))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(parts)) == 0
    known = docs.where(chosen & F.col("text").isNotNull()).join(labels.where(chosen), "doc_id")
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().orderBy("domain").collect()}
    text = F.trim(F.coalesce("text", F.lit("")))
    tokens = F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).cast("long")
    if not sizes:
        return docs.select("row_id", "doc_id", tokens.alias("tokens"), F.array().cast("array<double>").alias("posterior")), []

    features = stored(_telling_words(known.select("domain", F.explode(_words(F.col("text"))).alias("word")), sizes), "telling-words")
    # at most FEATURES rows
    seen = docs.select("row_id", F.explode(_words(F.col("text"))).alias("word")).join(F.broadcast(features), "word")
    sums = seen.groupBy("row_id").agg(*[F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(sizes))])
    rows = docs.select("row_id", "doc_id", tokens.alias("tokens")).join(sums, "row_id", "left")
    prior = [math.log(n / sum(sizes.values())) for n in sizes.values()]
    rows = rows.select("row_id", "doc_id", "tokens", F.array(*[F.coalesce(f"w{i}", F.lit(0.0)) + p for i, p in enumerate(prior)]).alias("w"))
    best = rows.withColumn("w", F.transform("w", lambda x: F.exp(x - F.array_max("w"))))
    total = F.aggregate("w", F.lit(0.0), lambda a, x: a + x)
    return best.select("row_id", "doc_id", "tokens", F.transform("w", lambda x: x / total).alias("posterior")), list(sizes)


def _expected(rows: DataFrame, rate: Column, domains: int) -> list[float]:
    """The tokens that each domain gets at these rates."""
    sums = rows.agg(*[F.sum(rate * F.col("tokens") * F.col("posterior")[i]) for i in range(domains)]).first()
    return [x or 0.0 for x in sums]


def supply(rows: DataFrame, domains: Sequence[str]) -> dict[str, float]:
    """The tokens that each domain has if every document is taken once."""
    return dict(zip(domains, _expected(rows, F.lit(1.0), len(domains)))) if domains else {}


def supply_without(rows: DataFrame, domains: Sequence[str], unwanted: str) -> dict[str, float]:
    """The tokens that each domain has in the documents that most likely belong to another one than ``unwanted``.

    As targets these can be met. A target of 0 can't while documents of other
    domains have a small chance of being unwanted: it would drop them as well.
    """
    if unwanted not in domains:
        return supply(rows, domains)
    chance = F.col("posterior")[list(domains).index(unwanted)]
    return supply(rows.where(chance < F.array_max("posterior")), domains)


def _rate(prices: np.ndarray, most: float) -> Column:
    """How often to take a document if a token of each domain has these prices: once if all are 0."""
    return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), 1 - sum(F.col("posterior")[i] * float(p) for i, p in enumerate(prices))))


def _totals(rows: DataFrame, rate: Column, domains: int, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each domain at these rates, and by how much each falls as the price of each rises."""
    part = [F.col("tokens") * F.col("posterior")[i] for i in range(domains)]
    free = F.when((rate > 0) & (rate < most), 1.0).otherwise(0.0)
    slopes = [F.sum(free * part[i] * F.col("posterior")[j]) for i in range(domains) for j in range(domains)]
    sums = np.array([x or 0.0 for x in rows.agg(*[F.sum(rate * p) for p in part], *slopes).first()])
    return sums[:domains], sums[domains:].reshape(domains, domains)


def fit_rates(rows: DataFrame, domains: Sequence[str], targets: Mapping[str, float], most: float = math.inf) -> DataFrame:
    """Add ``rate``: how often to take each document for its domains to get ``targets`` tokens.

    ``rows`` is a stored table from :func:`domain_posteriors`. Domains that
    ``targets`` doesn't name get none, and a target for a domain without any
    tokens can't be met: :func:`domain_totals` tells what each gets. No rate is above
    ``most``. Without domains every rate is 1.
    """
    have = np.array(list(supply(rows, domains).values()))
    if not have.sum():
        return rows.withColumn("rate", F.lit(1.0))
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    best, prices, damping = None, np.zeros(len(domains)), 1.0
    while damping < LARGEST_DAMPING:
        totals, slopes = _totals(rows, _rate(prices, most), len(domains), most)
        miss = float(np.abs(totals - wanted).max() / have.sum())
        if best is None or miss < best[0]:
            best, damping = (miss, prices, totals - wanted, slopes), damping / 4
        else:
            damping *= 8
        if best[0] <= TOLERANCE:
            break
        # with a damping of 1 a step never overshoots, as the probabilities of a document add up to 1
        prices = best[1] + np.linalg.solve(best[3] + damping * np.diag(np.where(have > 0, have, 1.0)), best[2])
    return rows.withColumn("rate", _rate(best[1], most))


def domain_totals(rated: DataFrame, domains: Sequence[str], targets: Mapping[str, float]) -> dict[str, tuple[float, float]]:
    """The tokens that each domain gets at the rates of :func:`fit_rates`, and its target."""
    got = _expected(rated, F.col("rate"), len(domains)) if domains else []
    return {d: (x, float(targets.get(d, 0.0))) for d, x in zip(domains, got)}


def take(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs``, a table in files, with each row as often as ``(row_id, doc_id, tokens, rate)`` says.

    A rate of 2.3 gives two copies, or three for three tenths of such rows,
    chosen by a hash of the id and number of tokens. Rows without a rate are taken once.
    """
    row, copies = unused_name(docs, "row_id"), unused_name(docs, "copies")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "tokens"), 11) / float(1 << 53)
    number = F.floor(F.col("rate") + chance).cast("int")
    other = stored(rates.select(F.col("row_id").alias(row), number.alias(copies)).where(F.col(copies) != 1), "copies")
    joined = with_row_ids(docs, row).join(other, row, "left")
    repeated = joined.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(1)))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
