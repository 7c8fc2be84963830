"""URL filter: listed rules first, then a character model of what they accept and reject.

Two variable-order Markov models are learned, one from the URLs that rules
allow and one from those they block. Each predicts a character from up to two
before it; a longer context counts the more, the more often and the more
regularly it was seen (Witten-Bell smoothing). A URL's score is the difference
of its log-likelihoods, divided by its length, and the limit lies where both
kinds of listed URLs are equally many standard deviations away.

All of it is array and aggregate expressions. The models together are one
number for each three symbols, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.llm.common import in_files, stored, unused_name, with_row_ids

ALLOW, BLOCK = "allow", "block"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols 1, 2, ... of the models. All digits are one symbol, 0 is any other character, the last one ends a URL.
SYMBOLS = LOWER + "0/.-_?=&#:%+~@"
END = len(SYMBOLS) + 1
SIZE = END + 1


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, and from there up to ``?`` or ``#``.

    A-Z are lower-cased in the host. Both are empty for a null URL and for one
    without ``://``.
    """
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.substring_index(after, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substr(after, F.length(host) + 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits: ``struct<rule, verdict>``, or null.

    A rule fits its host and every subdomain of it, where the path starts with
    the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ordered
    ]
    return F.coalesce(*fits)


def _with_triples(urls: DataFrame) -> DataFrame:
    """Add ``triples``: the numbers of each three symbols in a row, from the URL's start to its end."""
    plain = F.translate(F.coalesce("url", F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    letters = F.filter(F.split(plain, ""), lambda c: c != "")
    codes = F.transform(letters, lambda c: F.instr(F.lit(SYMBOLS), c))
    s = F.col("symbols")
    return (
        urls.withColumn("symbols", F.concat(F.array(F.lit(END), F.lit(END)), codes, F.array(F.lit(END))))
        .withColumn(
            "triples",
            F.transform(F.slice(s, 3, F.size(s) - 2), lambda c, i: (F.get(s, i) * SIZE + F.get(s, i + 1)) * SIZE + c),
        )
        .drop("symbols")
    )


def log_ratios(counts: DataFrame) -> DataFrame:
    """``(verdict, triple, n)`` -> ``(triple, ratio)`` for every triple there can be.

    ``ratio`` is the log of how much likelier the third symbol is after the
    other two in allowed URLs than in blocked ones.
    """
    every = counts.sparkSession.range(SIZE**3).select(
        F.col("id").cast("int").alias("triple"), F.explode(F.array(F.lit(ALLOW), F.lit(BLOCK))).alias("verdict")
    )
    total = lambda what, *keys: F.sum(what).over(Window.partitionBy("verdict", *keys))
    seen = lambda n: (F.col(n) > 0).cast("int")
    table = every.join(counts, ["verdict", "triple"], "left").select(
        "verdict",
        "triple",
        F.floor(F.col("triple") / SIZE**2).alias("a"),
        (F.floor(F.col("triple") / SIZE) % SIZE).alias("b"),
        (F.col("triple") % SIZE).alias("c"),
        F.coalesce("n", F.lit(0)).alias("abc"),
    )
    table = table.withColumns({"bc": total("abc", "b", "c"), "ab": total("abc", "a", "b"), "ab_next": total(seen("abc"), "a", "b")})
    # each (b, c) stands there once for every a
    table = table.withColumns({"b_all": total("abc", "b"), "b_next": total(seen("bc"), "b") / SIZE})
    chance = (total("abc", "c") + 1) / (total("abc") + SIZE)
    for n, context, following in (("bc", "b_all", "b_next"), ("abc", "ab", "ab_next")):
        weighted = (F.col(n) + F.col(following) * chance) / (F.col(context) + F.col(following))
        chance = F.when(F.col(context) > 0, weighted).otherwise(chance)
    table = table.select("triple", F.when(F.col("verdict") == ALLOW, F.log(chance)).otherwise(-F.log(chance)).alias("part"))
    return table.groupBy("triple").agg(F.sum("part").alias("ratio"))


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` with ``url``, with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` added.

    ``verdict`` is the longest fitting rule's, else ``allow`` from the
    calibrated limit on. While rules fit URLs of one kind only, or none, there
    is nothing to tell the kinds apart: all other pages are allowed. Null and
    empty URLs fit no rule; repeated rows stay. Columns that ``pages`` already
    has under those names are replaced.
    """
    added = {"host", "path", "rule", "score", "verdict"}
    pages = in_files(pages)
    rest = [c for c in pages.columns if c not in added]
    row = unused_name(pages, "row_id")
    host, path = host_and_path(F.col("url"))
    listed = with_row_ids(pages.select(*[F.col(f"`{c}`") for c in rest]), row).withColumns({"host": host, "path": path})
    match = matching_rule(F.col("host"), F.col("path"), rules)
    listed = listed.withColumns({"rule": match["rule"], "verdict": match["verdict"]})

    triples = _with_triples(listed.select(row, "url", "verdict")).select(row, "verdict", F.explode("triples").alias("triple"))
    counts = triples.where("verdict is not null").groupBy("verdict", "triple").agg(F.count(F.lit(1)).alias("n"))
    # SIZE**3 rows
    model = F.broadcast(stored(log_ratios(counts), "url-model"))
    scores = stored(triples.join(model, "triple").groupBy(row, "verdict").agg(F.mean("ratio").alias("score")), "url-scores")
    kinds = scores.where("verdict is not null").groupBy("verdict").agg(F.mean("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    kind = {r.verdict: r for r in kinds.collect()}
    limit = float("-inf")
    if len(kind) == 2:
        good, bad = kind[ALLOW], kind[BLOCK]
        # a small constant lets the limit lie in the middle where neither kind varies
        limit = (good.mean * (bad.spread + 1e-9) + bad.mean * (good.spread + 1e-9)) / (good.spread + bad.spread + 2e-9)
    judged = F.when(F.col("score") >= limit, ALLOW).otherwise(BLOCK)
    return listed.join(scores.select(row, "score"), row).select(
        *[F.col(f"`{c}`") for c in rest], "host", "path", "rule", "score", F.coalesce("verdict", judged).alias("verdict")
    )
