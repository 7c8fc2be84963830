"""Weekly totals, thresholds, rankings and reports over keyed rows.

Input is keyed rows ``(event_time, key, weight)``. Totals are a grouped sum
with a map-side partial aggregate, so a hot key costs one row per map task in
the shuffle. Rankings use :func:`lexitrend.operators.ranking.top_k`, which
limits each week's candidates before they move.

Ties in every ranking are broken by key in code-point order, so results do
not depend on arrival order or partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions import weeks
from lexitrend.operators.ranking import top_k

# Mean weight a (week, key) must exceed to count as intense: 1 / 0.3.
INTENSE_NUMERATOR, INTENSE_DENOMINATOR = 10, 3

WEEK_COLUMNS = ["window_start", "window_end"]
RANKED_COLUMNS = ["window_start", "window_end", "rank", "key", "total"]


def window_totals(keyed: DataFrame, duration: str = weeks.WEEK) -> DataFrame:
    """Sum of weights and row count per tumbling window and key."""
    return (
        keyed.groupBy(weeks.week(F.col("event_time"), duration).alias("w"), "key")
        .agg(F.sum("weight").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "key",
            "total",
            "n",
        )
    )


def intense_keys(
    totals: DataFrame,
    numerator: int = INTENSE_NUMERATOR,
    denominator: int = INTENSE_DENOMINATOR,
) -> DataFrame:
    """Keep (week, key) rows whose mean weight is strictly above ``numerator/denominator``.

    Compared in integers as ``denominator * total > numerator * n``, so a mean
    of exactly 10/3 fails without rounding.
    """
    return totals.where(F.col("total") * denominator > F.col("n") * numerator)


def window_top_k(totals: DataFrame, k: int) -> DataFrame:
    """Each week's k largest totals, ranked by total descending then key."""
    ranked = top_k(totals, WEEK_COLUMNS, [F.col("total").desc(), F.col("key").asc()], k)
    return ranked.select(*RANKED_COLUMNS)


def dominant_keys(
    top: DataFrame,
    min_share: float,
    min_total: int | None = None,
    min_window_total: int | None = None,
) -> DataFrame:
    """Keep ranked rows above a share of their week's ranked total.

    The denominator S is the sum of the ranked rows only. A row stays when
    ``total > min_share * S`` and, if given, ``total > min_total`` and
    ``S > min_window_total``; all comparisons are strict. The share is taken
    as the exact decimal it is written as and compared in integers, so a
    total of exactly the share fails. A week with no survivor has no row.
    """
    share = Fraction(str(min_share))
    s = F.sum("total").over(Window.partitionBy(*WEEK_COLUMNS))
    df = top.withColumn("_s", s)
    cond = F.col("total") * share.denominator > F.col("_s") * share.numerator
    if min_total is not None:
        cond = cond & (F.col("total") > min_total)
    if min_window_total is not None:
        cond = cond & (F.col("_s") > min_window_total)
    return df.where(cond).drop("_s")


def window_peak(totals: DataFrame) -> DataFrame:
    """Each week's top key, when its total is positive."""
    return window_top_k(totals, 1).where(F.col("total") > 0).select(*WEEK_COLUMNS, "key", "total")


def shares_of_week(totals: DataFrame) -> DataFrame:
    """Each key's total with its share of all totals of the week; null where those add up to 0."""
    sums = totals.groupBy("window_start").agg(F.sum("total").alias("_all"))
    share = F.when(F.col("_all") != 0, F.col("total").cast("double") / F.col("_all"))
    return totals.join(sums, "window_start").select(*WEEK_COLUMNS, "key", "total", share.alias("share"))


def surges(totals: DataFrame, k: int, weeks_before: int = 4) -> DataFrame:
    """Each week's k keys whose total rose most above their mean over the weeks before.

    A week without rows counts as 0 in the mean. The first weeks of the table
    have too little before them and are left out. Keys that did not rise are too.
    """
    number = F.floor(F.unix_seconds("window_start") / (7 * 86400))
    # a row for each week of the key
    before = Window.partitionBy("key").orderBy(number).rangeBetween(-weeks_before, -1)
    baseline = F.coalesce(F.sum("total").over(before), F.lit(0)) / F.lit(float(weeks_before))
    first = totals.agg(F.min(number)).scalar()
    rose = (
        totals.withColumn("baseline", baseline)
        .withColumn("rise", F.col("total") - F.col("baseline"))
        .where((F.col("rise") > 0) & (number >= first + weeks_before))
    )
    ranked = top_k(rose, WEEK_COLUMNS, [F.col("rise").desc(), F.col("key").asc()], k)
    return ranked.select(*RANKED_COLUMNS, "baseline", "rise")


def week_labels(events: DataFrame, duration: str = weeks.WEEK) -> DataFrame:
    """Weeks holding at least one event, with their label and event count."""
    return (
        events.groupBy(weeks.week(F.col("event_time"), duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            weeks.week_label(F.col("w.start"), F.col("w.end")).alias("label"),
            "events",
        )
    )


def window_report(ranked: DataFrame) -> DataFrame:
    """One row per week: its label and the ranked ``(key, total)`` list.

    The list is ordered by rank; it holds at most k entries per week.
    """
    return ranked.groupBy(*WEEK_COLUMNS).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "key", "total"))),
            lambda e: F.struct(e["key"].alias("key"), e["total"].alias("total")),
        ).alias("entries")
    ).select(*WEEK_COLUMNS, weeks.week_label(F.col("window_start"), F.col("window_end")).alias("label"), "entries")


def report_line(report: DataFrame) -> DataFrame:
    """Render a week report as text: ``(label,[(key,total), (key,total)])``."""
    pairs = F.transform(
        F.col("entries"), lambda e: F.concat(F.lit("("), e["key"], F.lit(","), e["total"].cast("string"), F.lit(")"))
    )
    line = F.concat(F.lit("("), F.col("label"), F.lit(",["), F.array_join(pairs, ", "), F.lit("])"))
    return report.select("window_start", line.alias("value"))
