"""End-to-end weekly reports over typed events.

Each report is a composition: an extractor gives keyed rows, they are summed
per week and key, ranked per week, and optionally filtered by share. The
result is ranked rows ``(window_start, window_end, rank, key, total)``; pass
them to :func:`lexitrend.sources.sinks.write_window_report` for the text file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions import weeks
from lexitrend.operators import extract, weekly
from lexitrend.operators.pairs import log_likelihood_ratio
from lexitrend.operators.ranking import top_k

Extractor = Callable[[DataFrame], DataFrame]

# Ranking sizes and thresholds of the reports.
TOP5 = 5
TOP10 = 10
LEADER_MIN_SHARE = 0.05
HOTSPOT_MIN_SHARE = 0.1
HOTSPOT_MIN_TOTAL = 100
HOTSPOT_MIN_WEEK_TOTAL = 100
# Verbal and material conflict.
CONFLICT_CLASSES = ("3", "4")


def weekly_top_keys(events: DataFrame, extractor: Extractor = extract.state_actors, k: int = TOP5) -> DataFrame:
    """Each week's k keys with the largest totals, for any extractor; no threshold."""
    return weekly.window_top_k(weekly.window_totals(extractor(events)), k)


def trending_leaders(totals: DataFrame, k: int = TOP5, min_share: float = LEADER_MIN_SHARE) -> DataFrame:
    """Top-k names per week from leader totals, each above ``min_share`` of the top-k total."""
    return weekly.dominant_keys(weekly.window_top_k(totals, k), min_share)


def violence_hotspots(
    totals: DataFrame,
    k: int = TOP10,
    min_share: float = HOTSPOT_MIN_SHARE,
    min_total: int = HOTSPOT_MIN_TOTAL,
    min_week_total: int = HOTSPOT_MIN_WEEK_TOTAL,
) -> DataFrame:
    """Top-k intense places per week from place totals, above a share, a floor and a weekly floor."""
    top = weekly.window_top_k(weekly.intense_keys(totals), k)
    return weekly.dominant_keys(top, min_share, min_total, min_week_total)


def weekly_trending_leaders(
    events: DataFrame, patterns: list[str], k: int = TOP5, min_share: float = LEADER_MIN_SHARE
) -> DataFrame:
    """Weekly most-mentioned watchlist names, each above ``min_share`` of the week's top-k total."""
    return trending_leaders(weekly.window_totals(extract.watchlist_mentions(events, patterns)), k, min_share)


def weekly_violence_hotspots(
    events: DataFrame,
    k: int = TOP10,
    min_share: float = HOTSPOT_MIN_SHARE,
    min_total: int = HOTSPOT_MIN_TOTAL,
    min_week_total: int = HOTSPOT_MIN_WEEK_TOTAL,
) -> DataFrame:
    """Weekly places dominating coverage of violent events."""
    totals = weekly.window_totals(extract.violent_places(events))
    return violence_hotspots(totals, k, min_share, min_total, min_week_total)


def hotspot_actors(events: DataFrame, k: int = TOP5) -> DataFrame:
    """The k actors most mentioned in the violent events at each weekly hotspot.

    An event counts for both of its actors, twice if they have the same name.
    """
    hotspots = weekly_violence_hotspots(events).select(
        *weekly.WEEK_COLUMNS, F.col("key").alias("place"), F.col("total").alias("place_total")
    )
    violent = events.where(F.col("root_code").isin(*extract.VIOLENT_ROOT_CODES) & (F.col("place_name") != ""))
    named = violent.select(
        weeks.week(F.col("event_time"))["start"].alias("window_start"),
        F.col("place_name").alias("place"),
        F.coalesce("mentions", F.lit(1)).cast("bigint").alias("weight"),
        F.explode(F.array("actor1_name", "actor2_name")).alias("actor"),
    ).where("actor != ''")
    # ten hotspots a week at most
    at_hotspots = named.join(F.broadcast(hotspots), ["window_start", "place"])
    found = at_hotspots.groupBy(*hotspots.columns, "actor").agg(F.sum("weight").alias("mentions"))
    ranked = top_k(found, ["window_start", "place"], [F.col("mentions").desc(), F.col("actor").asc()], k)
    return ranked.select(*weekly.WEEK_COLUMNS, "place", "place_total", "rank", "actor", "mentions")


def country_pair_conflict(events: DataFrame) -> DataFrame:
    """Weekly events from one country towards another, and the share of them that is conflict.

    ``events`` needs ``quad_class``.
    """
    between = events.where("actor1_country != '' and actor2_country != '' and actor1_country != actor2_country")
    conflict = F.count_if(F.col("quad_class").isin(*CONFLICT_CLASSES))
    return (
        between.groupBy(
            weeks.week(F.col("event_time")).alias("w"),
            F.col("actor1_country").alias("source"),
            F.col("actor2_country").alias("target"),
        )
        .agg(F.count(F.lit(1)).alias("events"), conflict.alias("conflict_events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source",
            "target",
            "events",
            "conflict_events",
            (F.col("conflict_events") / F.col("events")).alias("conflict_share"),
        )
    )


def weekly_digest(events: DataFrame, k: int = TOP5) -> DataFrame:
    """Each week's k most frequent countries, event codes and kinds of actors, by ``report``."""
    totals = (
        extract.digest_keys(events)
        .groupBy("report", weeks.week(F.col("event_time")).alias("w"), "key")
        .agg(F.count(F.lit(1)).alias("total"))
        .select("report", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "total")
    )
    ranked = top_k(totals, ["report", *weekly.WEEK_COLUMNS], [F.col("total").desc(), F.col("key").asc()], k)
    return ranked.select("report", *weekly.RANKED_COLUMNS)


def completeness(events: DataFrame, drops: DataFrame) -> DataFrame:
    """How much of each week's events had arrived so many days after the week's end.

    ``events`` are typed rows with their ``file_name``; those of files that
    ``drops`` doesn't list are left out. A begun day counts as a whole one.
    """
    week = weeks.week(F.col("event_time"))
    arrived = events.join(drops.select("file_name", "arrived_at"), "file_name")
    late = (F.unix_micros("arrived_at") - F.unix_micros(week["end"])) / F.lit(86_400_000_000)
    delay = F.greatest(F.ceil(late), F.lit(0)).cast("int")
    counts = arrived.groupBy(week.alias("w"), delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("events"))
    # a row for each day of delay
    so_far = Window.partitionBy("window_start").orderBy("delay_days")
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "delay_days", "events")
    share = F.sum("events").over(so_far) / F.sum("events").over(Window.partitionBy("window_start"))
    return counts.withColumn("known_share", share)


def violence_around(events: DataFrame, days: int = 7) -> DataFrame:
    """By country, the violent events at protest places in the days after and before each protest.

    Places and days are counted first, and each violent day meets the protests
    near it by equal keys, so a busy place costs no more than its days.
    """
    placed = events.where("place_name != ''").withColumn("day", F.unix_date(weeks.utc_date(F.col("event_time"))))
    protests = placed.where(F.col("root_code") == extract.PROTEST_ROOT_CODE)
    protests = protests.groupBy("place_name", "day", F.col("place_country").alias("country")).agg(F.count(F.lit(1)).alias("protests"))
    violent = placed.where(F.col("root_code").isin(*extract.VIOLENT_ROOT_CODES)).groupBy("place_name", "day").count()
    nearby = F.explode(F.array(*[F.lit(d) for d in range(-days, days + 1) if d])).alias("later")
    nearby = violent.select("place_name", "day", "count", nearby).select(
        "place_name",
        (F.col("day") - F.col("later")).alias("day"),
        F.when(F.col("later") < 0, F.col("count")).otherwise(0).alias("before"),
        F.when(F.col("later") > 0, F.col("count")).otherwise(0).alias("after"),
    )
    around = nearby.groupBy("place_name", "day").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    met = protests.join(around, ["place_name", "day"], "left")
    total = lambda name: F.sum(F.col("protests") * F.coalesce(name, F.lit(0)))
    sums = met.groupBy("country").agg(
        F.sum("protests").alias("protests"), total("before").alias("violent_before"), total("after").alias("violent_after")
    )
    return sums.withColumn("change", F.when(F.col("violent_before") != 0, F.col("violent_after") / F.col("violent_before")))


def headline_words(events: DataFrame, k: int = TOP10) -> DataFrame:
    """Each week's k words that stand out most in the headlines that article addresses end with.

    ``events`` needs ``url``. An address counts once a week, and a word once an
    address. Words rank by how far their number is from chance, as a
    log-likelihood ratio.
    """
    week = weeks.week(F.col("event_time"))
    addresses = events.where(F.col("url").isNotNull()).select(
        week["start"].alias("window_start"), week["end"].alias("window_end"), "url"
    ).distinct()
    slug = F.regexp_extract(F.regexp_extract("url", "^[^?#]*", 0), "[^/]*$", 0)
    words = F.array_distinct(F.regexp_extract_all(slug, F.lit(r"\p{L}+"), 0))
    sizes = addresses.groupBy("window_start").agg(F.count(F.lit(1)).alias("r"))
    counts = addresses.select(*weekly.WEEK_COLUMNS, F.explode(words).alias("word")).groupBy(*weekly.WEEK_COLUMNS, "word")
    counts = counts.agg(F.count(F.lit(1)).alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("c"))
    total = sizes.agg(F.sum("r")).scalar()
    scored = counts.join(sizes, "window_start").join(everywhere, "word").withColumn("all", total)
    more = scored.where(F.col("n") * F.col("all") > F.col("r") * F.col("c"))
    more = more.withColumn("g2", log_likelihood_ratio(F.col("n"), F.col("r"), F.col("c"), F.col("all")))
    # rounded, as equal counts must tie
    ranked = top_k(more, weekly.WEEK_COLUMNS, [F.round("g2", 6).desc(), F.col("word").asc()], k)
    return ranked.select(*weekly.WEEK_COLUMNS, "rank", "word", "n", "g2")
