"""Key extractors: typed events -> ``(event_time, key, weight)`` rows.

Each extractor is stateless and row-local (no shuffle), so the same function
serves a batch table and a stream. Rows keep ``file_name`` and ``line_no`` of
their event, plus ``slot`` or ``hit`` where one event gives several rows.

The watchlist is a parameter table ``(position, pattern)`` that doesn't grow with
the events. Streams get its patterns as a list, which is compiled into the
expression. Batch jobs match each different actor name once instead
(:func:`watchlist_mentions_by_name`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Root codes of violent events and of protests, compared as text.
VIOLENT_ROOT_CODES = ("17", "18", "19", "20")
PROTEST_ROOT_CODE = "14"
# Substrings of an actor code that mark a state actor.
STATE_CODE_PARTS = ("gov", "jud", "uis")
# Actor codes that mark a violent actor, compared whole.
VIOLENT_ACTOR_CODES = ("reb", "sep", "ins")
# An actor name containing this never matches the watchlist.
EXCLUDED_NAME_PART = "for"
# At most this many watchlist hits per event.
MAX_HITS = 2

KEY_COLUMNS = ["file_name", "line_no"]


def _keyed(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*KEY_COLUMNS, *extra, "event_time", "key", F.col("weight").cast("bigint"))


def violent_places(events: DataFrame, root_codes=VIOLENT_ROOT_CODES) -> DataFrame:
    """Violent events with a known place: key = place, weight = mentions or 1."""
    kept = events.where(F.col("root_code").isin(*root_codes) & (F.col("place_name") != ""))
    return _keyed(
        kept.withColumn("key", F.col("place_name")).withColumn(
            "weight", F.coalesce(F.col("mentions"), F.lit(1))
        )
    )


def _slots(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per listed column of each event: ``slot`` (1-based) and ``value``."""
    entries = [F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("value")) for i, c in enumerate(columns)]
    return events.select(*KEY_COLUMNS, "event_time", F.inline(F.array(*entries)))


def state_key(code: Column, parts=STATE_CODE_PARTS) -> Column:
    """STATE when the actor code contains a state part, else NO-STATE."""
    is_state = F.lit(False)
    for p in parts:
        is_state = is_state | F.coalesce(code, F.lit("")).contains(p)
    return F.when(is_state, "STATE").otherwise("NO-STATE")


def violent_key(code: Column, codes=VIOLENT_ACTOR_CODES) -> Column:
    """VIOLENT when the actor code equals a violent code, else NO-VIOLENT."""
    return F.when(code.isin(*codes), "VIOLENT").otherwise("NO-VIOLENT")


def state_actors(events: DataFrame, parts=STATE_CODE_PARTS) -> DataFrame:
    """Two rows per event: STATE when the actor code contains a state part."""
    rows = _slots(events, ["actor1_code", "actor2_code"])
    return _keyed(rows.withColumn("key", state_key(F.col("value"), parts)).withColumn("weight", F.lit(1)), "slot")


def violent_actors(events: DataFrame, codes=VIOLENT_ACTOR_CODES) -> DataFrame:
    """Two rows per event: VIOLENT when the actor code equals a violent code."""
    rows = _slots(events, ["actor1_code", "actor2_code"])
    return _keyed(rows.withColumn("key", violent_key(F.col("value"), codes)).withColumn("weight", F.lit(1)), "slot")


def country_mentions(events: DataFrame) -> DataFrame:
    """One row per non-empty country code of actor 1, actor 2 and the place."""
    rows = _slots(events, ["actor1_country", "actor2_country", "place_country"])
    return _keyed(
        rows.where(F.col("value") != "").withColumn("key", F.col("value")).withColumn("weight", F.lit(1)),
        "slot",
    )


def event_codes(events: DataFrame) -> DataFrame:
    """One row per event keyed by its event code, empty codes kept."""
    return _keyed(events.withColumn("key", F.col("event_code")).withColumn("weight", F.lit(1)))


def _constant_key(events: DataFrame, condition: Column, key: str) -> DataFrame:
    return _keyed(events.where(condition).withColumn("key", F.lit(key)).withColumn("weight", F.lit(1)))


def violent_events(events: DataFrame, root_codes=VIOLENT_ROOT_CODES) -> DataFrame:
    """Violent events under the constant key VIOLENT."""
    return _constant_key(events, F.col("root_code").isin(*root_codes), "VIOLENT")


def protest_events(events: DataFrame, root_code: str = PROTEST_ROOT_CODE) -> DataFrame:
    """Protest events under the constant key PROTEST."""
    return _constant_key(events, F.col("root_code") == root_code, "PROTEST")


def violent_place_countries(events: DataFrame, root_codes=VIOLENT_ROOT_CODES) -> DataFrame:
    """Violent events with a known place and country: key = country code of the place, weight = mentions or 1."""
    known = events.where(F.col("root_code").isin(*root_codes) & (F.col("place_name") != "") & (F.col("place_country") != ""))
    return _keyed(known.withColumn("key", F.col("place_country")).withColumn("weight", F.coalesce("mentions", F.lit(1))))


def digest_keys(events: DataFrame) -> DataFrame:
    """``(report, event_time, key)``: the keys of the country, event-code and actor reports from one pass."""
    columns = [("country", F.col(c)) for c in ("actor1_country", "actor2_country", "place_country")]
    columns.append(("event_code", F.col("event_code")))
    columns += [("state_actor", state_key(F.col(c))) for c in ("actor1_code", "actor2_code")]
    columns += [("violent_actor", violent_key(F.col(c))) for c in ("actor1_code", "actor2_code")]
    entries = F.array(*[F.struct(F.lit(r).alias("report"), k.alias("key")) for r, k in columns])
    return events.select("event_time", F.inline(entries)).where("report != 'country' or key != ''")


def watchlist_patterns(watchlist: DataFrame) -> list[str]:
    """The watchlist's patterns in position order, repeats kept."""
    rows = watchlist.where(F.col("pattern").isNotNull()).orderBy("position").select("pattern").collect()
    return [r.pattern for r in rows]


def watchlist_mentions(
    events: DataFrame,
    patterns: list[str],
    exclude: str = EXCLUDED_NAME_PART,
    max_hits: int = MAX_HITS,
) -> DataFrame:
    """Substring matches of actor names against an ordered watchlist.

    Entries are walked in order, repeats kept. An entry emits actor 1's whole
    name if that name contains it (and not ``exclude``), else actor 2's on the
    same test; the walk stops after ``max_hits`` emissions. Empty patterns and
    names never match. Events without mentions give no rows; the weight is
    the number of mentions.
    """
    live = [p for p in patterns if p]
    kept = events.where(F.col("mentions").isNotNull())
    n1, n2 = F.col("actor1_name"), F.col("actor2_name")
    ok1 = (n1 != "") & ~n1.contains(exclude)
    ok2 = (n2 != "") & ~n2.contains(exclude)
    if not live:
        emitted = F.array().cast("array<string>")
    else:
        pats = F.array(*[F.lit(p) for p in live])
        picks = F.transform(pats, lambda p: F.when(ok1 & n1.contains(p), n1).when(ok2 & n2.contains(p), n2))
        emitted = F.slice(F.filter(picks, lambda x: x.isNotNull()), 1, max_hits)
    rows = kept.select(
        *KEY_COLUMNS,
        "event_time",
        F.col("mentions").alias("weight"),
        F.posexplode(emitted).alias("pos", "key"),
    ).withColumn("hit", (F.col("pos") + 1).cast("int"))
    return _keyed(rows, "hit")


def matched_names(names: DataFrame, watchlist: DataFrame, exclude: str = EXCLUDED_NAME_PART) -> DataFrame:
    """``(name)`` rows -> ``(name, entries)`` for each different name that holds a watchlist pattern.

    ``entries`` are the positions of all patterns in it, in order. Each name is
    cut into its pieces of the lengths that patterns have, and the pieces are
    looked up among the patterns, so a longer list makes no more comparisons.
    """
    patterns = watchlist.where("pattern != ''").groupBy("pattern").agg(F.collect_set("position").alias("entries"))
    lengths = [r[0] for r in patterns.select(F.length("pattern")).distinct().collect()]
    if not lengths:
        return names.select("name", F.array().cast("array<int>").alias("entries")).where("false")
    usable = names.where((F.col("name") != "") & ~F.col("name").contains(exclude)).distinct()

    def pieces(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.substring("name", at, F.lit(length)))

    cut = F.array_distinct(F.concat(*[pieces(n) for n in sorted(lengths)]))
    found = usable.select("name", F.explode(cut).alias("pattern")).join(patterns, "pattern")
    return found.groupBy("name").agg(F.array_sort(F.flatten(F.collect_list("entries"))).alias("entries"))


def watchlist_mentions_by_name(
    events: DataFrame, watchlist: DataFrame, exclude: str = EXCLUDED_NAME_PART, max_hits: int = MAX_HITS
) -> DataFrame:
    """The rows of :func:`watchlist_mentions` for a table of events, with each different name matched once."""
    kept = events.where(F.col("mentions").isNotNull())
    names = kept.select(F.explode(F.array("actor1_name", "actor2_name")).alias("name"))
    matched = matched_names(names, watchlist, exclude)
    of = lambda i: matched.select(F.col("name").alias(f"actor{i}_name"), F.col("entries").alias(f"entries{i}"))
    both = kept.join(of(1), "actor1_name", "left").join(of(2), "actor2_name", "left")
    none = F.array().cast("array<int>")
    first, second = F.coalesce("entries1", none), F.coalesce("entries2", none)
    walked = F.slice(F.array_sort(F.array_union(first, second)), 1, max_hits)
    rows = both.withColumn("walked", walked).select(
        *KEY_COLUMNS, "event_time", F.col("mentions").alias("weight"), "actor1_name", "actor2_name", first.alias("first"),
        F.posexplode("walked").alias("pos", "entry"),
    )
    name = F.when(F.array_contains("first", F.col("entry")), F.col("actor1_name")).otherwise(F.col("actor2_name"))
    return _keyed(rows.withColumn("key", name).withColumn("hit", (F.col("pos") + 1).cast("int")), "hit")


def watchlist_exact(events: DataFrame, patterns: list[str]) -> DataFrame:
    """One weight-one row per actor name that equals a watchlist entry.

    Repeated entries match once; empty names never match; no exclusion.
    """
    names = sorted({p for p in patterns if p})
    rows = _slots(events, ["actor1_name", "actor2_name"])
    matched = rows.where(F.col("value").isin(*names)) if names else rows.where(F.lit(False))
    return _keyed(matched.withColumn("key", F.col("value")).withColumn("weight", F.lit(1)), "slot")
