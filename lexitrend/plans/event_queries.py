"""Event jobs over raw news-event export lines.

Each public function takes ``(spark, tables_dir)``: it reads the landed event
lines (``event_lines``), and where needed the file list (``event_drops``)
and the ``watchlist``, from that folder, and returns the job's result. Jobs
that write a report or table also replace it at a fixed path (see
:mod:`lexitrend.sources.publish`).

The weekly reports follow one plan: parse -> extract ``(event_time, key,
weight)`` -> per-week totals (one shuffle with a map-side partial sum) ->
per-week ranking (a second, small shuffle of at most k rows per week and map
task) -> optional share filters -> one report line per week.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend import session
from lexitrend.functions import event_fields as ef
from lexitrend.operators import approx, extract, parse, reports, weekly
from lexitrend.sources import events as event_sources
from lexitrend.sources import publish, sinks
from lexitrend.sources.tables import read_table

TOP5 = reports.TOP5
TOP10 = reports.TOP10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed raw line, read with the fixed raw-line schema."""
    session.pin_utc(spark)
    return event_sources.read_event_files(spark, f"{tables_dir.rstrip('/')}/event_lines.parquet")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid lines."""
    return parse.valid_events(_lines(spark, tables_dir))


def _patterns(spark: SparkSession, tables_dir: str) -> list[str]:
    return extract.watchlist_patterns(read_table(spark, tables_dir, "watchlist"))


def _publish_table(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as a Parquet table and return them.

    They are not read back from the table, which the next run moves away.
    """
    publish.replace(spark, publish.path_of(spark, name, tables_dir), rows.write.parquet)
    return rows


# ---------------------------------------------------------------- sources and parsing


def union_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of every listed event file, repeats kept, with the file's arrival time."""
    return event_sources.union_event_files(_lines(spark, tables_dir), read_table(spark, tables_dir, "event_drops"))


def parse_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line as a typed event row, with the reason it was rejected if it was."""
    return parse.parsed_lines(_lines(spark, tables_dir))


def event_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be parsed, also put in a quarantine folder."""
    return _publish_table(spark, tables_dir, "event_line_rejects", parse.rejected_lines(_lines(spark, tables_dir)))


def event_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per event file and outcome: valid or the reject reason."""
    return parse.reject_summary(_lines(spark, tables_dir))


def write_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines landed as a typed event table; a rerun replaces it."""
    return _publish_table(spark, tables_dir, "write_typed_events", _events(spark, tables_dir))


# ---------------------------------------------------------------- keyed rows


def violent_place_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violent events with a known place as (time, place, mentions-or-1) rows."""
    return extract.violent_places(_events(spark, tables_dir))


def watchlist_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist substring hits in actor names, at most two per event, weighted by mentions."""
    return extract.watchlist_mentions_by_name(_events(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def state_actor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both actors of every event as STATE or NO-STATE rows."""
    return extract.state_actors(_events(spark, tables_dir))


def country_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty country code of actor 1, actor 2 and the action place."""
    return extract.country_mentions(_events(spark, tables_dir))


def event_code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event keyed by its event code."""
    return extract.event_codes(_events(spark, tables_dir))


def watchlist_exact_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actors whose whole name equals a watchlist entry."""
    return extract.watchlist_exact(_events(spark, tables_dir), _patterns(spark, tables_dir))


def violent_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violent events under the key VIOLENT."""
    return extract.violent_events(_events(spark, tables_dir))


def protest_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protest events under the key PROTEST."""
    return extract.protest_events(_events(spark, tables_dir))


def violent_actor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both actors of every event as VIOLENT or NO-VIOLENT rows by actor code."""
    return extract.violent_actors(_events(spark, tables_dir))


# ---------------------------------------------------------------- weekly totals


def event_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks holding valid events, with their report label and event count."""
    return weekly.week_labels(_events(spark, tables_dir))


def _place_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.window_totals(extract.violent_places(_events(spark, tables_dir)))


def weekly_violent_place_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of violent events per place and week."""
    return _place_totals(spark, tables_dir)


def weekly_intense_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place-weeks whose mean mentions per violent event is above ten thirds."""
    return weekly.intense_keys(_place_totals(spark, tables_dir))


def weekly_top10_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ten places with most violent-event mentions."""
    return weekly.window_top_k(_place_totals(spark, tables_dir), TOP10)


def weekly_peak_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's single place with most violent-event mentions, if positive."""
    return weekly.window_peak(_place_totals(spark, tables_dir))


def _leader_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.window_totals(watchlist_mentions(spark, tables_dir))


def weekly_leader_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per watchlist-matched actor name and week."""
    return _leader_totals(spark, tables_dir)


def weekly_top5_leaders_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's five watchlist-matched names with most mentions, no share filter."""
    return weekly.window_top_k(_leader_totals(spark, tables_dir), TOP5)


def weekly_leader_share_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watchlist-matched name's mentions and their share of all such mentions of the week."""
    return weekly.shares_of_week(_leader_totals(spark, tables_dir))


def weekly_place_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of violent events per week and country of the place."""
    return weekly.window_totals(extract.violent_place_countries(_events(spark, tables_dir)))


def weekly_country_pair_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly events from one country towards another and the share that is conflict."""
    return reports.country_pair_conflict(parse.valid_events(_lines(spark, tables_dir), "quad_class"))


def weekly_hotspot_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five actors most mentioned in the violent events at each weekly hotspot."""
    return reports.hotspot_actors(_events(spark, tables_dir))


def weekly_place_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ten places whose violent-event mentions rose most above their four weeks before."""
    return weekly.surges(_place_totals(spark, tables_dir), TOP10)


def weekly_report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each week's events had arrived a given number of days after the week ended."""
    return reports.completeness(_events(spark, tables_dir), read_table(spark, tables_dir, "event_drops"))


def violence_around_protests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By country, the violence at protest places in the seven days before and after each protest."""
    return reports.violence_around(_events(spark, tables_dir))


def weekly_headline_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that stand out most in the headlines of each week's article addresses."""
    return reports.headline_words(parse.valid_events(_lines(spark, tables_dir), "url"))


# ---------------------------------------------------------------- written reports


def _report(spark: SparkSession, tables_dir: str, name: str, ranked: DataFrame) -> DataFrame:
    """Store the ranked rows, publish the one-file text report made from them, return them."""
    stored = sinks.write_table(ranked, session.run_dir(spark, name))
    publish.replace(spark, publish.path_of(spark, name, tables_dir), lambda new: sinks.write_window_report(stored, new))
    return stored


def top_keys_report(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    extractor: Callable[[DataFrame], DataFrame],
    k: int = TOP5,
) -> DataFrame:
    """Weekly top-k of any extractor's keys, stored and written as a report."""
    return _report(spark, tables_dir, name, reports.weekly_top_keys(_events(spark, tables_dir), extractor, k))


def weekly_state_actor_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of state versus non-state actor appearances."""
    return top_keys_report(spark, tables_dir, "weekly_state_actor_top5", extract.state_actors)


def weekly_top5_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of the five most named country codes."""
    return top_keys_report(spark, tables_dir, "weekly_top5_countries", extract.country_mentions)


def weekly_top5_event_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of the five most frequent event codes."""
    return top_keys_report(spark, tables_dir, "weekly_top5_event_codes", extract.event_codes)


def weekly_top5_watchlist_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of the five most frequent actor names equal to a watchlist entry."""
    patterns = _patterns(spark, tables_dir)
    return top_keys_report(
        spark, tables_dir, "weekly_top5_watchlist_exact", lambda ev: extract.watchlist_exact(ev, patterns)
    )


def weekly_violent_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly count of violent events as a one-key report."""
    return top_keys_report(spark, tables_dir, "weekly_violent_event_counts", extract.violent_events)


def weekly_protest_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly count of protest events as a one-key report."""
    return top_keys_report(spark, tables_dir, "weekly_protest_event_counts", extract.protest_events)


def weekly_violent_actor_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of violent versus other actors by actor code."""
    return top_keys_report(spark, tables_dir, "weekly_violent_actor_top5", extract.violent_actors)


trending_leaders = reports.trending_leaders
violence_hotspots = reports.violence_hotspots


def weekly_trending_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of the most-mentioned watchlist actors above five percent."""
    return _report(spark, tables_dir, "weekly_trending_leaders", trending_leaders(_leader_totals(spark, tables_dir)))


def weekly_violence_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly report of places dominating coverage of violent events."""
    return _report(spark, tables_dir, "weekly_violence_hotspots", violence_hotspots(_place_totals(spark, tables_dir)))


def weekly_digest(spark: SparkSession, text_dir: str, output: str | None = None) -> DataFrame:
    """The weekly top fives of countries, event codes and actors from a folder of raw text files.

    Each report is also published as one text file with a line for each week, in
    a folder of its own in ``output``; the default is the job's fixed path.
    """
    session.pin_utc(spark)
    events = parse.valid_events(event_sources.read_event_text(spark, text_dir))
    stored = sinks.write_table(reports.weekly_digest(events), session.run_dir(spark, "weekly_digest"))

    def write(new: str) -> None:
        for report in ("country", "event_code", "state_actor", "violent_actor"):
            sinks.write_window_report(stored.where(F.col("report") == report), f"{new}/{report}")

    publish.replace(spark, output or publish.path_of(spark, "weekly_digest", text_dir), write)
    return stored


# ---------------------------------------------------------------- DuckDB statements


def _parsed_sql() -> str:
    typed = ",\n".join(
        f"  CASE WHEN reject_reason IS NULL THEN f[{idx + 1}] END AS {name}" for name, idx in ef.EVENT_FIELDS.items()
    )
    return f"""
WITH raw AS (
  SELECT row_number() OVER () AS rid, file_name, line_no, value, string_split(lower(value), chr(9)) AS f
  FROM event_lines
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(f[2], '[0-9]{{8}}') THEN try_strptime(f[2], '%Y%m%d') END AS d FROM raw
), judged AS (
  SELECT *, CASE WHEN NOT contains(value, chr(9)) THEN 'blank' WHEN len(f) < {ef.MIN_FIELDS} THEN 'short_row'
                 WHEN d IS NULL THEN 'bad_date' END AS reject_reason
  FROM dated
)
SELECT rid, file_name, line_no, value,
  CASE WHEN reject_reason IS NULL THEN d END AS event_time,
{typed},
  CASE WHEN reject_reason IS NULL AND regexp_full_match(f[{ef.MENTIONS_FIELD + 1}], '[+-]?[0-9]+')
       THEN try_cast(f[{ef.MENTIONS_FIELD + 1}] AS INTEGER) END AS mentions,
  reject_reason
FROM judged
"""


_PARSED = f"({_parsed_sql()}) AS parsed"
_VALID_ROWS = f"(SELECT * FROM {_PARSED} WHERE reject_reason IS NULL)"
_VALID = f"{_VALID_ROWS} AS valid"
_VIOLENT = "('17', '18', '19', '20')"


def _slots_sql(columns: list[str], key_expr: str, where: str = "TRUE") -> str:
    parts = [
        f"SELECT file_name, line_no, {i + 1} AS slot, event_time, {c} AS value FROM {_VALID}" for i, c in enumerate(columns)
    ]
    union = " UNION ALL ".join(parts)
    return f"""SELECT file_name, line_no, CAST(slot AS INTEGER) AS slot, event_time, {key_expr} AS key,
       CAST(1 AS BIGINT) AS weight FROM ({union}) AS s WHERE {where}"""


_TYPED_COLUMNS = ", ".join(parse.EVENT_COLUMNS)

PARSE_EVENT_LINES_SQL = f"SELECT {_TYPED_COLUMNS}, reject_reason FROM {_PARSED}"
WRITE_TYPED_EVENTS_SQL = f"SELECT {_TYPED_COLUMNS} FROM {_VALID}"
EVENT_LINE_REJECTS_SQL = f"SELECT file_name, line_no, value, reject_reason FROM {_PARSED} WHERE reject_reason IS NOT NULL"
EVENT_REJECT_SUMMARY_SQL = f"""SELECT file_name, coalesce(reject_reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS lines
FROM {_PARSED} GROUP BY 1, 2"""
UNION_EVENT_FILES_SQL = """SELECT l.file_name, d.arrived_at, l.line_no, l.value
FROM event_lines AS l JOIN event_drops AS d ON l.file_name = d.file_name"""

VIOLENT_PLACE_WEIGHTS_SQL = f"""SELECT file_name, line_no, event_time, place_name AS key,
       CAST(coalesce(mentions, 1) AS BIGINT) AS weight
FROM {_VALID} WHERE root_code IN {_VIOLENT} AND place_name <> ''"""
STATE_ACTOR_ROWS_SQL = _slots_sql(
    ["actor1_code", "actor2_code"],
    "CASE WHEN contains(value, 'gov') OR contains(value, 'jud') OR contains(value, 'uis') THEN 'STATE' ELSE 'NO-STATE' END",
)
VIOLENT_ACTOR_ROWS_SQL = _slots_sql(
    ["actor1_code", "actor2_code"], "CASE WHEN value IN ('reb', 'sep', 'ins') THEN 'VIOLENT' ELSE 'NO-VIOLENT' END"
)
COUNTRY_MENTIONS_SQL = _slots_sql(["actor1_country", "actor2_country", "place_country"], "value", "value <> ''")
WATCHLIST_EXACT_ACTORS_SQL = _slots_sql(
    ["actor1_name", "actor2_name"], "value", "value <> '' AND value IN (SELECT pattern FROM watchlist)"
)
EVENT_CODE_ROWS_SQL = f"SELECT file_name, line_no, event_time, event_code AS key, CAST(1 AS BIGINT) AS weight FROM {_VALID}"
VIOLENT_EVENT_ROWS_SQL = f"""SELECT file_name, line_no, event_time, 'VIOLENT' AS key, CAST(1 AS BIGINT) AS weight
FROM {_VALID} WHERE root_code IN {_VIOLENT}"""
PROTEST_EVENT_ROWS_SQL = f"""SELECT file_name, line_no, event_time, 'PROTEST' AS key, CAST(1 AS BIGINT) AS weight
FROM {_VALID} WHERE root_code = '14'"""
WATCHLIST_MENTIONS_SQL = f"""
WITH m AS (
  SELECT v.rid, v.file_name, v.line_no, v.event_time, v.mentions, w.position,
    CASE WHEN v.actor1_name <> '' AND NOT contains(v.actor1_name, 'for') AND contains(v.actor1_name, w.pattern)
           THEN v.actor1_name
         WHEN v.actor2_name <> '' AND NOT contains(v.actor2_name, 'for') AND contains(v.actor2_name, w.pattern)
           THEN v.actor2_name END AS key
  FROM {_VALID_ROWS} AS v CROSS JOIN (SELECT * FROM watchlist WHERE pattern <> '') AS w
  WHERE v.mentions IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY position) AS hit FROM m WHERE key IS NOT NULL
)
SELECT file_name, line_no, CAST(hit AS INTEGER) AS hit, event_time, key, CAST(mentions AS BIGINT) AS weight
FROM h WHERE hit <= 2
"""


def _totals_sql(keyed_sql: str) -> str:
    return f"""SELECT window_start, window_start + INTERVAL 7 days AS window_end, key,
       CAST(sum(weight) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS n
FROM (SELECT time_bucket(INTERVAL 7 days, event_time, TIMESTAMP '1970-01-01') AS window_start, key, weight
      FROM ({keyed_sql}) AS k) AS b
GROUP BY window_start, key"""


def _top_sql(totals_sql: str, k: int) -> str:
    return f"""SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, key, total FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY total DESC, key) AS rank FROM ({totals_sql}) AS t
) AS r WHERE rank <= {k}"""


def _share_sql(top_sql: str, num: int, den: int, extra: str = "TRUE") -> str:
    return f"""SELECT window_start, window_end, rank, key, total FROM (
  SELECT *, sum(total) OVER (PARTITION BY window_start) AS s FROM ({top_sql}) AS t
) AS x WHERE total * {den} > s * {num} AND {extra}"""


_PLACE_TOTALS = _totals_sql(VIOLENT_PLACE_WEIGHTS_SQL)
_LEADER_TOTALS = _totals_sql(WATCHLIST_MENTIONS_SQL)
_DAY = "concat(year({0}), '_', month({0}), '_', day({0}))"

EVENT_WEEK_LABELS_SQL = f"""SELECT window_start, window_start + INTERVAL 7 days AS window_end,
  concat({_DAY.format('window_start')}, '/', {_DAY.format('(window_start + INTERVAL 7 days)')}) AS label,
  CAST(count(*) AS BIGINT) AS events
FROM (SELECT time_bucket(INTERVAL 7 days, event_time, TIMESTAMP '1970-01-01') AS window_start FROM {_VALID}) AS b
GROUP BY window_start"""
WEEKLY_VIOLENT_PLACE_TOTALS_SQL = _PLACE_TOTALS
WEEKLY_INTENSE_PLACES_SQL = f"SELECT * FROM ({_PLACE_TOTALS}) AS t WHERE 3 * total > 10 * n"
WEEKLY_TOP10_PLACES_SQL = _top_sql(_PLACE_TOTALS, 10)
WEEKLY_PEAK_PLACE_SQL = f"SELECT window_start, window_end, key, total FROM ({_top_sql(_PLACE_TOTALS, 1)}) AS p WHERE total > 0"
WEEKLY_LEADER_TOTALS_SQL = _LEADER_TOTALS
WEEKLY_TOP5_LEADERS_UNFILTERED_SQL = _top_sql(_LEADER_TOTALS, 5)
WEEKLY_TRENDING_LEADERS_SQL = _share_sql(_top_sql(_LEADER_TOTALS, 5), 1, 20)
WEEKLY_VIOLENCE_HOTSPOTS_SQL = _share_sql(
    _top_sql(WEEKLY_INTENSE_PLACES_SQL, 10), 1, 10, "total > 100 AND s > 100"
)
WEEKLY_STATE_ACTOR_TOP5_SQL = _top_sql(_totals_sql(STATE_ACTOR_ROWS_SQL), 5)
WEEKLY_TOP5_COUNTRIES_SQL = _top_sql(_totals_sql(COUNTRY_MENTIONS_SQL), 5)
WEEKLY_TOP5_EVENT_CODES_SQL = _top_sql(_totals_sql(EVENT_CODE_ROWS_SQL), 5)
WEEKLY_TOP5_WATCHLIST_EXACT_SQL = _top_sql(_totals_sql(WATCHLIST_EXACT_ACTORS_SQL), 5)
WEEKLY_VIOLENT_EVENT_COUNTS_SQL = _top_sql(_totals_sql(VIOLENT_EVENT_ROWS_SQL), 5)
WEEKLY_PROTEST_EVENT_COUNTS_SQL = _top_sql(_totals_sql(PROTEST_EVENT_ROWS_SQL), 5)
WEEKLY_VIOLENT_ACTOR_TOP5_SQL = _top_sql(_totals_sql(VIOLENT_ACTOR_ROWS_SQL), 5)

WEEKLY_LEADER_SHARE_OF_WEEK_SQL = f"""SELECT window_start, window_end, key, total,
  total::DOUBLE / nullif(sum(total) OVER (PARTITION BY window_start), 0)::DOUBLE AS share FROM ({_LEADER_TOTALS}) AS t"""
WEEKLY_PLACE_COUNTRY_TOTALS_SQL = _totals_sql(f"""SELECT event_time, place_country AS key, coalesce(mentions, 1) AS weight
FROM {_VALID} WHERE root_code IN {_VIOLENT} AND place_name <> '' AND place_country <> ''""")
WEEKLY_COUNTRY_PAIR_CONFLICT_SQL = f"""
SELECT window_start, window_start + INTERVAL 7 days AS window_end, source, target, count(*) AS events,
  count(*) FILTER (quad_class IN ('3', '4')) AS conflict_events,
  (count(*) FILTER (quad_class IN ('3', '4')))::DOUBLE / count(*) AS conflict_share
FROM (SELECT *, time_bucket(INTERVAL 7 days, event_time, TIMESTAMP '1970-01-01') AS window_start,
        actor1_country AS source, actor2_country AS target
      FROM {_VALID} WHERE actor1_country <> '' AND actor2_country <> '' AND actor1_country <> actor2_country) AS b
GROUP BY window_start, source, target"""
WEEKLY_HOTSPOT_ACTORS_SQL = f"""
WITH named AS (
  SELECT time_bucket(INTERVAL 7 days, event_time, TIMESTAMP '1970-01-01') AS window_start, place_name AS place,
    coalesce(mentions, 1) AS weight, unnest([actor1_name, actor2_name]) AS actor
  FROM {_VALID} WHERE root_code IN {_VIOLENT}
), summed AS (
  SELECT window_start, place, actor, CAST(sum(weight) AS BIGINT) AS mentions FROM named WHERE actor <> '' GROUP BY ALL
), ranked AS (
  SELECT h.window_start, h.window_end, place, h.total AS place_total,
    CAST(row_number() OVER (PARTITION BY h.window_start, place ORDER BY mentions DESC, actor) AS INTEGER) AS rank, actor, mentions
  FROM summed JOIN ({WEEKLY_VIOLENCE_HOTSPOTS_SQL}) AS h ON h.window_start = summed.window_start AND h.key = place
)
SELECT * FROM ranked WHERE rank <= 5"""
WEEKLY_PLACE_SURGES_SQL = f"""
WITH t AS ({_PLACE_TOTALS}), baselines AS (
  SELECT t.window_start, t.window_end, t.key, t.total, coalesce(sum(b.total), 0)::DOUBLE / 4 AS baseline
  FROM t LEFT JOIN t AS b ON b.key = t.key AND b.window_start < t.window_start
    AND b.window_start >= t.window_start - INTERVAL 28 days
  GROUP BY ALL
), rises AS (
  SELECT *, total - baseline AS rise FROM baselines
), ranked AS (
  SELECT window_start, window_end,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, key) AS INTEGER) AS rank, key, total, baseline, rise
  FROM rises WHERE rise > 0 AND window_start >= (SELECT min(window_start) FROM t) + INTERVAL 28 days
)
SELECT * FROM ranked WHERE rank <= 10"""


WEEKLY_REPORT_COMPLETENESS_SQL = f"""
WITH a AS (
  SELECT time_bucket(INTERVAL 7 days, v.event_time, TIMESTAMP '1970-01-01') AS window_start, d.arrived_at
  FROM {_VALID_ROWS} AS v JOIN event_drops AS d ON v.file_name = d.file_name
), l AS (
  SELECT window_start, window_start + INTERVAL 7 days AS window_end,
    greatest(0, ceil((epoch_us(arrived_at) - epoch_us(window_start + INTERVAL 7 days)) / 86400000000)) AS delay FROM a
), c AS (SELECT window_start, window_end, CAST(delay AS INTEGER) AS delay_days, count(*) AS events FROM l GROUP BY ALL)
SELECT *, sum(events) OVER (PARTITION BY window_start ORDER BY delay_days)
          / sum(events) OVER (PARTITION BY window_start)::DOUBLE AS known_share FROM c"""
VIOLENCE_AROUND_PROTESTS_SQL = f"""
WITH e AS (SELECT event_time::DATE AS day, place_name, place_country, root_code FROM {_VALID} WHERE place_name <> ''),
p AS (SELECT row_number() OVER () AS id, * FROM e WHERE root_code = '14'),
v AS (SELECT place_name, day, count(*) AS n FROM e WHERE root_code IN {_VIOLENT} GROUP BY ALL),
m AS (SELECT p.id, p.place_country AS country,
        coalesce(sum(n) FILTER (v.day BETWEEN p.day - 7 AND p.day - 1), 0) AS before,
        coalesce(sum(n) FILTER (v.day BETWEEN p.day + 1 AND p.day + 7), 0) AS after
      FROM p LEFT JOIN v ON p.place_name = v.place_name GROUP BY ALL)
SELECT country, count(*) AS protests, CAST(sum(before) AS BIGINT) AS violent_before, CAST(sum(after) AS BIGINT) AS violent_after,
  CASE WHEN sum(before) <> 0 THEN sum(after) / sum(before)::DOUBLE END AS change FROM m GROUP BY 1"""
WEEKLY_HEADLINE_WORDS_SQL = f"""
WITH a AS (SELECT DISTINCT time_bucket(INTERVAL 7 days, event_time, TIMESTAMP '1970-01-01') AS w, url FROM {_VALID} WHERE url IS NOT NULL),
x AS (SELECT w, unnest(list_distinct(regexp_extract_all(regexp_extract(regexp_extract(url, '^[^?#]*'), '[^/]*$'), '\\p{{L}}+'))) AS word FROM a),
n AS (SELECT w, word, count(*) AS n FROM x GROUP BY ALL),
m AS (SELECT n.*, r.r::DOUBLE AS r, sum(n) OVER (PARTITION BY word)::DOUBLE AS c, (SELECT count(*) FROM a)::DOUBLE AS t
      FROM n JOIN (SELECT w, count(*) AS r FROM a GROUP BY w) AS r ON n.w = r.w),
e AS (SELECT w, word, n, unnest([{{'o': n::DOUBLE, 'e': r * c / t}}, {{'o': r - n, 'e': r * (t - c) / t}},
        {{'o': c - n, 'e': (t - r) * c / t}}, {{'o': t - r - c + n, 'e': (t - r) * (t - c) / t}}]) AS x FROM m WHERE n * t > r * c),
g AS (SELECT w, word, n, 2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) AS g2 FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY round(g2, 6) DESC, word) AS rank FROM g)
SELECT w AS window_start, w + INTERVAL 7 days AS window_end, CAST(rank AS INTEGER) AS rank, word, n, g2 FROM k WHERE rank <= 10"""


def approx_weekly_top10_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ten places with most violent-event mentions, in a fixed amount of memory per week."""
    places = extract.violent_places(_events(spark, tables_dir)).select("event_time", "key", "weight")
    return approx.weekly_top_by_cells(sinks.write_table(places, session.run_dir(spark, "place-weights")), TOP10)
