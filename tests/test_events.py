"""Event parsing, extractors, weekly windows and thresholds on rows built here.

All event lines, names and places below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitrend.operators import extract, parse, weekly
from lexitrend.plans import event_queries

UTC = dt.timezone.utc


def raw_line(**fields) -> str:
    """A 58-field tab-separated line, empty except for the given positions."""
    f = [""] * 58
    base = {0: "1", 1: "20240104", 6: "OBAMA", 28: "19", 31: "7", 50: "Aleppo, Syria", 57: "x"}
    base.update({int(k[1:]): v for k, v in fields.items()})
    for k, v in base.items():
        f[k] = v
    return "\t".join(f)


def lines_df(spark, values, file_name="f1"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_parse_reasons_and_mentions(spark):
    values = [
        raw_line(),
        raw_line(f31=""),
        raw_line(f31="7.0"),
        raw_line(f31=" 7"),
        raw_line(f31="+12"),
        raw_line(f31="99999999999"),
        "no tab at all",
        "\t".join(["a"] * 10),
        raw_line(f1="x"),
        raw_line(f1="20240230"),
        raw_line(f1=" 20240104"),
        raw_line(f1="2024-01-04"),
        raw_line() + "\textra",
    ]
    got = {r.line_no: r for r in parse.parsed_lines(lines_df(spark, values)).collect()}
    assert got[1].reject_reason is None and got[1].mentions == 7 and got[1].place_name == "aleppo, syria"
    assert [got[i].mentions for i in (2, 3, 4, 5, 6)] == [None, None, None, 12, None]
    assert [got[i].reject_reason for i in (7, 8, 9, 10, 11, 12)] == [
        "blank", "short_row", "bad_date", "bad_date", "bad_date", "bad_date",
    ]
    assert got[9].event_time is None and got[9].actor1_name is None
    assert got[13].reject_reason is None


def test_event_time_is_utc_midnight(spark):
    df = parse.valid_events(lines_df(spark, [raw_line(f1="20240104")]))
    secs = df.select(F.unix_seconds("event_time").alias("s")).first().s
    assert secs == int(dt.datetime(2024, 1, 4, tzinfo=UTC).timestamp())


def test_violent_places_weights(spark):
    values = [raw_line(), raw_line(f28="14"), raw_line(f50=""), raw_line(f31=""), raw_line()]
    got = extract.violent_places(parse.valid_events(lines_df(spark, values))).collect()
    assert sorted((r.line_no, r.key, r.weight) for r in got) == [
        (1, "aleppo, syria", 7), (4, "aleppo, syria", 1), (5, "aleppo, syria", 7),
    ]


# Names and list are made up for the test: an entry twice, and one that is part of other names.
WATCHLIST = ["orvane", "orvane", "quillis", "tessandu", "lum", "brekko", "dor", "vashti", "ebbin", "maroun"]
ACTOR_PAIRS = [
    ("odo maroun", "brekko", ["brekko", "odo maroun"], ["brekko"]),
    ("count orvane", "vashti", ["count orvane", "count orvane"], ["vashti"]),
    ("lumtessandu", "", ["lumtessandu", "lumtessandu"], []),
    ("melidoria", "police", ["melidoria"], []),
    ("task force vashti", "quillis", ["quillis"], ["quillis"]),
    ("task force vashti", "vashti", ["vashti"], ["vashti"]),
    ("maroun", "ida maroun", ["maroun"], ["maroun"]),
    ("army", "school", [], []),
]


def test_watchlist_walk_and_exact(spark):
    values = [raw_line(f6=a1, f16=a2) for a1, a2, _, _ in ACTOR_PAIRS]
    events = parse.valid_events(lines_df(spark, values))
    listed = spark.createDataFrame(list(enumerate(WATCHLIST, 1)), "position int, pattern string")
    hits = extract.watchlist_mentions(events, WATCHLIST).collect()
    assert sorted(extract.watchlist_mentions_by_name(events, listed).collect()) == sorted(hits)
    exact = extract.watchlist_exact(events, WATCHLIST).collect()
    for i, (_, _, want_hits, want_exact) in enumerate(ACTOR_PAIRS, start=1):
        assert [r.key for r in sorted((r for r in hits if r.line_no == i), key=lambda r: r.hit)] == want_hits
        assert sorted(r.key for r in exact if r.line_no == i) == sorted(want_exact)
    assert all(r.weight == 7 for r in hits)


def test_watchlist_skips_null_mentions_and_empty_patterns(spark):
    events = parse.valid_events(lines_df(spark, [raw_line(f6="maroun", f31="x"), raw_line(f6="maroun")]))
    hits = extract.watchlist_mentions(events, ["", "maroun"]).collect()
    assert [(r.line_no, r.hit, r.key) for r in hits] == [(2, 1, "maroun")]
    listed = spark.createDataFrame([(1, ""), (2, "maroun"), (3, None)], "position int, pattern string")
    assert extract.watchlist_mentions_by_name(events, listed).collect() == hits
    assert extract.watchlist_mentions_by_name(events, listed.where("false")).count() == 0


def test_actor_classes(spark):
    values = [raw_line(f5="usagov", f15=""), raw_line(f5="reb", f15="syrreb"), raw_line(f5="frajud", f15="uis")]
    events = parse.valid_events(lines_df(spark, values))
    state = [r.key for r in extract.state_actors(events).collect()]
    violent = [r.key for r in extract.violent_actors(events).collect()]
    assert sorted(state).count("STATE") == 3 and sorted(state).count("NO-STATE") == 3
    assert violent.count("VIOLENT") == 1 and violent.count("NO-VIOLENT") == 5


def test_country_mentions_keep_repeats(spark):
    events = parse.valid_events(lines_df(spark, [raw_line(f7="usa", f17="usa", f51=""), raw_line()]))
    got = sorted((r.line_no, r.slot, r.key) for r in extract.country_mentions(events).collect())
    assert got == [(1, 1, "usa"), (1, 2, "usa")]


def keyed_df(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(d).replace(tzinfo=UTC), k, w) for d, k, w in rows],
        "event_time timestamp, key string, weight long",
    )


@pytest.mark.parametrize(
    "day,label",
    [("2024-01-03", "2023_12_28/2024_1_4"), ("2024-01-04", "2024_1_4/2024_1_11"), ("2024-01-10", "2024_1_4/2024_1_11"),
     ("2024-01-11", "2024_1_11/2024_1_18")],
)
def test_week_labels(spark, day, label):
    got = weekly.week_labels(keyed_df(spark, [(day, "a", 1)])).first()
    assert got.label == label


def _week(spark, totals):
    return keyed_df(spark, [("2024-01-05", f"k{i:02d}", t) for i, t in enumerate(totals)])


def _keep(df):
    return sorted((r.total for r in df.collect()), reverse=True)


def test_mean_gate(spark):
    rows = [("2024-01-05", "a", 3), ("2024-01-05", "a", 3), ("2024-01-05", "a", 4),
            ("2024-01-05", "b", 3), ("2024-01-05", "b", 4), ("2024-01-05", "b", 4)]
    kept = weekly.intense_keys(weekly.window_totals(keyed_df(spark, rows))).collect()
    assert [r.key for r in kept] == ["b"]


@pytest.mark.parametrize(
    "totals,want",
    [([500, 300, 101, 99], [500, 300, 101]), ([1800, 200], [1800]), ([100, 50], [])],
)
def test_hotspot_thresholds(spark, totals, want):
    totals_df = weekly.window_totals(_week(spark, totals))
    assert _keep(event_queries.violence_hotspots(totals_df)) == want


def test_exact_top_ten(spark):
    totals_df = weekly.window_totals(_week(spark, [100, 90, 80, 70, 60, 1, 2, 3, 4, 5, 50]))
    assert _keep(weekly.window_top_k(totals_df, 10)) == [100, 90, 80, 70, 60, 50, 5, 4, 3, 2]


@pytest.mark.parametrize(
    "totals,want",
    [([50, 25, 14, 6, 5], [50, 25, 14, 6]), ([40, 30, 14, 10, 6, 5, 5, 5, 5], [40, 30, 14, 10, 6])],
)
def test_leader_share(spark, totals, want):
    got = event_queries.trending_leaders(weekly.window_totals(_week(spark, totals)))
    assert _keep(got) == want


def test_peak_needs_positive_total(spark):
    totals = weekly.window_totals(keyed_df(spark, [("2024-01-05", "a", 0), ("2024-01-12", "b", 3)]))
    assert [(r.key, r.total) for r in weekly.window_peak(totals).collect()] == [("b", 3)]


def test_report_line_format(spark):
    ranked = weekly.window_top_k(weekly.window_totals(keyed_df(spark, [("2024-01-05", "b", 2), ("2024-01-05", "a", 5)])), 5)
    line = weekly.report_line(weekly.window_report(ranked)).first().value
    assert line == "(2024_1_4/2024_1_11,[(a,5), (b,2)])"


def test_fields_end_at_the_end_of_the_text_and_no_year_is_zero(spark):
    rows = parse.parsed_lines(lines_df(spark, [raw_line(f31="7\n"), raw_line(f31="7\r"), raw_line(f1="00000101"), raw_line()])).collect()
    assert [(r.mentions, r.reject_reason) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (None, None), (None, None), (None, "bad_date"), (7, None),
    ]


def test_a_written_result_outlives_the_next_run(spark, tiny, data_dir):
    first = event_queries.weekly_top5_countries(spark, tiny)
    before = sorted(first.collect())
    event_queries.weekly_top5_countries(spark, str(data_dir / "odd"))
    event_queries.weekly_top5_countries(spark, tiny)
    assert before and sorted(first.collect()) == before
