"""Streams equal batch across restarts and late rows; merges equal a full recompute.

Event lines below are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexitrend.operators import extract, parse, weekly
from lexitrend.plans import merge
from lexitrend.sources import week_store
from lexitrend.streaming import jobs
from lexitrend.sources.tables import EVENT_LINE_SCHEMA


def _line(day: str, place: str, mentions: int, root: str = "19") -> str:
    f = [""] * 58
    f[0], f[1], f[28], f[31], f[50] = "1", day, root, str(mentions), place
    return "\t".join(f)


# Four files of (date, place, mentions), landing in this order; the last is late.
FILES = [
    ("f1", [("20240104", "a", 5), ("20240105", "b", 3)]),
    ("f2", [("20240112", "a", 2)]),
    ("f3", [("20240120", "b", 4)]),
    ("f4", [("20240106", "b", 10)]),
]


def _file_df(spark, name, rows):
    data = [(name, i + 1, _line(d, p, m)) for i, (d, p, m) in enumerate(rows)]
    return spark.createDataFrame(data, EVENT_LINE_SCHEMA)


def _all_lines(spark):
    out = None
    for name, rows in FILES:
        df = _file_df(spark, name, rows)
        out = df if out is None else out.unionByName(df)
    return out


def _as_dicts(df):
    return sorted((r.window_start.day, r.key, r.total) for r in df.collect())


def test_running_totals_survive_restarts_and_count_late_rows(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ckpt"
    for seq, (name, rows) in enumerate(FILES):
        _file_df(spark, name, rows).write.parquet(f"{landing}/drop-{seq}")
        q = jobs.start_weekly_totals(spark, landing, extract.violent_places, out, ckpt)
        q.awaitTermination()
    got = merge.stored_totals(spark, out)
    want = weekly.window_totals(extract.violent_places(parse.valid_events(_all_lines(spark))))
    assert _as_dicts(got) == _as_dicts(want)
    assert {(d, k): t for d, k, t in _as_dicts(got)} == {(4, "a"): 5, (4, "b"): 13, (11, "a"): 2, (18, "b"): 4}
    rerun = jobs.start_weekly_totals(spark, landing, extract.violent_places, out, ckpt)
    rerun.awaitTermination()
    assert _as_dicts(merge.stored_totals(spark, out)) == _as_dicts(want)


def test_parsed_stream_appends_each_line_once(spark, scratch):
    landing = f"{scratch}/landing"
    bad = spark.createDataFrame([("f0", 1, "not a line")], EVENT_LINE_SCHEMA)
    bad.write.parquet(f"{landing}/drop-bad")
    for seq, (name, rows) in enumerate(FILES[:2]):
        _file_df(spark, name, rows).write.parquet(f"{landing}/drop-{seq}")
        for q in jobs.start_parsed_events(spark, landing, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c"):
            q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/t").count() == 3
    assert [r.reject_reason for r in spark.read.parquet(f"{scratch}/q").collect()] == ["blank"]


def test_chained_top_k_drops_rows_of_closed_weeks(spark, scratch):
    landing = f"{scratch}/landing"
    for seq, (name, rows) in enumerate(FILES):
        _file_df(spark, name, rows).write.parquet(f"{landing}/drop-{seq}")
        q = jobs.start_chained_top_k(
            spark, landing, extract.violent_places, 5, "0 seconds", f"{scratch}/out", f"{scratch}/ckpt"
        )
        q.awaitTermination()
    got = _as_dicts(spark.read.parquet(f"{scratch}/out"))
    assert got == [(4, "a", 5), (4, "b", 3), (11, "a", 2)]


def test_merge_equals_full_recompute_in_any_grouping(spark, scratch):
    lines = _all_lines(spark)
    drops = spark.createDataFrame(
        [(name, None) for name, _ in FILES] + [("empty", None)], "file_name string, arrived_at timestamp"
    )
    full = weekly.window_totals(extract.violent_places(parse.valid_events(lines)))
    for grouping in ([["f3"], ["f1", "f4"], ["f2", "empty"]], [["f1", "f2", "f3", "f4", "empty"]]):
        store = f"{scratch}/store-{len(grouping)}"
        seen: list[str] = []
        for group in grouping:
            seen += group
            merge.merge_new_drops(spark, lines, drops.where(F.col("file_name").isin(*seen)), store)
        merge.merge_new_drops(spark, lines, drops, store)
        got = merge.stored_totals(spark, store)
        assert sorted(got.collect()) == sorted(full.collect())
        versions = week_store.merged_files(spark, store).groupBy("file_name").count()
        assert versions.where("count > 1").isEmpty()


def test_failed_merge_leaves_the_store_as_before(spark, scratch):
    lines = _all_lines(spark)
    drops = spark.createDataFrame([("f1", None)], "file_name string, arrived_at timestamp")
    store = f"{scratch}/store"
    before = sorted(merge.merge_new_drops(spark, lines, drops, store).collect())
    failing = F.expr("raise_error('disk gone')").cast("string")
    broken = lines.withColumn("value", F.when(F.col("file_name") == "f2", failing).otherwise(F.col("value")))
    more = spark.createDataFrame([("f1", None), ("f2", None)], "file_name string, arrived_at timestamp")
    with pytest.raises(Exception, match="disk gone"):
        merge.merge_new_drops(spark, broken, more, store)
    assert sorted(merge.stored_totals(spark, store).collect()) == before
    assert [r.file_name for r in week_store.merged_files(spark, store).collect()] == ["f1"]


def _parts(store: str) -> dict[str, set[str]]:
    """The attempts that have rows of each week."""
    found: dict[str, set[str]] = {}
    for part in Path(store).glob("attempts/*/rows/week=*"):
        found.setdefault(part.name, set()).add(part.parts[-3])
    return found


def test_a_merge_rewrites_only_the_weeks_it_touches(spark, scratch):
    lines, store = _all_lines(spark), f"{scratch}/store"
    drop = lambda *names: spark.createDataFrame([(n,) for n in names], "file_name string")
    merge.merge_new_drops(spark, lines, drop("f1", "f2"), store)
    old = merge.stored_totals(spark, store)
    merge.merge_new_drops(spark, lines, drop("f4"), store)
    assert {week: len(attempts) for week, attempts in _parts(store).items()} == {"week=2024-01-04": 2, "week=2024-01-11": 1}
    # who read the table before still can
    assert _as_dicts(old) == [(4, "a", 5), (4, "b", 3), (11, "a", 2)]
    assert _as_dicts(merge.stored_totals(spark, store)) == [(4, "a", 5), (4, "b", 13), (11, "a", 2)]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    store = f"{scratch}/store"
    totals = lambda n: weekly.window_totals(extract.violent_places(parse.valid_events(_all_lines(spark).where(F.col("file_name").isin(*n)))))
    jobs.store_changes(totals(["f1", "f2"]), store)
    changed = totals(["f1", "f4"]).where("key = 'b'")
    for _ in range(2):
        jobs.store_changes(changed, store)
        assert _as_dicts(merge.stored_totals(spark, store)) == [(4, "a", 5), (4, "b", 13), (11, "a", 2)]


def test_a_streamed_report_has_a_line_for_each_week(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    top = lambda totals: weekly.window_top_k(totals, 1)
    for seq, (name, rows) in enumerate(FILES):
        _file_df(spark, name, rows).write.parquet(f"{landing}/drop-{seq}")
        jobs.start_weekly_report(spark, landing, extract.violent_places, top, out, f"{scratch}/ckpt").awaitTermination()
    assert _as_dicts(jobs.ranked_weeks(spark, out)) == [(4, "b", 13), (11, "a", 2), (18, "b", 4)]
    assert [r.value for r in spark.read.text(f"{out}/report").collect()] == [
        "(2024_1_4/2024_1_11,[(b,13)])", "(2024_1_11/2024_1_18,[(a,2)])", "(2024_1_18/2024_1_25,[(b,4)])",
    ]
    assert len(_parts(f"{out}/totals")["week=2024-01-11"]) == 1
