"""Raw text event files: the folder source, the digest's reports and the stream of distinct events."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lexitrend.plans import event_queries
from lexitrend.sources import sinks
from lexitrend.streaming import jobs


def event(event_id: str, day: str = "20240105") -> str:
    """A line made up for the tests, with one country and an event code."""
    fields = [""] * 58
    fields[0], fields[1], fields[7], fields[26], fields[31] = event_id, day, "AAA", "190", "3"
    return "\t".join(fields)


def test_text_folder_missing_empty_and_mixed_line_ends(spark, scratch):
    with pytest.raises(AnalysisException):
        event_queries.weekly_digest(spark, f"{scratch}/none")
    folder = Path(scratch) / "in"
    folder.mkdir()
    assert event_queries.weekly_digest(spark, str(folder)).count() == 0
    (folder / "a.txt").write_bytes(f"{event('1')}\r\n{event('2')}\rno event\n\n{event('3', '20240230')}".encode())
    rows = event_queries.weekly_digest(spark, str(folder)).collect()
    assert {(r.report, r.key, r.total) for r in rows} == {
        ("country", "aaa", 2), ("event_code", "190", 2), ("state_actor", "NO-STATE", 4), ("violent_actor", "NO-VIOLENT", 4)
    }


def test_report_is_one_file_with_a_line_for_each_week(spark, scratch):
    folder = Path(scratch)
    (folder / "in").mkdir()
    (folder / "in" / "a.txt").write_text("\n".join([event("1"), event("2", "20240112"), event("3")]))
    rows = event_queries.weekly_digest(spark, str(folder / "in")).where("report = 'country'")
    for _ in range(2):
        sinks.write_window_report(rows, str(folder / "out"))
    (report,) = (folder / "out").glob("part-*")
    assert report.read_text().splitlines() == ["(2024_1_4/2024_1_11,[(aaa,2)])", "(2024_1_11/2024_1_18,[(aaa,1)])"]


def test_repeats_in_later_files_are_left_out_after_a_restart(spark, scratch):
    folder = Path(scratch)
    (folder / "in").mkdir()
    for i, lines in enumerate([[event("1"), event("1"), event("a")], [event("1"), event("A"), event("2") + " "], [event("2")]]):
        (folder / "in" / f"{i}.txt").write_text("\n".join(lines))
        jobs.start_distinct_events(spark, str(folder / "in"), f"{scratch}/table", f"{scratch}/state").awaitTermination()
    got = [r.event_id for r in spark.read.parquet(f"{scratch}/table").collect()]
    assert sorted(got) == ["1", "2", "2", "a", "a"]
