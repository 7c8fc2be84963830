"""Written outputs: one at a known path, replaced as a whole, with earlier results still readable."""

from __future__ import annotations

import shutil

import pytest

from lexitrend.plans import event_queries, text_queries
from lexitrend.sources import publish

JOBS = {"weekly_top5_countries": event_queries, "word_cooccurrence_lists": text_queries, "write_typed_events": event_queries}


@pytest.mark.parametrize("name", JOBS)
def test_a_rerun_replaces_the_output_and_leaves_earlier_rows_readable(spark, tiny, scratch, name):
    tables = f"{scratch}/tables"
    shutil.copytree(tiny, tables)
    job = getattr(JOBS[name], name)
    read = spark.read.parquet if name == "write_typed_events" else spark.read.text
    path = publish.path_of(spark, name, tables)
    first = job(spark, tables)
    count, lines = first.count(), read(path).count()
    second = job(spark, tables)
    assert read(path).count() == lines > 0
    assert first.count() == second.count() == count
    if name == "write_typed_events":
        assert read(path).exceptAll(second).isEmpty() and lines == count


def test_a_failed_run_leaves_the_output_as_it_was(spark, scratch):
    path = f"{scratch}/out"
    publish.replace(spark, path, spark.range(3).write.parquet)

    def fail(new: str) -> None:
        spark.range(5).write.parquet(new)
        raise OSError("disk gone")

    with pytest.raises(OSError, match="disk gone"):
        publish.replace(spark, path, fail)
    assert spark.read.parquet(path).count() == 3
