"""Structured Streaming versions of the event jobs.

Event files land in a folder as Parquet files with the fixed raw-line schema
(one sub-folder per landing). Each job reads that folder as a stream of new
files, keeps its progress and state in a checkpoint folder, and survives a
stop and restart: Spark replays nothing already committed and loses nothing
not yet committed.

* :func:`start_parsed_events` appends valid typed rows to a table and rejected
  lines to a quarantine, through two exactly-once file sinks.
* :func:`start_distinct_events` appends each different line of raw text files
  once, however often later files repeat it.
* :func:`start_weekly_totals` keeps running ``(week, key)`` totals in state
  with no watermark, so rows for old weeks that arrive late still count. Each
  trigger replaces the weeks that it touches in a stored table.
* :func:`start_weekly_report` does the same, ranks those weeks and replaces the
  one-file text report.
* :func:`start_chained_top_k` is for unbounded input: a watermark closes
  weeks, each closed week's top keys are emitted once (append mode) and rows
  for weeks already closed are dropped.

Every ``start_*`` function returns the running :class:`StreamingQuery`; pass
``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitrend import session
from lexitrend.functions import weeks
from lexitrend.operators import parse, weekly
from lexitrend.plans import merge
from lexitrend.sources import publish, sinks, week_store
from lexitrend.sources.events import text_lines
from lexitrend.sources.tables import EVENT_LINE_SCHEMA

Extractor = Callable[[DataFrame], DataFrame]
Ranker = Callable[[DataFrame], DataFrame]
RANKED_SCHEMA = "window_start timestamp, window_end timestamp, rank int, key string, total long"


def event_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of files landing under ``landing/*``, as a stream."""
    reader = spark.readStream.schema(EVENT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing.rstrip("/") + "/*")


def stream_events(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of the valid lines of files landing under ``landing``, as a stream."""
    return parse.valid_events(event_line_stream(spark, landing, max_files_per_trigger))


def stream_window_totals(keyed: DataFrame) -> DataFrame:
    """Running (week, key) totals of a keyed stream; no watermark, so no row is ever late.

    Run it in ``update`` mode to get the totals that changed, or in ``complete``
    mode to get all. The state keeps one row per (week, key).
    """
    return weekly.window_totals(keyed)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_parsed_events(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append valid typed rows to ``table`` and rejected lines to ``quarantine``.

    Two queries with their own checkpoints read the same landing folder; each
    writes through Spark's file sink, whose commit log makes every batch
    visible exactly once. Read the outputs with ``spark.read.parquet``.
    """
    parsed = parse.parse_events(event_line_stream(spark, landing, max_files_per_trigger))
    valid = parsed.where(F.col("reject_reason").isNull()).select(*parse.EVENT_COLUMNS)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "value", "reject_reason"
    )
    started = []
    for df, path, name in ((valid, table, "events"), (rejects, quarantine, "rejects")):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .outputMode("append")
        )
        started.append(_trigger(writer, available_now, interval).start())
    return started


# Typed columns of the table of distinct events.
DISTINCT_EVENT_COLUMNS = [
    "event_id",
    "event_time",
    "actor1_code",
    "actor1_name",
    "actor2_code",
    "actor2_name",
    "event_code",
    "root_code",
    "mentions",
    "place_name",
    "place_country",
]


def distinct_events(lines: DataFrame) -> DataFrame:
    """One typed row for each different valid line, compared as it stands.

    On a stream the state keeps a digest of every line seen, as a repeat may
    arrive at any time. It grows with the distinct lines: keep it on disk by
    choosing the RocksDB provider for ``spark.sql.streaming.stateStore.providerClass``.
    """
    valid = parse.parse_events(lines, "event_id").where(F.col("reject_reason").isNull())
    digest = F.sha2(F.col("value").cast("binary"), 256)
    return valid.withColumn("digest", digest).dropDuplicates(["digest"]).select(*DISTINCT_EVENT_COLUMNS)


def start_distinct_events(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the distinct events of the text files landing under ``landing`` to ``table``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        distinct_events(text_lines(reader.text(landing)))
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def _changed_totals(
    spark: SparkSession, landing: str, extractor: Extractor, max_files_per_trigger: int | None
) -> DataFrame:
    lines = event_line_stream(spark, landing, max_files_per_trigger)
    return stream_window_totals(extractor(parse.valid_events(lines)))


def store_changes(changed: DataFrame, store: str) -> list[str]:
    """Put changed ``(week, key)`` totals into a store by week; returns the weeks that they touch.

    The totals are those of all rows so far, so a batch that Spark repeats after
    a failure changes nothing more.
    """
    spark = changed.sparkSession
    changed = sinks.write_table(changed, session.run_dir(spark, "changed-totals"))
    weeks = merge.touched_weeks(changed)
    if weeks:
        known = week_store.read(spark, store, merge.TOTALS_SCHEMA, weeks)
        others = known.join(changed.select("window_start", "key"), ["window_start", "key"], "left_anti")
        week_store.replace_weeks(spark, store, weeks, others.select(*changed.columns).unionByName(changed))
    return weeks


def start_weekly_totals(
    spark: SparkSession,
    landing: str,
    extractor: Extractor,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running weekly totals in ``store``; each trigger rewrites only the weeks that it touches.

    Read them with :func:`lexitrend.plans.merge.stored_totals`. The state holds
    one row per (week, key).
    """
    writer = (
        _changed_totals(spark, landing, extractor, max_files_per_trigger)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: store_changes(batch, store) and None)
    )
    return _trigger(writer, available_now, interval).start()


def start_weekly_report(
    spark: SparkSession,
    landing: str,
    extractor: Extractor,
    ranker: Ranker,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running weekly totals; after each trigger rank the touched weeks and replace the report.

    ``ranker`` maps the complete totals of some weeks to ranked rows
    ``(window_start, window_end, rank, key, total)``. Totals and ranked rows are
    stored by week in ``output/totals`` and ``output/ranked`` (see
    :func:`ranked_weeks`). The text report, one line per week, is at
    ``output/report``.
    """
    base = output.rstrip("/")

    def publish_report(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        weeks = store_changes(batch, f"{base}/totals")
        if weeks or not week_store.version(own, f"{base}/ranked"):
            totals = week_store.read(own, f"{base}/totals", merge.TOTALS_SCHEMA, weeks)
            week_store.replace_weeks(own, f"{base}/ranked", weeks, ranker(totals))
        publish.replace(own, f"{base}/report", lambda new: sinks.write_window_report(ranked_weeks(own, base), new))

    writer = (
        _changed_totals(spark, landing, extractor, max_files_per_trigger)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_report)
    )
    return _trigger(writer, available_now, interval).start()


def ranked_weeks(spark: SparkSession, output: str) -> DataFrame:
    """The ranked rows of a report that :func:`start_weekly_report` keeps in ``output``."""
    return week_store.read(spark, f"{output.rstrip('/')}/ranked", RANKED_SCHEMA)


def closed_week_totals(keyed: DataFrame, watermark: str, duration: str = weeks.WEEK) -> DataFrame:
    """Totals of a keyed stream for weeks that the watermark has passed, each week once.

    Run it in ``append`` mode: a week's keys all come in the batch that closes
    it, and rows for closed weeks are dropped.
    """
    return weekly.window_totals(keyed.withWatermark("event_time", watermark), duration)


def start_chained_top_k(
    spark: SparkSession,
    landing: str,
    extractor: Extractor,
    k: int,
    watermark: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit each closed week's top k keys to ``output`` once.

    The weeks that a batch closes are ranked like any table and written to the
    batch's own part of ``output``, which a repeated batch replaces. Read them
    with ``spark.read.parquet(output)``.
    """
    keyed = extractor(stream_events(spark, landing, max_files_per_trigger))

    def rank(batch: DataFrame, batch_id: int) -> None:
        weekly.window_top_k(batch, k).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    writer = (
        closed_week_totals(keyed, watermark)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(rank)
    )
    return _trigger(writer, available_now, interval).start()
