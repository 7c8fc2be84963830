"""Raw event lines -> typed event rows, with a reject reason for bad lines.

The line is lower-cased and split once; every typed column is a positional
field of that split. The split passes through a one-element explode, which
keeps Spark from moving filters on parsed columns below it and splitting again
for each. Repeated lines are kept: each raw row gives one output
row. Rejected rows keep their key and reason but have NULL typed columns, so
one pass serves the typed table, the quarantine and the per-file summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.functions import event_fields as ef

TYPED_COLUMNS = ["event_time", *ef.EVENT_FIELDS, "mentions"]
# Column order of the typed event table.
EVENT_COLUMNS = [
    "file_name",
    "line_no",
    "event_time",
    "actor1_code",
    "actor1_name",
    "actor1_country",
    "actor2_code",
    "actor2_name",
    "actor2_country",
    "event_code",
    "root_code",
    "mentions",
    "place_name",
    "place_country",
]


def parse_events(lines: DataFrame, *more: str) -> DataFrame:
    """Typed columns plus ``reject_reason`` for every raw line.

    ``lines`` needs ``file_name``, ``line_no`` and ``value``. ``more`` names
    fields that are not columns of the event table.
    """
    split = lines.select(
        "file_name",
        "line_no",
        "value",
        F.explode_outer(F.array(ef.split_fields(F.col("value")))).alias("_f"),
    ).withColumn("_d", ef.event_date(F.col("_f")))
    reason = ef.reject_reason(F.col("value"), F.col("_f"), F.col("_d"))
    split = split.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    typed = {
        "event_time": F.when(ok, ef.utc_midnight(F.col("_d"))),
        **{name: F.when(ok, ef.field(F.col("_f"), idx)) for name, idx in ef.EVENT_FIELDS.items()},
        "mentions": F.when(ok, ef.mentions(F.col("_f"))),
    }
    return split.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in [*EVENT_COLUMNS, *more]],
        "reject_reason",
        "value",
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """One row per raw line: the typed columns and ``reject_reason``."""
    return parse_events(lines).drop("value")


def valid_events(lines: DataFrame, *more: str) -> DataFrame:
    """Typed rows of the lines that parse, with the fields named in ``more``; repeats kept."""
    return parse_events(lines, *more).where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS, *more)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, unchanged, with the reason."""
    return (
        parse_events(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("file_name", "line_no", "value", "reject_reason")
    )


def reject_summary(lines: DataFrame) -> DataFrame:
    """Lines per file and outcome (``valid`` or a reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ef.VALID))
    return (
        parse_events(lines)
        .groupBy("file_name", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
