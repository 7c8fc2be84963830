"""Fixed schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inferring it) keeps column types stable
across files and lets Spark prune columns and push filters into the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw lines of news-event export files: the file a line came in, its 1-based
# line number and the line itself (tab-separated fields).
EVENT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# One row per landed event file with the time it arrived.
EVENT_DROP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Lines of books: the corpus of the text jobs.
TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Ordered list of names to look for in actor names.
WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
    ]
)

# Whole documents, split into lines by the document corpus job.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "event_lines": EVENT_LINE_SCHEMA,
    "event_drops": EVENT_DROP_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
