"""Each job equals its DuckDB statement over the same tables.

Every ``NAME_SQL`` constant beside a job ``name`` in the plans modules is run
in DuckDB over views named like the tables, and compared row for row (as a
multiset) with the job's result. The small scale and the odd tables (NULLs,
repeated rows and repeated keys) are both checked.
"""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest

from lexitrend.plans import event_queries, text_queries

TABLES = ["event_lines", "event_drops", "text_lines", "watchlist", "documents"]
# Jobs too slow for DuckDB's pairwise self-join on the odd tables' long lines.
HEAVY = {"document_top_cooccurring_words"}


def _jobs():
    for mod in (text_queries, event_queries):
        for const in dir(mod):
            m = re.fullmatch(r"([A-Z0-9_]+)_SQL", const)
            if m and hasattr(mod, m.group(1).lower()):
                yield mod, m.group(1).lower(), getattr(mod, const)


JOBS = sorted(_jobs(), key=lambda j: j[1])


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        # the two engines add doubles up in different orders
        return float(f"{v:.9g}")
    return v


def _spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = str(data_dir / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return request.param, folder, con


@pytest.mark.parametrize("mod,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_equals_sql(spark, tables, mod, name, sql):
    which, folder, con = tables
    if which == "odd" and name in HEAVY:
        pytest.skip("DuckDB self-join too slow on the odd tables")
    df = getattr(mod, name)(spark, folder)
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    assert _spark_rows(df) == want
