"""Each job with reference SQL, compared row for row with DuckDB over the same snapshot."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from contentmill.plans import catalog
from contentmill.plans.sql import available, load_sql

SNAPSHOTS = ["sf0.01", "sf0.001"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("name", available())
def test_matches_sql(spark, data_dir, snapshot, name):
    folder = os.path.join(data_dir, snapshot)
    df = getattr(catalog, name)(spark, folder)
    got = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    cur = duck(folder).execute(load_sql(name))
    assert [d[0] for d in cur.description] == df.columns
    want = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)
    assert got == want
