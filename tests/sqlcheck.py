"""Compare a Spark result with a DuckDB statement over the same landed tables."""

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("feed_records", "vendor_frames", "schedule_ticks", "listing_snapshots", "company_profiles",
          "exchange_venues", "symbol_lists")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, con, sql):
    """Raise AssertionError with a sample when the two results differ as multisets."""
    cols = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns {names} != {cols}"
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"first difference: spark {g} duckdb {w}"
