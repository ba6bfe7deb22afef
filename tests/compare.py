"""Compare a Spark result with a DuckDB reference statement, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("scrape_runs", "listing_rows", "page_snapshots", "tracked_categories",
          "brand_list", "alert_rules", "staples_basket")


def duckdb_rows(sql: str, base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _split(row):
    """(exact part, float part) of a normalised row."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def diff_rows(got_rows, want_rows):
    """Rows missing from and extra in ``got``; floats compared with tolerance."""
    def groups(rows):
        out = {}
        for r in rows:
            exact, floats = _split(tuple(_norm(v) for v in r))
            out.setdefault(exact, []).append(floats)
        return out
    got, want = groups(got_rows), groups(want_rows)
    missing, extra = [], []
    for key in set(got) | set(want):
        g = sorted(got.get(key, []))
        w = sorted(want.get(key, []))
        unmatched = []
        for floats in w:
            for i, cand in enumerate(g):
                if _close(floats, cand):
                    del g[i]
                    break
            else:
                unmatched.append(floats)
        missing += [(key, f) for f in unmatched]
        extra += [(key, f) for f in g]
    return missing, extra


def assert_same(df, sql: str, base: str):
    cols, expected = duckdb_rows(sql, base)
    assert list(df.columns) == list(cols), (df.columns, cols)
    missing, extra = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not missing and not extra, (
        f"{len(missing)} missing, e.g. {missing[:3]}; "
        f"{len(extra)} extra, e.g. {extra[:3]}")
