"""Queries with a full SQL statement of their result, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from viewtally.plans import guard, maintenance, posts

CASES = [
    ("read_hits", guard.read_hits, guard.READ_HITS_SQL),
    ("clean_hits", guard.clean_hits, guard.CLEAN_HITS_SQL),
    ("counts_for_posts", posts.counts_for_posts, posts.COUNTS_FOR_POSTS_SQL),
    ("override_counters", posts.override_counters, posts.OVERRIDE_COUNTERS_SQL),
    ("search_posts", posts.search_posts, posts.SEARCH_POSTS_SQL),
    ("rollup_not_found", maintenance.rollup_not_found, maintenance.ROLLUP_NOT_FOUND_SQL),
    ("not_found_totals", maintenance.not_found_totals, maintenance.NOT_FOUND_TOTALS_SQL),
    ("top_not_found", maintenance.top_not_found, maintenance.TOP_NOT_FOUND_SQL),
]
TABLES = ["hits", "posts", "counters", "counter_edits", "not_found_hits"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, fn, sql):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got_df = fn(spark, d)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
