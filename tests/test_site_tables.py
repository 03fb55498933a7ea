"""Tables stored by day: what a report reads, what a purge leaves, and what is never stored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtally.functions.timecols import lit_ts
from viewtally.plans import guard, maintenance, rolling, traffic
from viewtally.plans.common import in_days
from viewtally.plans.ingest import ingested, refresh_store
from viewtally.plans.site_tables import DAY, SiteTables


def test_a_report_on_one_day_reads_that_day(spark, small_dir):
    r = ingested(spark, small_dir)
    one = in_days(r.views, "2026-06-24", "2026-06-24")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all("date=2026-06-24/" in f for f in files)


def test_stored_hits_have_each_hash_once(spark, tmp_path):
    rows = [(1, "0a" * 32, "0a" * 32), (2, "0b" * 32, ""), (3, "", "")]
    hits = spark.createDataFrame(rows, "hit_id long, ip_hash string, visitor_hash string").withColumn("date", F.lit(dt.date(2026, 6, 1)))
    tables = SiteTables(spark, str(tmp_path))
    tables.write("hits", hits)
    files = spark.read.parquet(str(tmp_path / "hits"))
    assert {r.hit_id: r.visitor_hash for r in files.collect()} == {1: None, 2: "", 3: None}
    assert sorted(tuple(r) for r in tables.read("hits").select("hit_id", "ip_hash", "visitor_hash").collect()) == rows


def test_no_stored_table_has_an_address(spark, small_dir):
    tables = ingested(spark, small_dir).tables
    addresses = {r.client_ip for r in guard.resolve_client_ip(spark, small_dir).collect()} - {""}
    for name in set(tables.days) - {"ip_ranges", "ip_ranges_rejected"}:
        rows = tables.read(name)
        for column, kind in rows.dtypes:
            assert kind != "binary", (name, column)
            if kind == "string":
                assert not addresses & {r[0] for r in rows.select(column).distinct().collect()}, (name, column)


def test_refresh_reports_changed_hours_only(spark, odd_dir):
    changed = refresh_store(spark, odd_dir).collect()
    before = spark.createDataFrame(changed).agg(F.sum(F.col("new_views") - F.col("old_views"))).first()[0]
    cut = lit_ts(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    late = ingested(spark, odd_dir).verdicts.where("admitted").where(F.col("ts") >= cut).count()
    assert changed and all(r.old_views != r.new_views for r in changed) and before >= late > 0


def test_a_purge_reaches_reports_that_open_the_store_afterwards(spark, small_dir):
    figures = {r.figure: (r.before_purge, r.after_purge) for r in maintenance.purge_store(spark, small_dir).collect()}
    assert all(after <= before for before, after in figures.values())
    assert figures["visitor_rows"][1] < figures["visitor_rows"][0]
    assert figures["not_found_pairs"][1] == figures["not_found_hits"][1] == 0 < figures["not_found_hits"][0]
    assert len(set(figures["week_visitors"])) == len(set(figures["views"])) == 1
    # Reports outside the purge still read what they did.
    assert traffic.visitor_table_stats(spark, small_dir).first()["rows"] == figures["visitor_rows"][0]
    tables = ingested(spark, small_dir).tables.fork("twice")
    assert maintenance.purge(tables, "visitors").first().deleted > 0 == maintenance.purge(tables, "visitors").first().deleted
    assert SiteTables(spark, tables.root, "twice").days["visitors"] == tables.days["visitors"]


def test_versions_are_published_once(spark, small_dir):
    first, second = (SiteTables(spark, ingested(spark, small_dir).tables.root, "race") for _ in range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert set(DAY.values()) == {"date", "day"}


def test_site_clock_across_both_changes(spark):
    # Sydney: 02:00 comes twice on 5 April 2026 and never on 4 October.
    hits = [("2026-04-04 15:30", "a", "x"), ("2026-04-04 16:30", "a", "x"), ("2026-04-04 13:30", "b", "y"),
            ("2026-10-03 15:59", "", "z"), ("2026-10-03 16:00", "", "z"), ("2026-04-05 14:00", "b", "x")]
    rows = [(dt.datetime.fromisoformat(t + "+00:00"), 1, visitor, session) for t, visitor, session in hits]
    admitted = spark.createDataFrame(rows, "ts timestamp, post_id long, visitor_hash string, session_id string")
    found = [tuple(r) for r in rolling.daily_on_site_clock(admitted, "Australia/Sydney").orderBy("day").collect()]
    assert found == [(dt.date(2026, 4, 5), 3, 1, 2, 2, 2, 2), (dt.date(2026, 4, 6), 1, 1, 1, 0, 0, 1), (dt.date(2026, 10, 4), 2, 1, 0, 1, 1, 1)]
