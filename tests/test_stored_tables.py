"""Jobs that change stored tables: what they write is read back."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from viewtally.plans import guard, maintenance, posts, traffic
from viewtally.plans.ingest import run_ingest, use_store
from viewtally.sources.hits import parse_body
from viewtally.sources.ip_ranges import parse_ranges


def test_corrected_counters_are_written(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edits = posts.override_counters(spark, odd_dir, out)
    stored = {r.post_id: r.lifetime_views for r in spark.read.parquet(os.path.join(out, "counters")).collect()}
    last = {}
    order = {r.edit_id: (r.ts, r.edit_id) for r in posts.read_table(spark, odd_dir, "counter_edits").collect()}
    for r in sorted(edits.collect(), key=lambda r: order[r.edit_id]):
        last[r.post_id] = r.new_count
    assert last and all(stored[post] == count for post, count in last.items())


def test_broken_links_merge_into_the_stored_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = maintenance.rollup_not_found(spark, small_dir, out_dir=out).agg(F.sum("hits")).first()[0]
    again = maintenance.rollup_not_found(spark, small_dir, out_dir=out).agg(F.sum("hits")).first()[0]
    twice = maintenance.rollup_not_found(spark, small_dir, out_dir=out, batch_id="next").agg(F.sum("hits")).first()[0]
    assert (again, twice) == (once, 2 * once)


def test_ranges_and_rejects_are_written(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = guard.load_ip_ranges(spark, small_dir, out)
    assert table.count() == spark.read.parquet(os.path.join(out, "ip_ranges")).count() > 0
    rejected = spark.read.parquet(os.path.join(out, "ip_ranges_rejected"))
    assert rejected.where("reject_reason is null").count() == 0


def test_range_fields_lose_all_white_space_at_their_ends(spark):
    raw = spark.createDataFrame([("\t192.0.2.0", "192.0.2.9\r", " de\r\n")], "range_start string, range_end string, country_code string")
    row = parse_ranges(raw).first()
    assert (row.reject_reason, row.country_code) == (None, "DE")


def test_reports_read_an_earlier_store(spark, small_dir):
    out = run_ingest(spark, small_dir).path
    # A folder without tables: the report can only come from the store.
    elsewhere = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    use_store(spark, elsewhere, out)
    assert traffic.total_views(spark, elsewhere).collect() == traffic.total_views(spark, small_dir).collect()


def test_last_of_repeated_members_counts(spark):
    # Bodies made up for the test.
    bodies = [('{"referrer":"a","referrer":"b"}',), ('{"referrer":"a"} more',)]
    rows = parse_body(spark.createDataFrame(bodies, "body string")).collect()
    assert [(r.body_json, r.body_referrer) for r in rows] == [(True, "b"), (False, None)]
