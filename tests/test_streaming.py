"""Streaming jobs against the batch jobs over the same rows, across micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from viewtally.plans.ingest import open_rollups, refresh_tables, run_ingest
from viewtally.plans.maintenance import rollup_not_found
from viewtally.plans.site_tables import SiteTables
from viewtally.sources.schemas import HITS
from viewtally.streaming.hit_stream import run_hit_stream
from viewtally.streaming.not_found_stream import run_not_found_stream


def _split(src: str, dest: str, order: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in ``order`` (its arrival order)."""
    table = pq.read_table(src).sort_by([(order, "ascending")])
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


TABLES = ["verdicts", "block_events", "views", "referrers", "geo", "visitors", "sessions", "counters"]


def assert_same_tables(found, want):
    for name in TABLES:
        a, b = (sorted(map(str, getattr(r, name).collect())) for r in (found, want))
        assert a == b, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hit_stream_equals_batch_across_restart(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(work, "incoming")
    files = _split(os.path.join(small_dir, "hits.parquet"), os.path.join(work, "all"), "logged_at", 6)
    os.makedirs(staged)
    root = "file://" + os.path.join(work, "state")
    # First run sees half the files, two per micro-batch; the second run resumes.
    for p in files[:3]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    run_hit_stream(spark, staged, small_dir, root, files_per_batch=2)
    for p in files[3:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    found = run_hit_stream(spark, staged, small_dir, root, files_per_batch=1)
    assert found.tables.version >= 4
    assert_same_tables(found, run_ingest(spark, small_dir))


def test_files_in_any_order_and_replayed_batches_change_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The newest hits arrive first, so the rest come months late.
    files = _split(os.path.join(small_dir, "hits.parquet"), os.path.join(work, "all"), "logged_at", 3)
    tables = run_ingest(spark, small_dir, hits=spark.read.schema(HITS).parquet(files[2])).tables
    for file in (files[0], files[1], files[0]):
        changed = refresh_tables(tables, small_dir, hits=spark.read.schema(HITS).parquet(file))
    assert changed.count() == 0 and tables.version == 3
    assert_same_tables(open_rollups(SiteTables(spark, tables.root)), run_ingest(spark, small_dir))


def test_not_found_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(os.path.join(small_dir, "not_found_hits.parquet"), os.path.join(work, "in"), "request_id", 4)
    table = run_not_found_stream(spark, os.path.join(work, "in"), os.path.join(work, "state"), files_per_batch=1)
    got = sorted(table.read().collect())
    want = sorted(rollup_not_found(spark, small_dir).collect())
    assert got == want
