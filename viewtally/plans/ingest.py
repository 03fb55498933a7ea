"""The batch ingest job: raw hit log in, verdicts, rollups and counters out.

Plan, with its shuffles:

1. parse the body, clean referrer and session id, resolve and hash the client
   address, row by row; gates that need no history: a join to narrow post columns;
2. dedup fold, shuffled by (browser, post); it also drops redelivered rows. Its
   result is the first copy that is written: short columns, and no address;
3. countries of distinct addresses: a bucketed range join;
4. throttle and ban fold with unblock commands; only hits that count for their
   address are shuffled by it, and meet its country there when no CDN header names
   one; verdicts go straight into the files by day;
5. rollups, one grouped aggregate each, stored by day and published together.

``ingested`` memoises one run per session and source folder, so every
report reads the stored rollups instead of re-running the folds.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.timecols import lit_ts, to_instant, utc_date
from viewtally.operators import addresses, admission, folds, geo, rollups
from viewtally.plans import store
from viewtally.plans.site_tables import SiteTables
from viewtally.sources import schemas
from viewtally.sources.hits import REPEATED_MEMBERS, parse_body, read_hit_log, with_clean_fields
from viewtally.sources.ip_ranges import validate_ranges
from viewtally.sources.tables import read_table

HIT_COLUMNS = [
    "hit_id", "ts", "post_id", "client_id", "body_bytes", "token_valid", "is_admin",
    "referrer", "session_id", "trusted", "client_ip", "client_bytes", "ip_hash", "visitor_hash",
    "hdr_country",
]

REQUEST_COLUMNS = ["hit_id", "ts", "date", "post_id", "client_id", "is_admin", "trusted", "hdr_country", "referrer", "session_id",
                   "ip_hash", "visitor_hash", "country_code", "own_reason"]

# Raw request fields the rules read; user_agent and logged_at are not needed.
RAW_COLUMNS = [
    "hit_id", "ts", "post_id", "client_id", "body", "header_referrer", "remote_addr", "cdn_client_ip",
    "forwarded_for", "real_ip", "cdn_country", "token_valid", "is_admin",
]


def prepare_hits(hits_raw: DataFrame, site: Site = DEFAULT_SITE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-local enrichment of raw hits: body members, cleaned fields, addresses and hashes."""
    parsed = with_clean_fields(parse_body(hits_raw), site)
    return addresses.with_addresses(parsed, site).select(*HIT_COLUMNS, *keep)


def throttle_gated(gated: DataFrame, unblocks: DataFrame | None, site: Site = DEFAULT_SITE, known: DataFrame | None = None) -> DataFrame:
    """Gated hits with their ``throttle`` verdict. Only hits that count for their address are shuffled by it.

    With the ``countries`` of addresses as ``known``, hits also get their address's ``found``.
    ``gated`` is read several times (hot-key count, segment spans, the fold),
    so pass a stored table.
    """
    counts = F.coalesce(
        F.col("reject_reason").isNull() & (F.length("ip_hash") > 0)
        & ~F.coalesce(F.col("is_admin"), F.lit(False)), F.lit(False))
    commands = None if unblocks is None else addresses.packed_commands(unblocks)
    hits = addresses.packed(folds.lags(gated, "viewing_since_us"))
    others = hits.where(~counts).withColumns({"accepted": F.lit(True), "busy_since_us": F.unix_micros("ts")})
    if known is not None:
        others = others.join(known, F.col("ip_hash") == F.col("hashed"), "left").drop("hashed")
    judged = folds.throttle(hits.where(counts), commands, site, countries=known)
    return folds.lags(addresses.unpacked(judged.unionByName(others, allowMissingColumns=True)), "viewing_since_us")


def with_country(judged: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Fill in missing countries: that of the CDN header, else the one ``found`` for the address, as the site's mode allows."""
    code = F.col("hdr_country") if site.geo_mode in ("auto", "cdn") else F.lit("")
    if "found" in judged.columns:
        code = F.when(code != "", code).otherwise(F.coalesce("found", F.lit("")))
    return judged.withColumn("country_code", F.coalesce("country_code", addresses.final_country(code)))


def finish_verdicts(verdicts: DataFrame) -> DataFrame:
    """Name the final reason of throttle verdict rows (reject_reason, accepted)."""
    reason = F.coalesce(F.col("reject_reason"), F.when(~F.col("accepted"), F.lit("throttled")))
    return verdicts.withColumn("_reason", reason).withColumnRenamed("reject_reason", "gate_reason") \
        .withColumnRenamed("_reason", "reject_reason").withColumn("admitted", F.col("reject_reason").isNull())


@dataclass(frozen=True)
class Rollups:
    """One version of a site's stored tables, lazily read."""

    tables: SiteTables
    verdicts: DataFrame
    block_events: DataFrame
    views: DataFrame
    referrers: DataFrame
    geo: DataFrame
    visitors: DataFrame
    sessions: DataFrame
    counters: DataFrame
    ranges: DataFrame

    @property
    def path(self) -> str:
        return self.tables.root


INGEST_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    # Many days with little data each are still written by all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    **REPEATED_MEMBERS,
}


# A day's rows are split once they are more than this, so that no single task has to take a day of many.
DAY_ROWS = 1_000_000


def _cut(rows: DataFrame, name: str) -> DataFrame:
    """A stored copy of rows with address hashes, which take little space in it."""
    return addresses.unpacked(store.cut(addresses.packed(rows), name))


def countries(hits_raw: DataFrame, ranges: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """``hashed, found``: countries of addresses by their hash, so that no address has to be stored.

    Addresses without a country are left out, and so are those whose every hit names its country.
    """
    asked = F.lit(True) if site.geo_mode == "database" else F.col("hdr_country") == ""
    # Not a filter: Spark would move it down and parse each address several times. Other hits end in one row without address.
    key, client_ip, client_bytes = (F.when(asked, c) for c in (F.unhex("ip_hash"), F.col("client_ip"), F.col("client_bytes")))
    found = addresses.with_addresses(hits_raw, site).groupBy(key.alias("ip_hash")).agg(
        F.first(client_ip).alias("client_ip"), F.first(client_bytes).alias("client_bytes"))
    return geo.geolocate(found, ranges, "client_ip", "client_bytes").where("country_code <> ''").select(
        F.unhex(addresses.salted_hash(F.col("client_ip"), site.salt)).alias("hashed"), F.col("country_code").alias("found"))


def _spread(hits_raw: DataFrame) -> DataFrame:
    """The raw columns that the rules read, in enough partitions for all cores."""
    cores = hits_raw.sparkSession.sparkContext.defaultParallelism
    return (hits_raw.repartition(cores) if hits_raw.rdd.getNumPartitions() < cores else hits_raw).select(*RAW_COLUMNS)


def new_requests(raw: DataFrame, posts: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Raw hits as short columns, hashes as in ``packed`` rows, with what rejects each whatever came before it.

    Countries are still missing. The rows are not stored: move or write them once.
    """
    # As ``packed`` rows, but without comparing hashes, which would have Spark parse each address several times.
    hits = prepare_hits(raw, site).withColumn("visitor_hash", addresses.visitor_hash(F.col("client_ip"), F.lit(None)))
    hits = addresses.in_bytes(hits.drop("client_ip", "client_bytes")).withColumn("kept", F.lit(True))
    # A copy of the few columns that count tells Spark how small they are: most sites' posts then reach the hits by broadcast.
    gates = store.cut(posts.select("post_id", "status", "post_type"), "posts")
    judged = admission.admit(hits, gates, site).withColumnRenamed("reject_reason", "own_reason")
    return judged.withColumns({"date": utc_date(F.col("ts")), "country_code": F.lit(None).cast("string")}).select(*REQUEST_COLUMNS)


def _since(stored: DataFrame, new: DataFrame, keys: list[str], gap_us: int, begun: str) -> DataFrame:
    """From when on each key of ``new`` must be judged again: ``keys, again_us``.

    That is its first new row or, when stored rows lead up to it without a pause
    of ``gap_us``, the beginning of their stretch, which is stored with each row.
    """
    t = F.unix_micros("ts")
    first = new.groupBy(*keys).agg(F.min(t).alias("first_us"))
    before = stored.join(first, keys).where((t < F.col("first_us")) & (t >= F.col("first_us") - gap_us)).groupBy(*keys).agg(
        F.max_by(begun, t).alias("begun_us"))
    return store.cut(first.join(before, keys, "left").select(*keys, F.coalesce("begun_us", "first_us").alias("again_us")), "again")


def _cleared(stored: DataFrame, commands: DataFrame, gap_us: int) -> DataFrame:
    """``ip_hash, ts`` of unblock commands, for each address that sent requests less than ``gap_us`` before one."""
    at = F.unix_micros("at")
    days = F.sequence(utc_date(F.timestamp_micros(F.unix_micros("ts") - gap_us)), utc_date(F.col("ts")))
    orders = commands.where("tier IN (1, 2)").select(F.col("ip_hash").alias("whose"), F.col("ts").alias("at"), F.explode(days).alias("date"))
    t = F.unix_micros("ts")
    met = stored.join(orders, "date").where((t < at) & (t >= at - gap_us) & (F.col("whose").isNull() | (F.col("whose") == F.col("ip_hash"))))
    return met.groupBy("ip_hash").agg(F.min("at").alias("ts"))


def _first_day(rows: DataFrame, us: str, gap_us: int = 0) -> str:
    day = rows.agg(F.min(utc_date(F.timestamp_micros(F.col(us) - gap_us)))).first()[0]
    return str(day or dt.date.max)


def judged_again(tables: SiteTables, name: str, new: DataFrame, keys: list[str], gap_us: int, begun: str) -> DataFrame:
    """The stored rows of a table on which new rows with the same keys can have an effect, or that have one on these."""
    start = _first_day(new.select(F.unix_micros("ts").alias("t")), "t", gap_us)
    since = _since(tables.read(name, tables.days_from(name, start)), new, keys, gap_us, begun)
    stored = tables.read(name, tables.days_from(name, _first_day(since, "again_us")))
    return stored.join(since, keys).where(F.unix_micros("ts") >= F.col("again_us"))


def add_hits(tables: SiteTables, hits_raw: DataFrame, posts: DataFrame, unblocks: DataFrame | None, counters: DataFrame,
             site: Site = DEFAULT_SITE, new_unblocks: DataFrame | None = None) -> list[str]:
    """Judge new hits and bring every table up to date; returns the days whose hits changed. Nothing is published yet.

    Hits may arrive in any order and more than once; those that are stored are
    left out. A late hit can change what later hits of its browser and its address
    met, so these are judged again from their last long pause on. The tables then
    equal those of one run over all hits. ``counters`` has the counts from before
    the log. Only days with changes are written, besides sessions and block events
    from the first such day on. ``new_unblocks`` are those of the ``unblocks`` that
    stored hits were judged without; the addresses they concern are judged again.
    """
    raw = _spread(hits_raw)
    new = new_requests(raw, posts, site)
    first = not tables.days.get("hits")
    dedup_us, reset_us = int(site.dedup_window_s * 1_000_000), folds.reset_us(site.throttle)
    if not first:
        held = [str(r[0]) for r in raw.select(utc_date(F.col("ts"))).distinct().collect()]
        new = new.join(tables.read("hits", held).select("hit_id"), "hit_id", "left_anti").select(*REQUEST_COLUMNS)
        new = addresses.unpacked(store.cut(new, "new-hits"))
    if (raw if first else new).isEmpty() and (first or new_unblocks is None or new_unblocks.isEmpty()):
        if first:
            tables.write("counters", rollups.lifetime_counters(counters, tables.read("views")))
        return []
    if not first:
        again = judged_again(tables, "hits", new, ["client_id", "post_id"], dedup_us, "viewing_since_us")
        new = addresses.packed(new.unionByName(again.select(*REQUEST_COLUMNS)))
    gated = folds.dedup_views(new, site)
    gated = gated.withColumn("gate_reason", F.when(~F.col("kept"), F.lit("duplicate")).otherwise(F.col("own_reason")))
    gated = addresses.unpacked(store.cut(gated, "gated"))
    requests = gated
    events = tables.read("block_events")
    if not first:
        counted = (F.col("ip_hash") != "") & ~F.coalesce("is_admin", F.lit(False))
        folds_hit = F.col("gate_reason").isNull() & counted
        touched = gated.where(counted).select("ip_hash", "ts")
        if new_unblocks is not None:
            start = _first_day(new_unblocks.select(F.unix_micros("ts").alias("t")), "t", reset_us)
            touched = store.cut(touched.unionByName(
                _cleared(tables.read("hits", tables.days_from("hits", start)).where(folds_hit), new_unblocks, reset_us)), "touched")
        start = _first_day(touched.select(F.unix_micros("ts").alias("t")), "t", reset_us)
        folded = tables.read("hits", tables.days_from("hits", start)).where(folds_hit)
        blocks = _since(folded, touched, ["ip_hash"], reset_us, "busy_since_us")
        start = _first_day(blocks, "again_us")
        seen = tables.read("hits", tables.days_from("hits", start)).join(blocks, "ip_hash").where(F.unix_micros("ts") >= F.col("again_us"))
        others = seen.where(F.col("gate_reason").isNull() & counted).join(gated.select("hit_id"), "hit_id", "left_anti")
        requests = _cut(gated.unionByName(others.select(*gated.columns)), "requests")
        blocks = blocks.withColumnRenamed("ip_hash", "judged")
        event_days = tables.days_from("block_events", start)
        events = tables.read("block_events", event_days).join(
            blocks, (F.col("ip_hash") == F.col("judged")) & (F.unix_micros("at") >= F.col("again_us")), "left_anti")
    days = [str(r[0]) for r in requests.select("date").distinct().collect()]
    if not days:
        return []
    known = store.cut(countries(raw, tables.read("ip_ranges"), site), "countries") if site.geo_mode in ("auto", "database") else None
    judged = throttle_gated(requests.withColumnRenamed("gate_reason", "reject_reason"), unblocks, site, known)
    verdicts = finish_verdicts(with_country(judged, site)).select(*schemas.JUDGED_HITS.names, *schemas.BLOCK_STARTS.names)
    if not first:
        rest = tables.read("hits", days).join(requests.select("hit_id"), "hit_id", "left_anti")
        verdicts = verdicts.unionByName(rest, allowMissingColumns=True)
    tables.write("hits", verdicts, days, ("ts",))
    # The files of these days tell which of the hits judged now start a block, so verdicts need no copy of their own.
    started = folds.block_starts(tables.read("hits", days, schemas.BLOCK_STARTS))
    tables.write("block_events", started.withColumn("date", utc_date(F.col("at"))).unionByName(events), [] if first else event_days)
    _roll_up(tables, days, counters, site)
    return days


def _roll_up(tables: SiteTables, days: list[str], counters: DataFrame, site: Site) -> None:
    """Build the rollups of the given days anew from their hits."""
    hits = tables.read("hits", days)
    admitted = rollups.with_buckets(hits.where("admitted"))
    # Few rows share a visitor, a referrer or an hour's country, so these rows are dealt by day as they are, and their groups need no other shuffle.
    busiest = hits.groupBy("date").count().agg(F.max("count")).first()[0] or 0
    deal = lambda rows, *keys: rows.withColumn("part", F.pmod(F.hash(*keys), F.lit(1 + busiest // DAY_ROWS))).repartition("day", "part")
    date = utc_date(F.col("hour")).alias("date")
    tables.write("views", rollups.rollup_views(admitted).select("*", date), days, ("hour",))
    tables.write("referrers", rollups.rollup_referrers(admitted, deal).select("*", date), days, ("hour",), dealt=True)
    tables.write("geo", rollups.rollup_geo(admitted if site.geo_mode != "disabled" else admitted.where("false"), deal).select("*", date), days, ("hour",), dealt=True)
    tables.write("visitors", rollups.rollup_visitors(admitted, deal), days, dealt=True)
    # A session counts on the first day it viewed a post: what began before the first changed day stays.
    later = tables.days_from("sessions", min(days))
    earlier = tables.read("sessions", set(tables.days.get("sessions", {})) - set(later))
    since = rollups.with_buckets(tables.read("hits", tables.days_from("hits", min(days))).where("admitted"))
    tables.write("sessions", rollups.rollup_sessions(since).join(earlier.select("session_id", "post_id"), ["session_id", "post_id"], "left_anti"), later)
    tables.write("counters", rollups.lifetime_counters(counters, tables.read("views")))


def add_ranges(tables: SiteTables, ranges_raw: DataFrame) -> None:
    """Store the usable address ranges, and the rejected ones beside them."""
    accepted, rejected = validate_ranges(ranges_raw)
    tables.write("ip_ranges", accepted)
    tables.write("ip_ranges_rejected", rejected)


def run_ingest(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE, out_dir: str | None = None,
               hits: DataFrame | None = None) -> Rollups:
    """Run the whole batch job over the hits of ``source_dir`` (or ``hits``) and store every table below ``out_dir``."""
    tables = SiteTables(spark, out_dir or store.new_store(spark, "site"))
    with store.job_conf(spark, **INGEST_CONF):
        add_ranges(tables, read_table(spark, source_dir, "ip_ranges"))
        _add(tables, source_dir, site, hits)
    return open_rollups(tables)


def _add(tables: SiteTables, source_dir: str, site: Site, hits: DataFrame | None) -> list[str]:
    read = lambda name: read_table(tables.spark, source_dir, name)
    days = add_hits(tables, read_hit_log(tables.spark, source_dir) if hits is None else hits, read("posts"), read("unblocks"), read("counters"), site)
    if days or not tables.version:
        tables.publish()
    return days


def refresh_tables(tables: SiteTables, source_dir: str, site: Site = DEFAULT_SITE, hits: DataFrame | None = None) -> DataFrame:
    """Add the hits that a store lacks and publish; returns ``post_id, hour, old_views, new_views`` where counts changed."""
    before = tables.fork("before")
    with store.job_conf(tables.spark, **INGEST_CONF):
        days = _add(tables, source_dir, site, hits)
    old, new = (t.read("views", days).groupBy("post_id", "hour").agg(F.sum("views").alias(name))
                for t, name in ((before, "old_views"), (tables, "new_views")))
    both = old.join(new, ["post_id", "hour"], "full").fillna(0, ["old_views", "new_views"])
    return both.where("old_views <> new_views").select("post_id", "hour", "old_views", "new_views")


def open_rollups(tables: SiteTables) -> Rollups:
    names = ("views", "referrers", "geo", "visitors", "sessions", "counters")
    return Rollups(tables=tables, verdicts=tables.read("hits"), block_events=tables.read("block_events").drop("date"),
                   ranges=tables.read("ip_ranges"), **{name: tables.read(name) for name in names})


_RUNS: dict[tuple, Rollups] = {}
_LOCK = threading.Lock()


def ingested(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> Rollups:
    """The rollups of ``source_dir``, ingesting it once per Spark application.

    The opened tables are kept too: DataFrames are immutable plans, so every
    report shares them instead of listing the stored files again.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), site)
    with _LOCK:
        tables = _RUNS.get(key)
        if tables is None:
            tables = run_ingest(spark, source_dir, site)
            _RUNS[key] = tables
    return tables


def use_store(spark: SparkSession, source_dir: str, path: str, site: Site = DEFAULT_SITE) -> Rollups:
    """Let all reports on ``source_dir`` read the tables that an earlier application's job wrote to ``path``."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), site)
    with _LOCK:
        _RUNS[key] = open_rollups(SiteTables(spark, path))
        return _RUNS[key]


@contextmanager
def reading(spark: SparkSession, source_dir: str, rollups: Rollups, site: Site = DEFAULT_SITE):
    """Let reports that are built inside the block read other tables of the site."""
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), site)
    before = ingested(spark, source_dir, site)
    with _LOCK:
        _RUNS[key] = rollups
    try:
        yield
    finally:
        with _LOCK:
            _RUNS[key] = before


def ingest_hit_log(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Run the batch job and return its views rollup (post_id, hour, views)."""
    return ingested(spark, source_dir, site).views.drop("date")


def refresh_store(spark: SparkSession, source_dir: str, cut="2026-06-01 00:00:00", site: Site = DEFAULT_SITE) -> DataFrame:
    """Store the hits logged before ``cut``, add the later ones, and return every hourly count that this changed."""
    hits = read_hit_log(spark, source_dir)
    logged = F.col("logged_at") < lit_ts(to_instant(cut))
    path = run_ingest(spark, source_dir, site, hits=hits.where(logged)).path
    return refresh_tables(SiteTables(spark, path), source_dir, site, hits.where(~logged))
