"""Per-request views of the ingest pipeline and the block and ban lists.

Each query reads the per-hit verdict table that the ingest job writes (one
row per distinct hit_id with every intermediate decision), so asking for one
rule never re-runs the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.timecols import lit_ts, to_instant
from viewtally.operators import addresses, folds, geo
from viewtally.plans.common import NOW, top_n_per
from viewtally.plans.ingest import ingested
from viewtally.sources import hits as hit_source
from viewtally.sources import ip_ranges
from viewtally.sources.tables import read_table


# DuckDB reference for read_hits and clean_hits over the raw ``hits`` table.
READ_HITS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM h),
j AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj FROM v)
SELECT hit_id, ts, post_id, client_id,
       CAST(coalesce(strlen(body), 0) AS INTEGER) AS body_bytes,
       is_obj AS body_json,
       CASE WHEN is_obj AND json_type(doc, '$.referrer') = 'VARCHAR'
            THEN json_extract_string(doc, '$.referrer') END AS body_referrer,
       CASE WHEN is_obj AND json_type(doc, '$.session_id') = 'VARCHAR'
            THEN json_extract_string(doc, '$.session_id') END AS body_session_id
FROM j
"""

CLEAN_HITS_SQL = """
WITH r AS (""" + READ_HITS_SQL + """),
x AS (SELECT r.hit_id, r.body_referrer, r.body_session_id, h.header_referrer
      FROM r JOIN (SELECT DISTINCT ON (hit_id) hit_id, header_referrer FROM hits) h USING (hit_id))
SELECT hit_id,
       substr(CASE WHEN coalesce(body_referrer, '') <> '' THEN body_referrer
                   WHEN coalesce(header_referrer, '') <> '' THEN header_referrer ELSE '' END, 1, 2048) AS referrer,
       coalesce(substr(regexp_replace(body_session_id, '[^A-Za-z0-9]', '', 'g'), 1, 64), '') AS session_id
FROM x
"""


def read_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct hit_id with the JSON body parsed."""
    return hit_source.read_hits(spark, source_dir)


def clean_hits(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Referrer and session id as the tracker stores them."""
    return hit_source.clean_hits(spark, source_dir, site)


def _verdicts(spark, source_dir, site) -> DataFrame:
    return ingested(spark, source_dir, site).verdicts


def flag_trusted_proxy(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Whether each request's peer is inside a trusted CDN range."""
    return _verdicts(spark, source_dir, site).select("hit_id", "trusted")


def resolve_client_ip(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """The client address of each request; '' when the chosen one is invalid."""
    hits = hit_source.read_hit_log(spark, source_dir).dropDuplicates(["hit_id"])
    return addresses.with_client_ip(hits, site).select("hit_id", "client_ip")


def hash_visitors(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Salted address hash and visitor hash of each request."""
    return _verdicts(spark, source_dir, site).select("hit_id", "ip_hash", "visitor_hash")


def geolocate_ips(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Country of every distinct client address through the validated ranges."""
    hits = addresses.with_addresses(hit_source.read_hit_log(spark, source_dir), site)
    found = hits.groupBy("ip_hash").agg(F.first("client_ip").alias("client_ip"), F.first("client_bytes").alias("client_bytes"))
    return geo.geolocate(found, ingested(spark, source_dir, site).ranges, "client_ip", "client_bytes")


def resolve_country(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Country of each request: trusted CDN header, else address lookup; unknown is ZZ."""
    return _verdicts(spark, source_dir, site).select("hit_id", "country_code")


def ingest_verdicts(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Why each request was rejected, throttling included; NULL for those that count."""
    return _verdicts(spark, source_dir, site).select("hit_id", "ts", "post_id", "reject_reason")


def load_ip_ranges(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the validated, non-overlapping address-range table."""
    return ip_ranges.load_ip_ranges(spark, source_dir, out_dir)


def dedup_views(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Whether each request survives the 24-hour repeat-view rule."""
    return _verdicts(spark, source_dir, site).select("hit_id", "kept")


def admit_hits(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """The first failing gate per request (dedup included), NULL when it may count."""
    return _verdicts(spark, source_dir, site).select("hit_id", F.col("gate_reason").alias("reject_reason"))


def apply_unblocks(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Throttle and ban with unblock commands applied: the accept decision per request."""
    return _verdicts(spark, source_dir, site).where(F.col("gate_reason").isNull()).select("hit_id", "accepted")


def throttle_hits(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Throttle and ban without unblock commands, over the requests that pass the gates."""
    v = _verdicts(spark, source_dir, site).where(F.col("gate_reason").isNull()) \
        .select("hit_id", "ts", "ip_hash", "is_admin")
    fold = (F.col("ip_hash") != "") & ~F.coalesce(F.col("is_admin"), F.lit(False))
    out = folds.throttle(v, None, site, decide=fold)
    verdicts, _ = folds.split_throttle_output(out)
    return verdicts.select("hit_id", "accepted")


def flag_read_floods(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Requests over the read rate limit of their address."""
    v = _verdicts(spark, source_dir, site).select("hit_id", "ts", "ip_hash")
    return folds.flag_read_floods(v, site).select("hit_id", "limited")


def ban_ips(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every ban start: address hash, start and expiry."""
    ev = ingested(spark, source_dir, site).block_events
    return ev.where(F.col("tier") == 2).select(
        "ip_hash", F.col("at").alias("banned_at"), "expires_at")


def block_log(spark: SparkSession, source_dir: str, per_tier: int = 100, site: Site = DEFAULT_SITE) -> DataFrame:
    """Block and ban events, newest first, the latest 100 per tier."""
    ev = ingested(spark, source_dir, site).block_events
    top = top_n_per(ev, ["tier"], [F.desc("at"), F.asc("ip_hash")], per_tier)
    return top.select(F.col("tier").cast("int"), F.col("rank").cast("int"), "ip_hash", "at", "expires_at")


def active_blocks(spark: SparkSession, source_dir: str, at=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Blocks and bans in force at an instant, per address hash and tier."""
    t = lit_ts(to_instant(at))
    ev = ingested(spark, source_dir, site).block_events.where(F.col("at") <= t)
    latest = top_n_per(ev, ["ip_hash", "tier"], [F.desc("at")], 1).drop("rank")
    cmds = read_table(spark, source_dir, "unblocks").where(F.col("tier").isin(1, 2) & (F.col("ts") <= t))
    keyed = cmds.where(F.col("ip_hash").isNotNull()).groupBy("ip_hash", "tier") \
        .agg(F.max("ts").alias("_last_cmd"))
    # Commands for every address: at most one row per tier after the aggregate.
    every = cmds.where(F.col("ip_hash").isNull()).groupBy("tier").agg(F.max("ts").alias("_last_all"))
    j = latest.join(keyed, ["ip_hash", "tier"], "left").join(F.broadcast(every), "tier", "left")
    cleared = (F.col("_last_cmd") > F.col("at")) | (F.col("_last_all") > F.col("at"))
    return j.where((F.col("expires_at") >= t) & ~F.coalesce(cleared, F.lit(False))).select(
        "ip_hash", F.col("tier").cast("int"), F.col("at").alias("blocked_at"), "expires_at")


def rollup_referrers(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Hourly admitted views per post and referrer URL."""
    return ingested(spark, source_dir, site).referrers.drop("date")


def rollup_geo(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Hourly admitted views per post and country."""
    return ingested(spark, source_dir, site).geo.drop("date")


def rollup_visitors(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct visitor hashes per post and day."""
    return ingested(spark, source_dir, site).visitors


def rollup_sessions(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row per session and post, dated by its first day."""
    return ingested(spark, source_dir, site).sessions


def lifetime_counters(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Previous lifetime counters plus the admitted views of the log."""
    return ingested(spark, source_dir, site).counters


def block_events(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    return ingested(spark, source_dir, site).block_events

