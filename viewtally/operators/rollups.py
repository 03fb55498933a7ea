"""Rollups of admitted views and their upsert rules.

Each rollup is one ``groupBy`` with partial aggregation before the shuffle.
Merging follows one rule per table: counts add, visitor rows deduplicate,
sessions keep their first day, missing-page rows add hits and widen their
first and last times. Any split of the log into batches therefore merges to
the same table as one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.config import NOT_FOUND_MAX, STORED_REFERRER_MAX
from viewtally.functions.timecols import hour_start, utc_date
from viewtally.operators import addresses


#: Deals rows, which have ``day``, to tasks by day and by ``part``, a column that it adds and that follows from the given columns.
Deal = Callable[..., DataFrame]


def undealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Leaves it to Spark where rows go."""
    return rows.withColumn("part", F.lit(0))


def with_buckets(admitted: DataFrame) -> DataFrame:
    return admitted.withColumn("hour", hour_start(F.col("ts"))).withColumn("day", utc_date(F.col("ts")))


def rollup_views(admitted: DataFrame) -> DataFrame:
    return admitted.groupBy("post_id", "hour").agg(F.count("*").alias("views"))


def rollup_referrers(admitted: DataFrame, deal: Deal = undealt) -> DataFrame:
    known = admitted.where(F.col("referrer") != "").select("post_id", "hour", "day", F.substring("referrer", 1, STORED_REFERRER_MAX).alias("referrer"))
    groups = deal(known, "post_id", "hour", "referrer").groupBy("day", "part", "post_id", "hour", "referrer")
    return groups.agg(F.count("*").alias("views")).drop("day", "part")


def rollup_geo(admitted: DataFrame, deal: Deal = undealt) -> DataFrame:
    groups = deal(admitted.select("post_id", "hour", "day", "country_code"), "post_id", "hour", "country_code").groupBy(
        "day", "part", "post_id", "hour", "country_code")
    return groups.agg(F.count("*").alias("views")).drop("day", "part")


def rollup_visitors(admitted: DataFrame, deal: Deal = undealt) -> DataFrame:
    known = addresses.packed(admitted.where(F.col("visitor_hash") != "").select("visitor_hash", "post_id", "day"))
    return addresses.unpacked(deal(known, "visitor_hash").distinct().drop("part"))


def rollup_sessions(admitted: DataFrame) -> DataFrame:
    return (
        admitted.where(F.col("session_id") != "")
        .groupBy("session_id", "post_id").agg(F.min("day").alias("day"))
    )


def lifetime_counters(counters: DataFrame, views: DataFrame) -> DataFrame:
    """Previous counter (0 when none) plus the post's admitted views."""
    added = views.groupBy("post_id").agg(F.sum("views").alias("_added"))
    return counters.select("post_id", "lifetime_views").join(added, "post_id", "full").select(
        "post_id",
        (F.coalesce("lifetime_views", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("lifetime_views"),
    )


def rollup_not_found(requests: DataFrame, home_url: str) -> DataFrame:
    """One row per (url, referrer) of missing-page requests, cut to 512 characters."""
    url = F.substring(F.concat(F.lit(home_url), F.coalesce("url", F.lit(""))), 1, NOT_FOUND_MAX)
    ref = F.substring(F.coalesce("referrer", F.lit("")), 1, NOT_FOUND_MAX)
    return (
        requests.select(url.alias("url"), ref.alias("referrer"), "ts")
        .groupBy("url", "referrer")
        .agg(F.count("*").alias("hits"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )


# Upsert rules, applied to the union of stored rows and new batches.

def merge_counts(parts: DataFrame, keys: list[str], value: str = "views") -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum(value).alias(value))


def merge_visitors(parts: DataFrame) -> DataFrame:
    return parts.select("visitor_hash", "post_id", "day").distinct()


def merge_sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("session_id", "post_id").agg(F.min("day").alias("day"))


def merge_not_found(parts: DataFrame) -> DataFrame:
    return parts.groupBy("url", "referrer").agg(
        F.sum("hits").alias("hits"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def merge_counters(parts: DataFrame) -> DataFrame:
    return parts.groupBy("post_id").agg(F.sum("lifetime_views").alias("lifetime_views"))
