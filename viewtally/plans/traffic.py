"""Traffic reports over the hourly views, daily visitors and sessions rollups.

Each report is a pruned range scan of a rollup plus one aggregate; several
sums over different periods are computed in the same scan with conditional
sums, never as separate queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.num import round_ratio
from viewtally.functions.timecols import (
    day_start, end_of, hour_of_day, lit_date, lit_ts, monday, start_of, to_date,
    to_instant, utc_date, weekday_mon0,
)
from viewtally.plans.common import (
    NOW, PERIOD_FROM, PERIOD_TO, RANGE_FROM, RANGE_TO, TODAY, days_between,
    hours_between, in_days, one_row, sum0, sum_when,
)
from viewtally.plans.ingest import ingested

H = dt.timedelta(hours=1)
D = dt.timedelta(days=1)


# DuckDB references over the stored rollups (views, visitors, sessions), for
# the default parameters of the reports below.
TOTAL_VIEWS_SQL = """
SELECT CAST(coalesce(sum(views), 0) AS BIGINT) AS views FROM views
WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
"""

UNIQUE_VISITORS_SQL = """
SELECT CAST(count(DISTINCT visitor_hash) AS BIGINT) AS visitors FROM visitors
WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
"""

SESSION_DEPTH_SQL = """
WITH d AS (
  SELECT session_id, count(*) AS depth FROM sessions
  WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' GROUP BY session_id
), s AS (SELECT depth, row_number() OVER (ORDER BY depth) - 1 AS i, count(*) OVER () AS n FROM d)
SELECT CAST(coalesce(max(CASE WHEN i = (n - 1) * 50 // 100 THEN depth END), 0) AS BIGINT) AS p50,
       CAST(coalesce(max(CASE WHEN i = (n - 1) * 95 // 100 THEN depth END), 0) AS BIGINT) AS p95,
       CAST(coalesce(max(CASE WHEN i = (n - 1) * 99 // 100 THEN depth END), 0) AS BIGINT) AS p99,
       CAST(coalesce(round(CAST(sum(depth) AS DECIMAL(20, 0)) / count(*), 1), 0) AS DOUBLE) AS mean,
       CAST(coalesce(max(depth), 0) AS BIGINT) AS max,
       CAST(count(*) AS BIGINT) AS sessions
FROM s
"""

HOT_PAGES_SQL = """
WITH p AS (
  SELECT post_id, sum(views) AS v FROM views
  WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  GROUP BY post_id HAVING sum(views) > 0
), r AS (
  SELECT v, row_number() OVER (ORDER BY v DESC, post_id) AS k,
         sum(v) OVER (ORDER BY v DESC, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(v) OVER () AS total, count(*) OVER () AS n
  FROM p
), h AS (SELECT * FROM r WHERE 2 * cum >= total ORDER BY k LIMIT 1)
SELECT CAST(coalesce((SELECT k FROM h), 0) AS BIGINT) AS hot_count,
       CAST(coalesce((SELECT round(CAST(cum * 100 AS DECIMAL(22, 0)) / total, 1) FROM h), 0) AS DOUBLE) AS hot_pct,
       CAST(coalesce((SELECT sum(v) FROM p), 0) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS posts_with_views
"""

PERIOD_SCORECARD_SQL = """
SELECT
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-30 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'), 0) AS BIGINT) AS today_views,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-06-29 23:59:59+00'), 0) AS BIGINT) AS yest_views,
  CAST(coalesce(sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-06-24 00:00:00+00'), 0) AS BIGINT) AS week_views,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-29 23:59:59+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'), 0) AS BIGINT) AS rolling_current,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-28 23:59:59+00' AND TIMESTAMPTZ '2026-06-29 23:59:59+00'), 0) AS BIGINT) AS rolling_prior,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-29 11:59:59+00' AND TIMESTAMPTZ '2026-06-29 23:59:59+00'), 0) AS BIGINT) AS prev_12h,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-28 23:00:00+00' AND TIMESTAMPTZ '2026-06-29 23:00:00+00'), 0) AS BIGINT) AS prev_day1,
  CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-17 00:00:00+00' AND TIMESTAMPTZ '2026-06-23 23:59:59+00'), 0) AS BIGINT) AS prev_7d
FROM views
"""

PEAK_HOURS_SQL = """
WITH g AS (SELECT d AS dow, h AS hour FROM range(7) t(d), range(24) u(h)),
v AS (
  SELECT (isodow(hour AT TIME ZONE 'UTC') - 1) AS dow, hour(hour AT TIME ZONE 'UTC') AS hr, sum(views) AS views
  FROM views
  WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  GROUP BY 1, 2
)
SELECT CAST(g.dow AS INTEGER) AS dow, CAST(g.hour AS INTEGER) AS hour, CAST(coalesce(v.views, 0) AS BIGINT) AS views
FROM g LEFT JOIN v ON v.dow = g.dow AND v.hr = g.hour
"""

SERIES_DAILY_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY) t(x)),
v AS (
  SELECT CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, sum(views) AS views FROM views
  WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  GROUP BY 1
)
SELECT d.day, CAST(coalesce(v.views, 0) AS BIGINT) AS views FROM d LEFT JOIN v USING (day)
"""


ROLLING_28D_SQL = """
SELECT CAST(coalesce(sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-06-02 00:00:00+00'), 0) AS BIGINT) AS current,
       CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-05-05 00:00:00+00'
                                                      AND TIMESTAMPTZ '2026-06-01 23:59:59+00'), 0) AS BIGINT) AS prior
FROM views
"""

SERIES_WEEKLY_SQL = """
WITH w AS (SELECT CAST(x AS DATE) AS week FROM generate_series(DATE '2025-12-29', DATE '2026-06-29', INTERVAL 7 DAY) t(x)),
v AS (
  SELECT CAST(date_trunc('week', hour AT TIME ZONE 'UTC') AS DATE) AS week, sum(views) AS views FROM views
  WHERE hour BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  GROUP BY 1
)
SELECT w.week, CAST(coalesce(v.views, 0) AS BIGINT) AS views FROM w LEFT JOIN v USING (week)
"""

DATA_COVERAGE_SQL = """
SELECT min(hour) AS earliest_hour,
       CAST(coalesce(floor((epoch(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch(min(hour))) / 86400), 0) AS INTEGER) AS days_to_midnight,
       CAST(coalesce(floor((epoch(TIMESTAMPTZ '2026-06-30 23:59:59+00') - epoch(min(hour))) / 86400), 0) AS INTEGER) AS days_to_now
FROM views
"""


ROLLING_24H_SQL = """
SELECT CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-29 23:59:59+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'), 0) AS BIGINT) AS current,
       CAST(coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-28 23:59:59+00' AND TIMESTAMPTZ '2026-06-29 23:59:59+00'), 0) AS BIGINT) AS prior
FROM views
"""

UNIQUE_POSTS_SQL = """
SELECT CAST(count(DISTINCT post_id) AS BIGINT) AS posts FROM views
WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
"""

UNIQUE_VISITORS_BY_POST_SQL = """
SELECT post_id, CAST(count(DISTINCT visitor_hash) AS BIGINT) AS visitors FROM visitors
WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' GROUP BY post_id
"""

VISITOR_TABLE_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT visitor_hash) AS BIGINT) AS visitors,
       min(day) AS first_day, max(day) AS last_day
FROM visitors
"""

HOURLY_VS_LAST_WEEK_SQL = """
WITH s AS (SELECT TIMESTAMPTZ '2026-06-29 23:00:00+00' + INTERVAL (i) HOUR AS bucket FROM range(24) t(i)),
v AS (SELECT hour, sum(views) AS v FROM views GROUP BY hour)
SELECT s.bucket, CAST(coalesce(a.v, 0) AS BIGINT) AS views, CAST(coalesce(b.v, 0) AS BIGINT) AS last_week
FROM s LEFT JOIN v a ON a.hour = s.bucket LEFT JOIN v b ON b.hour = s.bucket - INTERVAL 7 DAY
"""

BEST_DAY_SQL = """
SELECT CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(views) AS BIGINT) AS views FROM views
WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
GROUP BY 1 HAVING sum(views) > 0
ORDER BY views DESC, day LIMIT 1
"""


SERIES_HOURLY_SQL = """
WITH s AS (SELECT TIMESTAMPTZ '2026-06-30 00:00:00+00' + INTERVAL (i) HOUR AS bucket FROM range(24) t(i))
SELECT s.bucket, CAST(coalesce(sum(v.views), 0) AS BIGINT) AS views
FROM s LEFT JOIN views v ON v.hour = s.bucket GROUP BY s.bucket
"""

PEAK_SLOT_SQL = """
SELECT dow, hour, views FROM (""" + PEAK_HOURS_SQL + """) WHERE views > 0 ORDER BY views DESC, dow, hour LIMIT 1
"""


# ---------------------------------------------------------------- operators

def views_total(views: DataFrame, first_day, last_day) -> DataFrame:
    return in_days(views, first_day, last_day).agg(sum0("views").alias("views"))


def posts_count(views: DataFrame, first_day, last_day) -> DataFrame:
    return in_days(views, first_day, last_day).agg(F.count_distinct("post_id").cast("long").alias("posts"))


def visitors_count(visitors: DataFrame, first_day, last_day) -> DataFrame:
    return days_between(visitors, to_date(first_day), to_date(last_day)).agg(
        F.count_distinct("visitor_hash").cast("long").alias("visitors"))


def visitors_by_post(visitors: DataFrame, first_day, last_day) -> DataFrame:
    return days_between(visitors, to_date(first_day), to_date(last_day)).groupBy("post_id").agg(
        F.count_distinct("visitor_hash").cast("long").alias("visitors"))


def coverage(views: DataFrame, today=TODAY, now=NOW) -> DataFrame:
    """Earliest hour and whole days of history to today's midnight and to now."""
    earliest = F.min("hour")

    def days_to(t) -> F.Column:
        secs = F.unix_seconds(lit_ts(t)) - F.unix_seconds(earliest)
        return F.coalesce(F.floor(secs / 86400), F.lit(0)).cast("int")

    return views.agg(
        earliest.alias("earliest_hour"),
        days_to(start_of(today)).alias("days_to_midnight"),
        days_to(to_instant(now)).alias("days_to_now"),
    )


def rolling_24h_of(views: DataFrame, now=NOW) -> DataFrame:
    n = to_instant(now)
    h = F.col("hour")
    return hours_between(views, n - 48 * H, n).agg(
        sum_when(h.between(lit_ts(n - 24 * H), lit_ts(n))).alias("current"),
        sum_when(h.between(lit_ts(n - 48 * H), lit_ts(n - 24 * H))).alias("prior"),
    )


def rolling_28d_of(views: DataFrame, today=TODAY) -> DataFrame:
    d = to_date(today)
    h = F.col("hour")
    return views.where(h >= lit_ts(start_of(d - 56 * D))).agg(
        sum_when(h >= lit_ts(start_of(d - 28 * D))).alias("current"),
        sum_when(h.between(lit_ts(start_of(d - 56 * D)), lit_ts(end_of(d - 29 * D)))).alias("prior"),
    )


def scorecard(views: DataFrame, now=NOW) -> DataFrame:
    """Eight view sums over the dashboard's fixed periods, in one scan."""
    n = to_instant(now)
    d = n.date()
    hh = n.replace(minute=0, second=0, microsecond=0)
    h = F.col("hour")

    def between(a, b):
        return h.between(lit_ts(a), lit_ts(b))

    lowest = min(start_of(d - 13 * D), n - 48 * H, hh - 48 * H)
    return views.where(h >= lit_ts(lowest)).agg(
        sum_when(between(start_of(d), end_of(d))).alias("today_views"),
        sum_when(between(start_of(d - D), end_of(d - D))).alias("yest_views"),
        sum_when(h >= lit_ts(start_of(d - 6 * D))).alias("week_views"),
        sum_when(between(n - 24 * H, n)).alias("rolling_current"),
        sum_when(between(n - 48 * H, n - 24 * H)).alias("rolling_prior"),
        sum_when(between(n - 36 * H, n - 24 * H)).alias("prev_12h"),
        sum_when(between(hh - 48 * H, hh - 24 * H)).alias("prev_day1"),
        sum_when(between(start_of(d - 13 * D), end_of(d - 7 * D))).alias("prev_7d"),
    )


def depth_stats(sessions: DataFrame, first_day, last_day) -> DataFrame:
    """p50, p95, p99, mean, max and count of pages per session.

    The percentile is ``sorted[floor(p * (n - 1))]``. It is read from a
    histogram of depths (one row per distinct depth), so the running sum runs
    over a table no larger than the largest depth, never over sessions.
    """
    depth = days_between(sessions, to_date(first_day), to_date(last_day)) \
        .groupBy("session_id").agg(F.count("*").alias("depth"))
    hist = depth.groupBy("depth").agg(F.count("*").alias("cnt"))
    w = Window.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("cnt").over(w)) \
        .withColumn("n", F.sum("cnt").over(Window.partitionBy()))

    def pct(per_cent: int) -> F.Column:
        # floor(p * (n - 1)) in integer arithmetic, so 0.95 * 100 is exactly 95.
        idx = F.floor((F.col("n") - 1) * per_cent / 100)
        return F.coalesce(F.min(F.when(F.col("cum") > idx, F.col("depth"))), F.lit(0)).cast("long")

    return hist.agg(
        pct(50).alias("p50"), pct(95).alias("p95"), pct(99).alias("p99"),
        F.coalesce(round_ratio(F.sum(F.col("depth") * F.col("cnt")), F.sum("cnt"), 1).cast("double"),
                   F.lit(0.0)).alias("mean"),
        F.coalesce(F.max("depth"), F.lit(0)).cast("long").alias("max"),
        sum0("cnt").alias("sessions"),
    )


def hot_stats(per_post: DataFrame) -> DataFrame:
    """Fewest top posts reaching half the views, their share, total and post count.

    ``per_post`` has one row per post with ``views`` > 0. The scan is over a
    histogram of view counts: the group that crosses half contributes
    ceil((total - 2 * before) / (2 * v)) posts.
    """
    hist = per_post.groupBy(F.col("views").alias("v")).agg(F.count("*").alias("c"))
    w_before = Window.orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        hist.withColumn("b_views", F.coalesce(F.sum(F.col("v") * F.col("c")).over(w_before), F.lit(0)))
        .withColumn("b_posts", F.coalesce(F.sum("c").over(w_before), F.lit(0)))
        .withColumn("total", F.sum(F.col("v") * F.col("c")).over(Window.partitionBy()))
        .withColumn("n_posts", F.sum("c").over(Window.partitionBy()))
    )
    crossing = (F.col("b_views") * 2 < F.col("total")) & ((F.col("b_views") + F.col("v") * F.col("c")) * 2 >= F.col("total"))
    need = F.ceil((F.col("total") - F.col("b_views") * 2) / (F.col("v") * 2))
    hist = hist.withColumn("hot_count", F.when(crossing, F.col("b_posts") + need)) \
        .withColumn("hot_views", F.when(crossing, F.col("b_views") + need * F.col("v")))
    return hist.agg(
        F.coalesce(F.max("hot_count"), F.lit(0)).cast("long").alias("hot_count"),
        F.coalesce(round_ratio(F.max("hot_views") * 100, F.max("total"), 1).cast("double"), F.lit(0.0)).alias("hot_pct"),
        F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.max("n_posts"), F.lit(0)).cast("long").alias("posts_with_views"),
    )


def hot_pages_of(views: DataFrame, first_day, last_day) -> DataFrame:
    per_post = in_days(views, first_day, last_day).groupBy("post_id").agg(F.sum("views").alias("views")) \
        .where(F.col("views") > 0)
    return hot_stats(per_post)


def hourly_series(views: DataFrame, day) -> DataFrame:
    d = to_date(day)
    spine = _hour_spine(views.sparkSession, start_of(d), 24)
    got = in_days(views, d, d).groupBy(F.col("hour").alias("bucket")).agg(F.sum("views").alias("v"))
    return spine.join(got, "bucket", "left").select("bucket", sum0_col("v").alias("views"))


def rolling_series(views: DataFrame, now=NOW, n: int = 24) -> DataFrame:
    """N full-hour slots from floor(now - N h); the hour holding ``now`` has no slot."""
    first = (to_instant(now) - n * H).replace(minute=0, second=0, microsecond=0)
    spine = _hour_spine(views.sparkSession, first, n)
    got = hours_between(views, first, first + (n - 1) * H).groupBy(F.col("hour").alias("bucket")) \
        .agg(F.sum("views").alias("v"))
    return spine.join(got, "bucket", "left").select("bucket", sum0_col("v").alias("views"))


def daily_series(views: DataFrame, first_day, last_day) -> DataFrame:
    a, b = to_date(first_day), to_date(last_day)
    spine = views.sparkSession.range(1).select(
        F.explode(F.sequence(lit_date(a), lit_date(b))).alias("day"))
    got = in_days(views, a, b).groupBy(utc_date(F.col("hour")).alias("day")).agg(F.sum("views").alias("v"))
    return spine.join(got, "day", "left").select("day", sum0_col("v").alias("views"))


def weekly_series(views: DataFrame, first_day, last_day) -> DataFrame:
    a, b = to_date(first_day), to_date(last_day)
    wa, wb = a - dt.timedelta(days=a.weekday()), b - dt.timedelta(days=b.weekday())
    spine = views.sparkSession.range(1).select(
        F.explode(F.sequence(lit_date(wa), lit_date(wb), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    got = in_days(views, a, b).groupBy(monday(utc_date(F.col("hour"))).alias("week")).agg(F.sum("views").alias("v"))
    return spine.join(got, "week", "left").select("week", sum0_col("v").alias("views"))


def auto_series(views: DataFrame, first_day, last_day) -> DataFrame:
    a, b = sorted([to_date(first_day), to_date(last_day)])
    n = (b - a).days
    if n > 730:
        raise ValueError("chart ranges are limited to 730 days")
    if n == 0:
        return hourly_series(views, a).select(F.lit("hour").alias("grain"), "bucket", "views")
    if n <= 90:
        return daily_series(views, a, b).select(F.lit("day").alias("grain"), day_start(F.col("day")).alias("bucket"), "views")
    return weekly_series(views, a, b).select(F.lit("week").alias("grain"), day_start(F.col("week")).alias("bucket"), "views")


def vs_last_week(views: DataFrame, now=NOW) -> DataFrame:
    """The last 24 full hours beside the same hours seven days earlier."""
    first = (to_instant(now) - 24 * H).replace(minute=0, second=0, microsecond=0)
    spine = _hour_spine(views.sparkSession, first, 24)
    week = F.expr("INTERVAL 7 DAYS")
    cur = hours_between(views, first, first + 23 * H).groupBy(F.col("hour").alias("bucket")).agg(F.sum("views").alias("v"))
    old = hours_between(views, first - 7 * D, first - 7 * D + 23 * H) \
        .groupBy((F.col("hour") + week).alias("bucket")).agg(F.sum("views").alias("w"))
    return spine.join(cur, "bucket", "left").join(old, "bucket", "left").select(
        "bucket", sum0_col("v").alias("views"), sum0_col("w").alias("last_week"))


def peak_grid(views: DataFrame, first_day, last_day) -> DataFrame:
    """7 x 24 grid of views by weekday (Monday = 0) and hour, zero-filled."""
    spark = views.sparkSession
    grid = spark.range(7).select(F.col("id").cast("int").alias("dow")) \
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    got = in_days(views, first_day, last_day).groupBy(
        weekday_mon0(utc_date(F.col("hour"))).alias("dow"), hour_of_day(F.col("hour")).alias("hour")
    ).agg(F.sum("views").alias("v"))
    return grid.join(F.broadcast(got), ["dow", "hour"], "left").select("dow", "hour", sum0_col("v").alias("views"))


def peak_of(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("views") > 0).orderBy(F.desc("views"), "dow", "hour").limit(1)


def sum0_col(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _hour_spine(spark: SparkSession, first: dt.datetime, n: int) -> DataFrame:
    return spark.range(n).select(
        F.timestamp_micros(F.lit(int(first.timestamp()) * 1_000_000) + F.col("id") * 3_600_000_000).alias("bucket"))


# ------------------------------------------------------------------ queries

def total_views(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                site: Site = DEFAULT_SITE) -> DataFrame:
    """Total admitted views from first_day 00:00:00 to last_day 23:59:59."""
    return views_total(ingested(spark, source_dir, site).views, first_day, last_day)


def unique_posts(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                 site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct posts with at least one admitted view in the range."""
    return posts_count(ingested(spark, source_dir, site).views, first_day, last_day)


def unique_visitors(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                    site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct visitor hashes over whole days of the range."""
    return visitors_count(ingested(spark, source_dir, site).visitors, first_day, last_day)


def unique_visitors_by_post(spark: SparkSession, source_dir: str, first_day=RANGE_FROM,
                            last_day=RANGE_TO, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct visitor hashes per post over whole days of the range."""
    return visitors_by_post(ingested(spark, source_dir, site).visitors, first_day, last_day)


def lifetime_totals(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """All-time logged views and distinct visitors, from the log, not the counters."""
    r = ingested(spark, source_dir, site)
    return one_row(
        r.views.agg(sum0("views").alias("views")),
        r.visitors.agg(F.count_distinct("visitor_hash").cast("long").alias("visitors")),
    )


def data_coverage(spark: SparkSession, source_dir: str, today=TODAY, now=NOW,
                  site: Site = DEFAULT_SITE) -> DataFrame:
    """Earliest logged hour and whole days of history."""
    return coverage(ingested(spark, source_dir, site).views, today, now)


def rolling_24h(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Views of the last 24 hours and of the 24 before, by bucket start."""
    return rolling_24h_of(ingested(spark, source_dir, site).views, now)


def rolling_28d(spark: SparkSession, source_dir: str, today=TODAY, site: Site = DEFAULT_SITE) -> DataFrame:
    """Views of the 29 dates from today - 28 and of the 28 dates before."""
    return rolling_28d_of(ingested(spark, source_dir, site).views, today)


def period_scorecard(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """The dashboard's eight period sums in one row."""
    return scorecard(ingested(spark, source_dir, site).views, now)


def session_depth(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                  site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct pages per session: percentiles, mean, maximum and count."""
    return depth_stats(ingested(spark, source_dir, site).sessions, first_day, last_day)


def hot_pages(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
              site: Site = DEFAULT_SITE) -> DataFrame:
    """Fewest top posts taking at least half of the range's views."""
    return hot_pages_of(ingested(spark, source_dir, site).views, first_day, last_day)


def series_hourly(spark: SparkSession, source_dir: str, day=TODAY, site: Site = DEFAULT_SITE) -> DataFrame:
    """24 zero-filled hourly buckets of one day."""
    return hourly_series(ingested(spark, source_dir, site).views, day)


def series_rolling(spark: SparkSession, source_dir: str, now=NOW, n: int = 24,
                   site: Site = DEFAULT_SITE) -> DataFrame:
    """The last N full hours before now, zero-filled."""
    return rolling_series(ingested(spark, source_dir, site).views, now, n)


def series_daily(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                 site: Site = DEFAULT_SITE) -> DataFrame:
    """Every date of the range with its views."""
    return daily_series(ingested(spark, source_dir, site).views, first_day, last_day)


def series_weekly(spark: SparkSession, source_dir: str, first_day=dt.date(2026, 1, 1), last_day=PERIOD_TO,
                  site: Site = DEFAULT_SITE) -> DataFrame:
    """Every Monday week of the range; edge weeks hold only in-range views."""
    return weekly_series(ingested(spark, source_dir, site).views, first_day, last_day)


def series_auto(spark: SparkSession, source_dir: str, first_day=dt.date(2026, 1, 1), last_day=PERIOD_TO,
                site: Site = DEFAULT_SITE) -> DataFrame:
    """Hourly, daily or weekly series chosen by the range length."""
    return auto_series(ingested(spark, source_dir, site).views, first_day, last_day)


def hourly_vs_last_week(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """The last 24 full hours beside the same hours a week earlier."""
    return vs_last_week(ingested(spark, source_dir, site).views, now)


def peak_hours(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
               site: Site = DEFAULT_SITE) -> DataFrame:
    """Views per weekday and hour as a full 7 x 24 grid."""
    return peak_grid(ingested(spark, source_dir, site).views, first_day, last_day)


def peak_slot(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
              site: Site = DEFAULT_SITE) -> DataFrame:
    """The busiest weekday and hour; the earliest wins a tie."""
    return peak_of(peak_grid(ingested(spark, source_dir, site).views, first_day, last_day))


def visitor_table_stats(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Rows, distinct visitors, first and last day of the visitors rollup."""
    v = ingested(spark, source_dir, site).visitors
    return v.agg(
        F.count("*").cast("long").alias("rows"),
        F.count_distinct("visitor_hash").cast("long").alias("visitors"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
