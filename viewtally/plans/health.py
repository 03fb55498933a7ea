"""Period comparisons, growth banners and site-health verdicts.

Every multi-window report scans the rollup once: rows are tagged with the
(few, fixed) windows they belong to by an ``explode`` of window ids, then a
single grouped aggregate computes all windows together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.num import pct_change, pct_change_half_up, round_ratio
from viewtally.functions.timecols import end_of, lit_date, lit_ts, start_of, to_date, to_instant, utc_date
from viewtally.plans.common import (
    NOW, RANGE_FROM, RANGE_TO, TODAY, attach_row, hours_between, one_row, sum0,
)
from viewtally.plans.ingest import ingested
from viewtally.plans import traffic

D = dt.timedelta(days=1)
HEALTH_DAYS = (1, 7, 28, 90)

# DuckDB references over the stored views rollup, for the default parameters.
TAG_PERIODS_SQL = """
SELECT post_id, hour, views,
       CAST(hour AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' AS in_current,
       CAST(hour AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-06-18' AND DATE '2026-06-24' AS in_prior
FROM views
WHERE CAST(hour AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-06-18' AND DATE '2026-06-30'
"""

HEALTH_GROWTH_SQL = """
WITH h AS (SELECT floor((epoch(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch(min(hour))) / 86400) AS history FROM views),
s AS (
  SELECT 1 AS days,
         sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-29 23:59:59+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00') AS c,
         sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-28 23:59:59+00' AND TIMESTAMPTZ '2026-06-29 23:59:59+00') AS p FROM views
  UNION ALL
  SELECT 7, sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-06-23 00:00:00+00'),
         sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-06-16 00:00:00+00' AND hour < TIMESTAMPTZ '2026-06-23 00:00:00+00') FROM views
  UNION ALL
  SELECT 28, sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-06-02 00:00:00+00'),
         sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-05-05 00:00:00+00' AND TIMESTAMPTZ '2026-06-01 23:59:59+00') FROM views
  UNION ALL
  SELECT 90, sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
         sum(views) FILTER (WHERE hour >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND hour < TIMESTAMPTZ '2026-04-01 00:00:00+00') FROM views
), x AS (
  SELECT days, CASE WHEN history >= 2 * days THEN coalesce(c, 0) ELSE 0 END AS cur,
         CASE WHEN history >= 2 * days THEN coalesce(p, 0) ELSE 0 END AS pri, history >= 2 * days AS ok
  FROM s, h
), y AS (
  SELECT *, CASE WHEN ok AND pri > 0 THEN round(CAST((cur - pri) * 100 AS DECIMAL(22, 0)) / pri, 1) END AS pct FROM x
)
SELECT CAST(days AS INTEGER) AS days, CAST(cur AS BIGINT) AS current, CAST(pri AS BIGINT) AS prior,
       CAST(round(CAST(cur AS DECIMAL(22, 0)) / days) AS BIGINT) AS daily_avg, CAST(pct AS DOUBLE) AS pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct < -5 THEN 'red' WHEN pct > 5 THEN 'green' ELSE 'amber' END AS colour
FROM y
"""


def shifted_periods(first_day, last_day) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """Rule P2: current dates and the same dates moved back max(1, span) days."""
    a, b = sorted([to_date(first_day), to_date(last_day)])
    span = (b - a).days
    if span > 730:
        raise ValueError("ranges are limited to 730 days")
    s = max(1, span)
    return a, b, a - s * D, b - s * D


def tag_periods(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                site: Site = DEFAULT_SITE) -> DataFrame:
    """Hourly rows marked current, prior or both under the shifted rule."""
    a, b, pa, pb = shifted_periods(first_day, last_day)
    d = utc_date(F.col("hour"))
    cur = d.between(lit_date(a), lit_date(b))
    pri = d.between(lit_date(pa), lit_date(pb))
    v = hours_between(ingested(spark, source_dir, site).views, start_of(min(a, pa)), end_of(max(b, pb)))
    return v.select("post_id", "hour", "views", cur.alias("in_current"), pri.alias("in_prior")) \
        .where(F.col("in_current") | F.col("in_prior"))


def compare_periods(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                    site: Site = DEFAULT_SITE) -> DataFrame:
    """Views, posts, visitors, hot pages and session depth for the range and its prior."""
    r = ingested(spark, source_dir, site)
    a, b, pa, pb = shifted_periods(first_day, last_day)
    rows = []
    for name, x, y in (("current", a, b), ("prior", pa, pb)):
        rows.append(
            one_row(
                traffic.views_total(r.views, x, y), traffic.posts_count(r.views, x, y),
                traffic.visitors_count(r.visitors, x, y),
                traffic.hot_pages_of(r.views, x, y).select(F.col("hot_count").alias("hot_pages")),
                traffic.depth_stats(r.sessions, x, y).select(
                    F.col("p50").alias("depth_p50"), F.col("p95").alias("depth_p95"),
                    F.col("mean").alias("depth_mean"), F.col("max").alias("depth_max"), "sessions"),
            ).select(F.lit(name).alias("period"), "*"))
    return rows[0].unionByName(rows[1])


def gated_growth(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Growth per dashboard preset, shown only with a prior above zero and enough history."""
    r = ingested(spark, source_dir, site)
    n = to_instant(now)
    d = n.date()
    sc = traffic.scorecard(r.views, n)
    r12 = traffic.rolling_series(r.views, n, 12).agg(sum0("views").alias("hours_cur"))
    month = r.views.where(F.col("hour") >= lit_ts(start_of(d - 56 * D))).agg(
        sum0(F.when(F.col("hour").between(lit_ts(start_of(d - 27 * D)), lit_ts(end_of(d))), F.col("views"))).alias("month_cur"),
        sum0(F.when(F.col("hour").between(lit_ts(start_of(d - 56 * D)), lit_ts(end_of(d - 29 * D))), F.col("views"))).alias("month_prev"))
    hist = traffic.coverage(r.views, d, n).select(F.col("days_to_now").alias("history"))
    row = one_row(sc, r12, month, hist)
    stacked = row.select("history", F.explode(F.array(
        F.struct(F.lit("hours").alias("period"), F.col("hours_cur").alias("current"), F.col("prev_12h").alias("previous"), F.lit(2).alias("need"), F.lit(1).alias("_o")),
        F.struct(F.lit("day").alias("period"), F.col("rolling_current").alias("current"), F.col("rolling_prior").alias("previous"), F.lit(2).alias("need"), F.lit(2).alias("_o")),
        F.struct(F.lit("days").alias("period"), F.col("week_views").alias("current"), F.col("prev_7d").alias("previous"), F.lit(14).alias("need"), F.lit(3).alias("_o")),
        F.struct(F.lit("month").alias("period"), F.col("month_cur").alias("current"), F.col("month_prev").alias("previous"), F.lit(56).alias("need"), F.lit(4).alias("_o")),
    )).alias("x")).select("history", "x.*")
    ok = (F.col("previous") > 0) & (F.col("history") >= F.col("need"))
    pct = F.when(ok, pct_change_half_up(F.col("current"), F.col("previous")))
    return stacked.select("period", F.col("current").cast("long"), F.col("previous").cast("long"),
                          pct.alias("pct"), "_o").withColumn("up", F.when(F.col("pct").isNotNull(), F.col("pct") >= 0)) \
        .orderBy("_o").drop("_o")


def _colour(pct: Column) -> Column:
    return F.when(pct < -5, "red").when(pct > 5, "green").otherwise("amber")


def _history(views: DataFrame, today, now) -> DataFrame:
    return traffic.coverage(views, today, now).select(F.col("days_to_midnight").alias("history"))


def health_growth_of(views: DataFrame, today=TODAY, now=NOW) -> DataFrame:
    d = to_date(today)
    n = to_instant(now)
    h = F.col("hour")
    sums = []
    for k in HEALTH_DAYS:
        if k == 1:
            cur = h.between(lit_ts(n - dt.timedelta(hours=24)), lit_ts(n))
            pri = h.between(lit_ts(n - dt.timedelta(hours=48)), lit_ts(n - dt.timedelta(hours=24)))
        elif k == 28:
            cur = h >= lit_ts(start_of(d - 28 * D))
            pri = h.between(lit_ts(start_of(d - 56 * D)), lit_ts(end_of(d - 29 * D)))
        else:
            cur = h >= lit_ts(start_of(d - k * D))
            pri = (h >= lit_ts(start_of(d - 2 * k * D))) & (h < lit_ts(start_of(d - k * D)))
        sums += [sum0(F.when(cur, F.col("views"))).alias(f"c{k}"), sum0(F.when(pri, F.col("views"))).alias(f"p{k}")]
    lowest = min(start_of(d - 180 * D), n - dt.timedelta(hours=48))
    row = one_row(views.where(h >= lit_ts(lowest)).agg(*sums), _history(views, d, n))
    stacked = row.select("history", F.explode(F.array(*[
        F.struct(F.lit(k).alias("days"), F.col(f"c{k}").alias("c"), F.col(f"p{k}").alias("p")) for k in HEALTH_DAYS
    ])).alias("x")).select("history", "x.*")
    enough = F.col("history") >= F.col("days") * 2
    cur = F.when(enough, F.col("c")).otherwise(F.lit(0)).cast("long")
    pri = F.when(enough, F.col("p")).otherwise(F.lit(0)).cast("long")
    pct = F.when(enough & (pri > 0), pct_change(cur, pri, 1))
    return stacked.select(
        F.col("days").cast("int"), cur.alias("current"), pri.alias("prior"),
        round_ratio(cur, F.col("days")).cast("long").alias("daily_avg"),
        pct.alias("pct"), F.when(pct.isNotNull(), _colour(pct)).alias("colour"),
    ).orderBy("days")


def hot_by_window(views: DataFrame, windows: list[tuple[str, dt.datetime, dt.datetime]]) -> DataFrame:
    """hot_count, hot_pct, total and posts_with_views for each named window, in one scan."""
    h = F.col("hour")
    tags = F.array(*[F.when(h.between(lit_ts(a), lit_ts(b)), F.lit(name)) for name, a, b in windows])
    lo = min(a for _, a, _ in windows)
    hi = max(b for _, _, b in windows)
    per = hours_between(views, lo, hi).select("post_id", "views", F.explode(tags).alias("w")) \
        .where(F.col("w").isNotNull()).groupBy("w", "post_id").agg(F.sum("views").alias("views")) \
        .where(F.col("views") > 0)
    hist = per.groupBy("w", F.col("views").alias("v")).agg(F.count("*").alias("c"))
    wb = Window.partitionBy("w").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy("w")
    hist = (
        hist.withColumn("b_views", F.coalesce(F.sum(F.col("v") * F.col("c")).over(wb), F.lit(0)))
        .withColumn("b_posts", F.coalesce(F.sum("c").over(wb), F.lit(0)))
        .withColumn("total", F.sum(F.col("v") * F.col("c")).over(wall))
        .withColumn("n_posts", F.sum("c").over(wall))
    )
    crossing = (F.col("b_views") * 2 < F.col("total")) & ((F.col("b_views") + F.col("v") * F.col("c")) * 2 >= F.col("total"))
    need = F.ceil((F.col("total") - F.col("b_views") * 2) / (F.col("v") * 2))
    hist = hist.withColumn("hot_count", F.when(crossing, F.col("b_posts") + need)) \
        .withColumn("hot_views", F.when(crossing, F.col("b_views") + need * F.col("v")))
    return hist.groupBy("w").agg(
        F.max("hot_count").cast("long").alias("hot_count"),
        round_ratio(F.max("hot_views") * 100, F.max("total"), 1).cast("double").alias("hot_pct"),
        F.max("total").cast("long").alias("total"),
        F.max("n_posts").cast("long").alias("posts_with_views"))


def health_hot_of(views: DataFrame, today=TODAY, now=NOW) -> DataFrame:
    d = to_date(today)
    spark = views.sparkSession
    windows = []
    for k in HEALTH_DAYS:
        windows.append((f"c{k}", start_of(d - k * D), end_of(d)))
        windows.append((f"p{k}", start_of(d - 2 * k * D), end_of(d - k * D)))
    stats = hot_by_window(views, windows)
    spine = spark.createDataFrame([(k,) for k in HEALTH_DAYS], "days int")
    cur = stats.select(F.regexp_extract("w", r"^c(\d+)$", 1).try_cast("int").alias("days"),
                       F.col("hot_count").alias("cc"), F.col("hot_pct").alias("cp"), F.col("total").alias("ct"),
                       F.col("posts_with_views").alias("posts")) \
        .where(F.col("days").isNotNull())
    pri = stats.select(F.regexp_extract("w", r"^p(\d+)$", 1).try_cast("int").alias("days"),
                       F.col("hot_count").alias("pc"), F.col("total").alias("pt")).where(F.col("days").isNotNull())
    hist = _history(views, d, to_instant(now))
    j = attach_row(spine.join(cur, "days", "left").join(pri, "days", "left"), hist)
    enough = F.col("history") >= F.col("days") * 2
    cc = F.when(enough, F.coalesce("cc", F.lit(0))).otherwise(F.lit(0)).cast("long")
    cp = F.when(enough, F.coalesce("cp", F.lit(0.0))).otherwise(F.lit(0.0)).cast("double")
    posts = F.when(enough, F.coalesce("posts", F.lit(0))).otherwise(F.lit(0)).cast("long")
    pc = F.when(enough, F.coalesce("pc", F.lit(0))).otherwise(F.lit(0)).cast("long")
    ok = enough & (F.coalesce("ct", F.lit(0)) > 0) & (F.coalesce("pt", F.lit(0)) > 0) & (pc > 0)
    pct = F.when(ok, pct_change(cc, pc, 1))
    return j.select(
        F.col("days").cast("int"), cc.alias("current_count"), cp.alias("current_pct"), posts.alias("current_total"),
        pc.alias("previous_count"), pct.alias("pct"), F.when(pct.isNotNull(), _colour(pct)).alias("colour"),
    ).orderBy("days")


def overall_of(growth: DataFrame, hot: DataFrame) -> DataFrame:
    rated = growth.select("colour").unionByName(hot.select("colour")).where(F.col("colour").isNotNull())
    return rated.agg(
        F.when(F.count("*") == 0, "nodata")
        .when(F.count_if(F.col("colour") == "green") == F.count("*"), "green")
        .when(F.count_if(F.col("colour") == "red") == F.count("*"), "red")
        .otherwise("amber").alias("overall"),
        F.count("*").cast("int").alias("rated"))


def health_growth(spark: SparkSession, source_dir: str, today=TODAY, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """View growth over 1, 7, 28 and 90 days with daily mean, change and colour."""
    return health_growth_of(ingested(spark, source_dir, site).views, today, now)


def health_hot_pages(spark: SparkSession, source_dir: str, today=TODAY, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Change in hot-page count over 1, 7, 28 and 90 days with colour."""
    return health_hot_of(ingested(spark, source_dir, site).views, today, now)


def health_overall(spark: SparkSession, source_dir: str, today=TODAY, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """One verdict over the growth and hot-page rows that have enough data."""
    v = ingested(spark, source_dir, site).views
    return overall_of(health_growth_of(v, today, now), health_hot_of(v, today, now))


def site_health_report(spark: SparkSession, source_dir: str, today=TODAY, now=NOW,
                       site: Site = DEFAULT_SITE) -> DataFrame:
    """Nine rows: four of view growth, four of hot-page change, one overall verdict."""
    v = ingested(spark, source_dir, site).views
    g = health_growth_of(v, today, now)
    h = health_hot_of(v, today, now)
    o = overall_of(g, h)
    return (
        g.select(F.lit("views").alias("metric"), "days", "current", "prior", "pct", "colour")
        .unionByName(h.select(F.lit("hot_pages").alias("metric"), "days", F.col("current_count").alias("current"),
                              F.col("previous_count").alias("prior"), "pct", "colour"))
        .unionByName(o.select(F.lit("overall").alias("metric"), F.lit(None).cast("int").alias("days"),
                              F.lit(None).cast("long").alias("current"), F.lit(None).cast("long").alias("prior"),
                              F.lit(None).cast("double").alias("pct"), F.col("overall").alias("colour")))
    )
