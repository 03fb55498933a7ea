"""Insights page: KPIs against the adjacent prior period and the summary findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.num import pct_change, ratio, share_pct
from viewtally.functions.timecols import end_of, lit_date, lit_ts, start_of, to_date, to_instant, utc_date
from viewtally.plans.common import PERIOD_FROM, PERIOD_TO, attach_row, hours_between, one_row, sum0, top_n, top_n_per
from viewtally.plans.ingest import ingested
from viewtally.plans.posts import attach
from viewtally.plans.referrers import labelled
from viewtally.sources.tables import read_posts

SECOND = dt.timedelta(seconds=1)

# DuckDB reference over the stored views and visitors rollups (views and visitors part of the KPIs).
# Without titles and links. ``posts`` is the site's own table.
NEW_VS_RETURNING_SQL = """
WITH t AS (SELECT post_id, CAST(sum(views) AS BIGINT) AS views FROM views
           WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
           GROUP BY post_id ORDER BY views DESC, post_id LIMIT 15),
n AS (SELECT DISTINCT post_id, visitor_hash FROM visitors WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'),
o AS (SELECT DISTINCT post_id, visitor_hash, true AS old FROM visitors WHERE day < DATE '2026-06-01'),
c AS (SELECT post_id, any_value(t.views) AS views, count(visitor_hash) AS u, count(visitor_hash) FILTER (old) AS r
      FROM t LEFT JOIN n USING (post_id) LEFT JOIN o USING (post_id, visitor_hash)
      WHERE post_id IN (SELECT post_id FROM posts) GROUP BY post_id)
SELECT post_id, views, u AS unique_visitors, u - r AS new_visitors, r AS returning_visitors,
       CAST(coalesce(round(100 * (u - r) / nullif(u, 0)), 0) AS INTEGER) AS new_pct,
       CAST(coalesce(round(100 * r / nullif(u, 0)), 0) AS INTEGER) AS returning_pct
FROM c
"""

TRENDING_POSTS_SQL = """
WITH v AS (SELECT post_id, CAST(coalesce(sum(views) FILTER (hour >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS BIGINT) AS views,
                  CAST(coalesce(sum(views) FILTER (hour < TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS BIGINT) AS prev_views
           FROM views WHERE hour BETWEEN TIMESTAMPTZ '2026-05-02 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00' GROUP BY post_id),
c AS (SELECT *, row_number() OVER (ORDER BY views DESC, post_id) AS n,
             CAST(round(100 * (views - prev_views) / nullif(prev_views, 0)) AS INTEGER) AS pct FROM v WHERE views > 0 QUALIFY n <= 100),
l AS (SELECT 'top' AS list, n AS place, * FROM c UNION ALL
      SELECT 'up', row_number() OVER (ORDER BY pct DESC, n), * FROM c WHERE pct > 0 UNION ALL
      SELECT 'down', row_number() OVER (ORDER BY pct, n), * FROM c WHERE pct < 0)
SELECT list, CAST(place AS INTEGER) AS rank, post_id, views, prev_views, pct FROM l WHERE place <= 20
"""

KPI_TOTALS_SQL = """
WITH v AS (
  SELECT coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'), 0) AS views,
         coalesce(sum(views) FILTER (WHERE hour BETWEEN TIMESTAMPTZ '2026-05-02 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'), 0) AS prev_views
  FROM views
), u AS (
  SELECT count(DISTINCT visitor_hash) FILTER (WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS visitors,
         count(DISTINCT visitor_hash) FILTER (WHERE day BETWEEN DATE '2026-05-02' AND DATE '2026-05-31') AS prev_visitors
  FROM visitors
)
SELECT CAST(views AS BIGINT) AS views, CAST(prev_views AS BIGINT) AS prev_views,
       CAST(CASE WHEN prev_views > 0 THEN round(CAST((views - prev_views) * 100 AS DECIMAL(22, 0)) / prev_views) END AS INTEGER) AS views_pct,
       CAST(visitors AS BIGINT) AS visitors, CAST(prev_visitors AS BIGINT) AS prev_visitors,
       CAST(CASE WHEN prev_visitors > 0 THEN round(CAST((visitors - prev_visitors) * 100 AS DECIMAL(22, 0)) / prev_visitors) END AS INTEGER) AS visitors_pct
FROM v, u
"""


def adjacent_prior(start, end) -> tuple[dt.datetime, dt.datetime]:
    """The period of the same length that ends one second before ``start``."""
    s, e = to_instant(start), to_instant(end)
    prior_end = s - SECOND
    return prior_end - (e - s), prior_end


def _bounds(first_day, last_day):
    return start_of(first_day), end_of(last_day)


def period_views(views: DataFrame, start, end) -> DataFrame:
    return hours_between(views, start, end)


def _visitors_between(visitors: DataFrame, start, end) -> DataFrame:
    return visitors.where(F.col("day").between(lit_date(to_date(start)), lit_date(to_date(end))))


def kpi(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
        site: Site = DEFAULT_SITE) -> DataFrame:
    r = ingested(spark, source_dir, site)
    s, e = _bounds(first_day, last_day)
    ps, pe = adjacent_prior(s, e)
    h = F.col("hour")
    views = hours_between(r.views, ps, e).agg(
        sum0(F.when(h.between(lit_ts(s), lit_ts(e)), F.col("views"))).alias("views"),
        sum0(F.when(h.between(lit_ts(ps), lit_ts(pe)), F.col("views"))).alias("prev_views"))
    d = F.col("day")
    vis = _visitors_between(r.visitors, ps, e).agg(
        F.count_distinct(F.when(d.between(lit_date(s.date()), lit_date(e.date())), F.col("visitor_hash")))
        .cast("long").alias("visitors"),
        F.count_distinct(F.when(d.between(lit_date(ps.date()), lit_date(pe.date())), F.col("visitor_hash")))
        .cast("long").alias("prev_visitors"))
    geo = hours_between(r.geo, s, e).where(F.col("country_code") != "") \
        .groupBy("country_code").agg(F.sum("views").alias("v")) \
        .orderBy(F.desc("v"), F.asc("country_code")).limit(1) \
        .select(F.col("country_code").alias("top_country"), F.col("v").cast("long").alias("top_country_views"))
    labels = labelled(hours_between(r.referrers, s, e), site.host).groupBy("label") \
        .agg(F.sum("views").alias("v"), F.first("is_self").alias("is_self"))
    top_label = labels.orderBy(F.desc("v"), F.asc("label")).limit(1).select(
        F.col("label").alias("top_label"), F.col("v").cast("long").alias("top_label_views"))
    top_ext = labels.where(~F.col("is_self")).orderBy(F.desc("v"), F.asc("label")).limit(1).select(
        F.col("label").alias("top_label_no_self"), F.col("v").cast("long").alias("top_label_no_self_views"))
    row = one_row(views, vis, geo, top_label, top_ext)
    return row.select(
        "views", "prev_views", pct_change(F.col("views"), F.col("prev_views")).alias("views_pct"),
        "visitors", "prev_visitors", pct_change(F.col("visitors"), F.col("prev_visitors")).alias("visitors_pct"),
        "top_country", "top_country_views", "top_label", "top_label_views",
        "top_label_no_self", "top_label_no_self_views")


def kpi_summary(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                site: Site = DEFAULT_SITE) -> DataFrame:
    """Views and visitors with change, top country and top source with and without Self."""
    return kpi(spark, source_dir, first_day, last_day, site)


def trending_posts(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                   candidates: int = 100, per_list: int = 20, site: Site = DEFAULT_SITE) -> DataFrame:
    """Top posts with prior views and change; the biggest risers and fallers."""
    r = ingested(spark, source_dir, site)
    s, e = _bounds(first_day, last_day)
    ps, pe = adjacent_prior(s, e)
    h = F.col("hour")
    per = hours_between(r.views, ps, e).groupBy("post_id").agg(
        sum0(F.when(h.between(lit_ts(s), lit_ts(e)), F.col("views"))).alias("views"),
        sum0(F.when(h.between(lit_ts(ps), lit_ts(pe)), F.col("views"))).alias("prev_views"))
    cand = top_n(per.where(F.col("views") > 0), [F.desc("views"), F.asc("post_id")], candidates, "cand_rank") \
        .withColumn("pct", pct_change(F.col("views"), F.col("prev_views")))
    # One pass over at most ``candidates`` rows: each row joins the lists it qualifies for.
    lists = cand.withColumn("list", F.explode(F.array(
        F.lit("top"), F.when(F.col("pct") > 0, F.lit("up")), F.when(F.col("pct") < 0, F.lit("down"))))) \
        .where(F.col("list").isNotNull())
    order = F.when(F.col("list") == "top", F.lit(0)).when(F.col("list") == "up", -F.col("pct")).otherwise(F.col("pct"))
    lists = top_n_per(lists.withColumn("_o", order), ["list"], [F.asc("_o"), F.asc("cand_rank")], per_list)
    return attach(lists, read_posts(spark, source_dir)).select(
        "list", F.col("rank").cast("int"), "post_id", "title", "url",
        F.col("views").cast("long"), F.col("prev_views").cast("long"), "pct")


def new_vs_returning(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                     limit: int = 15, site: Site = DEFAULT_SITE) -> DataFrame:
    """Unique, new and returning visitors of the top posts; returning means seen on the post before."""
    r = ingested(spark, source_dir, site)
    a, b = to_date(first_day), to_date(last_day)
    per = hours_between(r.views, start_of(a), end_of(b)).groupBy("post_id").agg(F.sum("views").alias("views"))
    top = per.orderBy(F.desc("views"), F.asc("post_id")).limit(limit)
    posts = read_posts(spark, source_dir).select("post_id", "title")
    top = attach(top.join(posts.select("post_id"), "post_id", "left_semi"), read_posts(spark, source_dir))
    d = F.col("day")
    # One pass over the top posts' visitor rows, one group per (post, visitor).
    seen = r.visitors.where(d <= lit_date(b)).join(F.broadcast(top.select("post_id")), "post_id") \
        .groupBy("post_id", "visitor_hash").agg(
            F.bool_or(d >= lit_date(a)).alias("now"), F.bool_or(d < lit_date(a)).alias("before"))
    counts = seen.groupBy("post_id").agg(
        F.count_if(F.col("now")).cast("long").alias("unique_visitors"),
        F.count_if(F.col("now") & F.col("before")).cast("long").alias("returning_visitors"))
    j = top.join(counts, "post_id", "left")
    uniq = F.coalesce("unique_visitors", F.lit(0)).cast("long")
    ret = F.coalesce("returning_visitors", F.lit(0)).cast("long")
    return j.select(
        "post_id", "title", F.col("views").cast("long"), uniq.alias("unique_visitors"),
        (uniq - ret).alias("new_visitors"), ret.alias("returning_visitors"),
        F.coalesce(share_pct(uniq - ret, uniq), F.lit(0)).alias("new_pct"),
        F.coalesce(share_pct(ret, uniq), F.lit(0)).alias("returning_pct"))


def new_countries(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                  shown: int = 8, site: Site = DEFAULT_SITE) -> DataFrame:
    """Countries with views now and none in the prior period: count and the first codes."""
    r = ingested(spark, source_dir, site)
    s, e = _bounds(first_day, last_day)
    ps, pe = adjacent_prior(s, e)
    g = hours_between(r.geo, ps, e).where(~F.col("country_code").isin("", "--"))
    cur = hours_between(g, s, e).select("country_code").distinct()
    prev = hours_between(g, ps, pe).select("country_code").distinct()
    fresh = cur.join(prev, "country_code", "left_anti")
    # Country codes are a closed set of a few hundred values.
    return fresh.agg(
        F.count("*").cast("long").alias("new_count"),
        F.slice(F.sort_array(F.collect_list("country_code")), 1, shown).alias("codes"))


def best_day(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
             site: Site = DEFAULT_SITE) -> DataFrame:
    """The date with most views of the period, earliest among ties."""
    s, e = _bounds(first_day, last_day)
    per = hours_between(ingested(spark, source_dir, site).views, s, e) \
        .groupBy(utc_date(F.col("hour")).alias("day")).agg(F.sum("views").cast("long").alias("views"))
    return per.where(F.col("views") > 0).orderBy(F.desc("views"), F.asc("day")).limit(1)


def source_concentration(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                         threshold: int = 30, site: Site = DEFAULT_SITE) -> DataFrame:
    """The top external source when it sent at least 30 percent of all views."""
    r = ingested(spark, source_dir, site)
    s, e = _bounds(first_day, last_day)
    total = hours_between(r.views, s, e).agg(sum0("views").alias("total"))
    top = labelled(hours_between(r.referrers, s, e), site.host).where(~F.col("is_self")) \
        .groupBy("label").agg(F.sum("views").alias("views")) \
        .orderBy(F.desc("views"), F.asc("label")).limit(1)
    j = attach_row(top, total).withColumn("pct", share_pct(F.col("views"), F.col("total")))
    return j.where((F.col("total") > 0) & (F.col("pct") >= threshold)).select(
        "label", F.col("views").cast("long"), "pct")


def fastest_growing_source(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                           site: Site = DEFAULT_SITE) -> DataFrame:
    """The external source with the best growth, given enough volume and 50% growth."""
    r = ingested(spark, source_dir, site)
    s, e = _bounds(first_day, last_day)
    ps, pe = adjacent_prior(s, e)
    h = F.col("hour")
    per = labelled(hours_between(r.referrers, ps, e), site.host).where(~F.col("is_self")).groupBy("label").agg(
        sum0(F.when(h.between(lit_ts(s), lit_ts(e)), F.col("views"))).alias("cur"),
        sum0(F.when(h.between(lit_ts(ps), lit_ts(pe)), F.col("views"))).alias("prev"))
    cand = per.where((F.col("cur") >= 10) & (F.col("prev") >= 5)) \
        .withColumn("g", ratio(F.col("cur") - F.col("prev"), F.col("prev")))
    best = cand.orderBy(F.desc("g"), F.desc("cur"), F.asc("label")).limit(1).where(F.col("g") >= 0.5)
    multiple = F.round(F.col("g") + 1, 1)
    shown = F.when(multiple >= 2, F.lit("multiple")).otherwise(F.lit("percent"))
    return best.select(
        "label", F.col("cur").cast("long"), F.col("prev").cast("long"),
        F.col("g").cast("double").alias("growth"), multiple.cast("double").alias("multiple"),
        shown.alias("shown_as"),
        F.when(shown == "percent", F.round(F.col("g") * 100, 0).cast("int")).alias("pct"))


def smart_summary(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                  site: Site = DEFAULT_SITE, kpi_row: DataFrame | None = None) -> DataFrame:
    """Up to six findings in a fixed order, each positive, negative or neutral.

    ``kpi_row`` lets a page that already built the KPIs share that plan.
    """
    args = (spark, source_dir, first_day, last_day)
    k = kpi_row if kpi_row is not None else kpi(*args, site=site)
    parts = [
        k.where(F.col("views_pct").isNotNull()).select(
            F.lit(1).alias("_o"), F.lit("direction").alias("kind"),
            F.when(F.col("views_pct") > 0, "positive").when(F.col("views_pct") < 0, "negative")
            .otherwise("neutral").alias("type"), F.abs("views_pct").cast("double").alias("value")),
        best_day(*args, site=site).select(F.lit(2).alias("_o"), F.lit("best_day").alias("kind"),
                                          F.lit("positive").alias("type"), F.col("views").cast("double").alias("value")),
        top_post_share_rows(*args, site=site).select(F.lit(3).alias("_o"), F.lit("top_post").alias("kind"),
                                                     F.lit("neutral").alias("type"), F.col("pct").cast("double").alias("value")),
        source_concentration(*args, site=site).select(F.lit(4).alias("_o"), F.lit("source").alias("kind"),
                                                      F.lit("neutral").alias("type"), F.col("pct").cast("double").alias("value")),
        new_countries(*args, site=site).where(F.col("new_count") > 0).select(
            F.lit(5).alias("_o"), F.lit("new_countries").alias("kind"), F.lit("positive").alias("type"),
            F.col("new_count").cast("double").alias("value")),
        fastest_growing_source(*args, site=site).select(
            F.lit(6).alias("_o"), F.lit("growth").alias("kind"), F.lit("positive").alias("type"),
            F.when(F.col("shown_as") == "multiple", F.col("multiple")).otherwise(F.col("pct")).cast("double").alias("value")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return top_n(u, [F.asc("_o")], 6, "position").select(
        F.col("position").cast("int"), "kind", "type", "value")


def top_post_share_rows(spark, source_dir, first_day, last_day, site):
    from viewtally.plans.posts import top_post_share
    return top_post_share(spark, source_dir, first_day, last_day, site)
