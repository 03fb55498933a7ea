"""Whole-page reports: the statistics page and the insights page in one result each.

Each panel is its own lazy DataFrame over the same stored rollups; the page
is their union in a long form (panel, rank, key, value, detail) so that one
request returns every panel, and the caller can split it by ``panel``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.plans import health, insights, posts, referrers, traffic
from viewtally.plans.common import PERIOD_FROM, PERIOD_TO, RANGE_FROM, RANGE_TO

PAGE_SCHEMA = "panel string, rank int, key string, value double, detail string"


def _panel(name: str, df: DataFrame, rank: Column | None, key: Column, value: Column,
           detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        key.cast("string").alias("key"), value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def _metrics(name: str, df: DataFrame, cols: list[str], rank: Column | None = None) -> DataFrame:
    stacked = df.select(*([rank.alias("_r")] if rank is not None else []), F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])).alias("m"))
    return _panel(name, stacked, F.col("_r") if rank is not None else None, F.col("m.k"), F.col("m.v"))


def _union(parts: list[DataFrame]) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def statistics_report(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                      site: Site = DEFAULT_SITE) -> DataFrame:
    """Chart series, period comparison, top lists and lifetime totals for a date range."""
    a = (spark, source_dir)
    series = traffic.series_auto(*a, first_day, last_day, site=site)
    cmp = health.compare_periods(*a, first_day, last_day, site=site)
    parts = [
        _panel("series", series, None, F.date_format("bucket", "yyyy-MM-dd HH:mm"), F.col("views"), F.col("grain")),
        _metrics("compare", cmp, ["views", "posts", "visitors", "hot_pages", "depth_p50", "depth_p95",
                                  "depth_mean", "depth_max", "sessions"],
                 F.when(F.col("period") == "current", 1).otherwise(2)),
        _panel("top_posts", posts.top_posts(*a, first_day, last_day, 10, site=site), F.col("rank"),
               F.col("post_id"), F.col("views"), F.col("title")),
        _panel("referrer_domains", referrers.top_referrer_domains(*a, first_day, last_day, 10, site=site),
               F.col("rank"), F.col("host"), F.col("views")),
        _panel("referrer_pages", referrers.top_referrer_pages(*a, first_day, last_day, 20, site=site),
               F.col("rank"), F.col("referrer"), F.col("views"), F.col("host")),
        _panel("countries", referrers.top_countries(*a, first_day, last_day, 20, site=site),
               F.col("rank"), F.col("country_code"), F.col("views")),
        _metrics("lifetime", traffic.lifetime_totals(*a, site=site), ["views", "visitors"]),
        _panel("all_time_top", posts.top_posts(*a, "1970-01-01", "9999-12-30", 10, site=site), F.col("rank"),
               F.col("post_id"), F.col("views"), F.col("title")),
    ]
    return _union(parts)


def insights_dashboard(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                       site: Site = DEFAULT_SITE) -> DataFrame:
    """KPIs, sources, landing pages, growth, countries, peak hours, trending posts and findings."""
    a = (spark, source_dir, first_day, last_day)
    kpi = insights.kpi(*a, site=site)
    parts = [
        _metrics("kpi", kpi, ["views", "prev_views", "views_pct", "visitors", "prev_visitors", "visitors_pct"]),
        _panel("traffic_sources", referrers.traffic_sources(*a, site=site), None, F.col("label"), F.col("views")),
        _panel("top_sources", referrers.share_of_total(*a, site=site), F.col("rank"), F.col("label"),
               F.col("views"), F.col("share")),
        _panel("landing_pages", referrers.landing_pages(*a, site=site), F.col("page_rank"),
               F.col("label"), F.col("views"), F.col("post_id")),
        _panel("referrer_growth", referrers.referrer_growth(*a, site=site), None,
               F.concat_ws("|", "label", F.col("bucket").cast("string")), F.col("views")),
        _panel("countries", referrers.countries_over_time(*a, site=site), None,
               F.concat_ws("|", "country_code", F.col("bucket").cast("string")), F.col("views")),
        _panel("peak_hours", traffic.peak_hours(*a, site=site), None,
               F.concat_ws("|", "dow", "hour"), F.col("views")),
        _panel("trending", insights.trending_posts(*a, site=site), F.col("rank"),
               F.concat_ws("|", "list", "post_id"), F.col("views"), F.col("pct")),
        _panel("new_vs_returning", insights.new_vs_returning(*a, site=site), None,
               F.col("post_id"), F.col("unique_visitors"), F.col("returning_pct")),
        _panel("summary", insights.smart_summary(*a, site=site, kpi_row=kpi), F.col("position"), F.col("kind"),
               F.col("value"), F.col("type")),
    ]
    return _union(parts)
