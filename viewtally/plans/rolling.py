"""Reports over overlapping hour windows, and daily traffic on the site's own clock.

Rows are tagged with every window they fall in, so one scan of a rollup serves
all windows of a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.num import round_ratio
from viewtally.functions.timecols import hour_of_day, lit_date, lit_ts, to_instant, utc_date
from viewtally.plans.common import NOW, days_between, hours_between, top_n_per
from viewtally.plans.health import hot_by_window
from viewtally.plans.ingest import ingested
from viewtally.plans.posts import attach
from viewtally.plans.referrers import external_hosts
from viewtally.sources.tables import read_posts

H = dt.timedelta(hours=1)
Spans = list[tuple[str, dt.datetime, dt.datetime]]


def tagged(rows: DataFrame, spans: Spans, column: str = "hour") -> DataFrame:
    """Rows once for each span that holds their hour or day, both ends inclusive, with its name as ``span``."""
    first, last = min(a for _, a, _ in spans), max(b for _, _, b in spans)
    literal, pick = (lit_date, days_between) if column == "day" else (lit_ts, hours_between)
    edge = (lambda t: t.date()) if column == "day" else (lambda t: t)
    names = F.array(*[F.when(F.col(column).between(literal(edge(a)), literal(edge(b))), F.lit(name)) for name, a, b in spans])
    return pick(rows, edge(first), edge(last), column).withColumn("span", F.explode(F.array_compact(names)))


def depth_by_span(sessions: DataFrame, spans: Spans) -> DataFrame:
    """Distribution of posts per session for each span of whole days, read from a histogram."""
    depth = tagged(sessions, spans, "day").groupBy("span", "session_id").agg(F.count("*").alias("depth"))
    hist = depth.groupBy("span", "depth").agg(F.count("*").alias("n"))
    span = Window.partitionBy("span")
    hist = hist.withColumns({"upto": F.sum("n").over(span.orderBy("depth")), "all": F.sum("n").over(span)})

    def percentile(p: int) -> F.Column:
        return F.min(F.when(F.col("upto") > F.floor((F.col("all") - 1) * p / 100), F.col("depth")))

    return hist.groupBy("span").agg(
        percentile(50).alias("depth_p50"), percentile(95).alias("depth_p95"),
        round_ratio(F.sum(F.col("depth") * F.col("n")), F.sum("n"), 1).cast("double").alias("depth_mean"),
        F.max("depth").alias("depth_max"), F.sum("n").alias("sessions"))


def compare_rolling_periods(spark: SparkSession, source_dir: str, now="2026-06-30 09:30:00", site: Site = DEFAULT_SITE) -> DataFrame:
    """The last 12 and 24 hours beside the same hours a day earlier.

    Visitors and sessions are known by date, so they count whole dates; beside the
    last 12 hours, sessions of all of yesterday stand for the day before.
    """
    r, now = ingested(spark, source_dir, site), to_instant(now)
    spans = [(f"{n}h {period}", now - n * H - back, now - back)
             for n in (12, 24) for period, back in (("current", 0 * H), ("prior", 24 * H))]
    yesterday = now - 24 * H
    depths = [(name, yesterday, yesterday) if name == "12h prior" else (name, a, b) for name, a, b in spans]
    hot = hot_by_window(r.views, spans).withColumnRenamed("w", "span")
    visitors = tagged(r.visitors, spans, "day").groupBy("span").agg(F.countDistinct("visitor_hash").alias("visitors"))
    found = spark.createDataFrame([(name, *name.split()) for name, *_ in spans], "span string, length string, period string")
    for part in (hot, visitors, depth_by_span(r.sessions, depths)):
        found = found.join(part, "span", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return found.select(
        "length", "period", count("total").alias("views"), count("posts_with_views").alias("posts"), count("visitors").alias("visitors"),
        count("hot_count").alias("hot_pages"), count("depth_p50").alias("depth_p50"), count("depth_p95").alias("depth_p95"),
        F.coalesce("depth_mean", F.lit(0.0)).alias("depth_mean"), count("depth_max").alias("depth_max"), count("sessions").alias("sessions"))


def _months_before(t: dt.datetime, months: int) -> dt.datetime:
    """The same time on the same day of an earlier month, or on that month's last day."""
    year, month = divmod(t.year * 12 + t.month - 1 - months, 12)
    end = dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)
    return t.replace(year=year, month=month + 1, day=min(t.day, end.day))


def dashboard_report(spark: SparkSession, source_dir: str, now=NOW, limit: int = 3, site: Site = DEFAULT_SITE) -> DataFrame:
    """Top posts, referring hosts and referring pages of five periods that end now."""
    r, now = ingested(spark, source_dir, site), to_instant(now)
    starts = {"hours": now - 12 * H, "day": now - 24 * H, "days": now - 168 * H, "month": now - 720 * H, "months": _months_before(now, 6)}
    spans = [(name, start, now) for name, start in starts.items()]

    def ranked(rows: DataFrame, item: str) -> DataFrame:
        counts = rows.groupBy("span", item).agg(F.sum("views").cast("long").alias("views"))
        return top_n_per(counts, ["span"], [F.desc("views"), F.asc(item)], limit)

    posts = attach(ranked(tagged(r.views, spans), "post_id"), read_posts(spark, source_dir))
    external = external_hosts(tagged(r.referrers, spans), site.host)
    lists = [("posts", posts, F.col("post_id"), "title")] + [
        (name, ranked(external, column), F.lit(None).cast("long"), column) for name, column in (("hosts", "host"), ("pages", "referrer"))]
    parts = [rows.select(F.col("span").alias("period"), F.lit(name).alias("list"), F.col("rank").cast("int"), post_id.alias("post_id"),
                         F.col(item).alias("item"), "views") for name, rows, post_id, item in lists]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_on_site_clock(admitted: DataFrame, zone: str) -> DataFrame:
    """Views, posts, visitors, sessions and the busiest hour of each date on the clocks of ``zone``.

    The hour that clocks show twice in autumn is one hour; the one they skip in spring has no views.
    """
    local = F.from_utc_timestamp("ts", zone)
    hits = admitted.select(utc_date(local).alias("day"), hour_of_day(local).alias("hour"), "post_id", "visitor_hash", "session_id")
    hours = hits.groupBy("day", "hour").agg(F.count("*").alias("views"))
    days = hours.groupBy("day").agg(F.sum("views").alias("views"), F.max(F.struct("views", (-F.col("hour")).alias("early"))).alias("peak"))
    some = lambda c: F.when(F.col(c) != "", F.col(c))
    people = hits.groupBy("day").agg(F.countDistinct("post_id").alias("posts"), F.countDistinct(some("visitor_hash")).alias("visitors"))
    # A session counts on each date that it first viewed some post.
    first = hits.where("session_id <> ''").groupBy("session_id", "post_id").agg(F.min("day").alias("day"))
    sessions = first.groupBy("day").agg(F.countDistinct("session_id").alias("sessions"))
    return days.join(people, "day").join(sessions, "day", "left").select(
        "day", "views", "posts", "visitors", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        (-F.col("peak.early")).cast("int").alias("peak_hour"), F.col("peak.views").alias("peak_views"))


def site_time_report(spark: SparkSession, source_dir: str, zone: str = "Australia/Sydney", site: Site = DEFAULT_SITE) -> DataFrame:
    """Daily traffic in the site's own time zone."""
    return daily_on_site_clock(ingested(spark, source_dir, site).verdicts.where("admitted"), zone)
