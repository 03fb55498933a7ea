"""Post-level reports: top lists with titles, counters, widgets and search."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions.text import decode_entities, short_title
from viewtally.functions.timecols import lit_ts, to_instant, utc_date
from viewtally.plans import store
from viewtally.plans.common import (
    NOW, PERIOD_FROM, PERIOD_TO, RANGE_FROM, RANGE_TO, attach_row, dense_rank_by_buckets,
    in_days, sum0, top_n, top_n_per,
)
from viewtally.plans.ingest import ingested
from viewtally.sources.tables import read_counters, read_posts, read_table

# Post types that site search never returns.
INTERNAL_TYPES = (
    "revision", "nav_menu_item", "attachment", "custom_css", "customize_changeset",
    "oembed_cache", "user_request", "wp_block", "wp_template", "wp_template_part",
    "wp_global_styles", "wp_navigation",
)


# DuckDB references over the raw tables, for the queries SQL can state fully.
COUNTS_FOR_POSTS_SQL = """
SELECT p.post_id, CAST(coalesce(c.lifetime_views, 0) AS BIGINT) AS views
FROM (SELECT DISTINCT post_id FROM posts WHERE post_id > 0 AND status = 'publish') p
LEFT JOIN counters c USING (post_id)
"""

OVERRIDE_COUNTERS_SQL = """
SELECT e.edit_id, e.post_id,
       CAST(coalesce(lag(abs(e.new_count)) OVER (PARTITION BY e.post_id ORDER BY e.ts, e.edit_id),
                     c.lifetime_views, 0) AS BIGINT) AS old_count,
       CAST(abs(e.new_count) AS BIGINT) AS new_count
FROM counter_edits e LEFT JOIN counters c USING (post_id)
"""

SEARCH_POSTS_SQL = """
WITH c AS (
  SELECT post_id, title, published_at, coalesce(title, '') AS t
  FROM posts
  WHERE status = 'publish'
    AND post_type NOT IN ('revision', 'nav_menu_item', 'attachment', 'custom_css', 'customize_changeset',
                          'oembed_cache', 'user_request', 'wp_block', 'wp_template', 'wp_template_part',
                          'wp_global_styles', 'wp_navigation')
    AND (contains(lower(coalesce(title, '')), 'ai') OR contains(lower(coalesce(content, '')), 'ai')
         OR contains(lower(coalesce(excerpt, '')), 'ai'))
), tiered AS (
  SELECT *, CASE WHEN t = 'AI' OR contains(t, ' AI ') OR starts_with(t, 'AI ') OR ends_with(t, ' AI')
                      OR contains(t, ' AI:') OR contains(t, ' AI.') OR contains(t, ' AI,') THEN 0
                 WHEN contains(t, 'AI') THEN 1
                 WHEN contains(lower(t), 'ai') THEN 2 ELSE 3 END AS tier
  FROM c
)
SELECT CAST(row_number() OVER (ORDER BY tier, published_at DESC, post_id DESC) AS INTEGER) AS rank,
       post_id, CAST(tier AS INTEGER) AS tier, title, published_at
FROM tiered
QUALIFY rank <= 50
"""


# Over the stored geo rollup.
# DuckDB references over the stored tables; ``titles`` has the title and link that reports show for a post.
TOP_POSTS_SQL = """
WITH t AS (SELECT post_id, CAST(sum(views) AS BIGINT) AS views FROM views
           WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
           GROUP BY post_id ORDER BY views DESC, post_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, post_id, title, url, views
FROM t JOIN titles USING (post_id)
"""

POSTS_FOR_COUNTRY_SQL = TOP_POSTS_SQL.replace("FROM views", "FROM geo").replace("WHERE hour", "WHERE country_code = 'DE' AND hour")

POSTS_FOR_REFERRER_SQL = TOP_POSTS_SQL.replace("FROM views", "FROM referrers").replace("LIMIT 10", "LIMIT 25").replace(
    "WHERE hour", "WHERE regexp_matches(referrer, '^https?://www[.]google[.]com[.]example', 'i') AND hour")

POST_LOG_SUMMARY_SQL = """
SELECT post_id, CAST(sum(views) AS BIGINT) AS logged, min(hour) AS first_hour, max(hour) AS last_hour, any_value(lifetime_views) AS counter
FROM views LEFT JOIN old_counters USING (post_id) GROUP BY post_id
"""

AUDIT_COUNTERS_SQL = """
SELECT post_id, coalesce(lifetime_views, 0) AS counter, CAST(coalesce(n, 0) AS BIGINT) AS logged,
       greatest(0, counter - logged) AS unlogged, counter < logged AS mismatch
FROM old_counters FULL JOIN (SELECT post_id, sum(views) AS n FROM views GROUP BY post_id) USING (post_id)
"""

POST_COUNTRIES_SQL = """
SELECT post_id, country_code, CAST(sum(views) AS BIGINT) AS views FROM geo GROUP BY post_id, country_code
"""


POST_SERIES_SQL = """
SELECT post_id, 'day' AS grain, CAST(CAST(hour AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS bucket,
       CAST(sum(views) AS BIGINT) AS views
FROM views WHERE hour >= TIMESTAMPTZ '2026-01-01 23:59:59+00' GROUP BY 1, 3
UNION ALL
SELECT post_id, 'hour', hour, CAST(sum(views) AS BIGINT) FROM views
WHERE hour >= TIMESTAMPTZ '2026-06-28 23:59:59+00' GROUP BY 1, 3
"""

POST_TIMELINE_SQL = """
WITH d AS (
  SELECT post_id, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, sum(views) AS views FROM views
  WHERE hour >= TIMESTAMPTZ '2026-01-01 23:59:59+00' GROUP BY 1, 2
), r AS (
  SELECT post_id, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, referrer, sum(views) AS rv,
         regexp_replace(regexp_replace(regexp_extract(referrer, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1),
                        '^.*@', ''), ':[0-9]*$', '') AS host
  FROM referrers WHERE hour >= TIMESTAMPTZ '2026-01-01 23:59:59+00' GROUP BY 1, 2, 3
), f AS (SELECT *, regexp_replace(host, '^www\\.', '') = 'site.example' AS is_self FROM r),
s AS (SELECT post_id, day, sum(rv) AS self_hits FROM f WHERE is_self GROUP BY 1, 2),
e AS (SELECT post_id, day, referrer AS top_ref, rv AS ref_hits FROM f WHERE NOT is_self
      QUALIFY row_number() OVER (PARTITION BY post_id, day ORDER BY rv DESC, referrer) = 1)
SELECT d.post_id, d.day, CAST(d.views AS BIGINT) AS views, CAST(coalesce(s.self_hits, 0) AS BIGINT) AS self_hits,
       e.top_ref, CAST(coalesce(e.ref_hits, 0) AS BIGINT) AS ref_hits
FROM d LEFT JOIN s USING (post_id, day) LEFT JOIN e USING (post_id, day)
"""


# ---------------------------------------------------------------- operators

def post_labels(posts: DataFrame) -> DataFrame:
    """post_id, decoded title, url (only when published) and status."""
    return posts.select(
        F.col("post_id").alias("_pid"),
        decode_entities(F.col("title")).alias("_title"),
        F.when(F.col("status") == "publish", F.col("url")).otherwise(F.lit("")).alias("_url"),
        F.col("url").alias("_raw_url"),
    )


def attach(df: DataFrame, posts: DataFrame, mode: str = "keep") -> DataFrame:
    """Add title and url to rows with post_id.

    keep: a missing post is titled 'Post #<id>' with url ''. drop: rows of
    missing posts are removed. Apply after any limit, as the reports do.
    """
    labels = post_labels(posts)
    how = "left" if mode == "keep" else "inner"
    joined = df.join(labels, df["post_id"] == labels["_pid"], how)
    title = F.coalesce(F.col("_title"), F.concat(F.lit("Post #"), F.col("post_id").cast("string")))
    url = F.coalesce(F.col("_url"), F.lit(""))
    return joined.withColumn("title", title).withColumn("url", url).drop("_pid", "_title", "_url", "_raw_url")


def per_post(views: DataFrame) -> DataFrame:
    return views.groupBy("post_id").agg(F.sum("views").alias("views"))


def ranked_posts(per_post_views: DataFrame, posts: DataFrame, limit: int) -> DataFrame:
    top = top_n(per_post_views, [F.desc("views"), F.asc("post_id")], limit)
    return attach(top, posts).select(
        F.col("rank").cast("int"), "post_id", "title", "url", F.col("views").cast("long"))


def logged_per_post(views: DataFrame) -> DataFrame:
    return views.groupBy("post_id").agg(F.sum("views").alias("logged"))


def audit(counters: DataFrame, views: DataFrame) -> DataFrame:
    c = counters.select("post_id", F.col("lifetime_views").alias("counter"))
    j = c.join(logged_per_post(views), "post_id", "full")
    counter = F.coalesce("counter", F.lit(0)).cast("long")
    logged = F.coalesce("logged", F.lit(0)).cast("long")
    return j.select(
        "post_id", counter.alias("counter"), logged.alias("logged"),
        F.greatest(counter - logged, F.lit(0)).cast("long").alias("unlogged"),
        (counter < logged).alias("mismatch"),
    )


def resync(counters: DataFrame, views: DataFrame) -> DataFrame:
    a = audit(counters, views)
    new = F.greatest("counter", "logged").cast("long")
    return a.select("post_id", F.col("counter").alias("old_count"), new.alias("new_count"),
                    (new != F.col("counter")).alias("changed"))


def apply_edits(counters: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per edit with old and new value, the corrected counters table).

    Edits of one post are ordered by (ts, edit_id); the window per post is
    bounded by how often an administrator edits one counter.
    """
    w = Window.partitionBy("post_id").orderBy("ts", "edit_id")
    e = edits.join(counters.select("post_id", F.col("lifetime_views").alias("_stored")), "post_id", "left") \
        .withColumn("new_count", F.abs("new_count").cast("long"))
    per_edit = e.withColumn(
        "old_count",
        F.coalesce(F.lag("new_count").over(w), F.col("_stored"), F.lit(0)).cast("long"),
    ).select("edit_id", "post_id", "old_count", "new_count")
    final_edit = e.withColumn("_r", F.row_number().over(
        Window.partitionBy("post_id").orderBy(F.desc("ts"), F.desc("edit_id")))).where("_r = 1") \
        .select("post_id", F.col("new_count").alias("_final"))
    corrected = counters.join(final_edit, "post_id", "full").select(
        "post_id", F.coalesce("_final", "lifetime_views").cast("long").alias("lifetime_views"))
    return per_edit, corrected


def search_matches(posts: DataFrame, term: str) -> DataFrame:
    """Published, non-internal posts containing ``term`` (literal), with their tier.

    Tier 0: the term as a word of the title (exact case); 1: in the title with
    exact case; 2: in the title in any case; 3: in the content or excerpt.
    """
    t = term.strip()
    low = t.lower()
    title = F.coalesce(F.col("title"), F.lit(""))

    def has(c: Column, s: str) -> Column:
        return F.instr(c, s) > 0

    lt = F.lower(title)
    anywhere = has(lt, low) | has(F.lower(F.coalesce("content", F.lit(""))), low) \
        | has(F.lower(F.coalesce("excerpt", F.lit(""))), low)
    word = (
        (title == t) | has(title, f" {t} ") | title.startswith(f"{t} ") | title.endswith(f" {t}")
        | has(title, f" {t}:") | has(title, f" {t}.") | has(title, f" {t},")
    )
    tier = F.when(word, 0).when(has(title, t), 1).when(has(lt, low), 2).otherwise(3)
    return posts.where(
        (F.col("status") == "publish") & ~F.col("post_type").isin(*INTERNAL_TYPES) & anywhere
    ).withColumn("tier", tier.cast("int"))


def search_order() -> list[Column]:
    return [F.asc("tier"), F.desc("published_at"), F.desc("post_id")]


# ------------------------------------------------------------------ queries

def attach_posts(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every post with logged views, all time, with title and link (keep mode)."""
    r = ingested(spark, source_dir, site)
    return attach(per_post(r.views), read_posts(spark, source_dir)).select(
        "post_id", F.col("views").cast("long"), "title", "url")


def top_posts(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
              limit: int = 10, site: Site = DEFAULT_SITE) -> DataFrame:
    """The most viewed posts of a date range with title and link."""
    r = ingested(spark, source_dir, site)
    return ranked_posts(per_post(in_days(r.views, first_day, last_day)), read_posts(spark, source_dir), limit)


def posts_for_country(spark: SparkSession, source_dir: str, code: str = "de", first_day=RANGE_FROM,
                      last_day=RANGE_TO, limit: int = 10, site: Site = DEFAULT_SITE) -> DataFrame:
    """The most viewed posts from one country."""
    g = in_days(ingested(spark, source_dir, site).geo, first_day, last_day) \
        .where(F.col("country_code") == code.upper())
    return ranked_posts(per_post(g), read_posts(spark, source_dir), limit)


def posts_for_referrer(spark: SparkSession, source_dir: str, host: str = "www.google.com.example",
                       first_day=RANGE_FROM, last_day=RANGE_TO, limit: int = 25,
                       site: Site = DEFAULT_SITE) -> DataFrame:
    """Posts most visited from a referring host (a case-insensitive URL prefix test)."""
    ref = F.lower(F.col("referrer"))
    h = host.lower()
    rows = in_days(ingested(spark, source_dir, site).referrers, first_day, last_day) \
        .where(ref.startswith(f"http://{h}") | ref.startswith(f"https://{h}"))
    return ranked_posts(per_post(rows), read_posts(spark, source_dir), limit)


def counts_for_posts(spark: SparkSession, source_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Lifetime counts of published posts for a set of ids (every post by default)."""
    posts = read_posts(spark, source_dir)
    ids = ids if ids is not None else posts.select("post_id")
    wanted = ids.select("post_id").where(F.col("post_id") > 0).distinct()
    published = posts.where(F.col("status") == "publish").select("post_id")
    return wanted.join(published, "post_id", "left_semi") \
        .join(read_counters(spark, source_dir), "post_id", "left") \
        .select("post_id", F.coalesce("lifetime_views", F.lit(0)).cast("long").alias("views"))


def audit_counters(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Stored lifetime counter against logged views; mismatch when the counter is lower."""
    return audit(read_counters(spark, source_dir), ingested(spark, source_dir, site).views)


def resync_counters(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE,
                    out_dir: str | None = None) -> DataFrame:
    """Counters raised to the logged views where they fall short; never lowered.

    The resynced table is written to ``counters`` below ``out_dir``, by default a
    new folder below the checkpoint folder.
    """
    changes = resync(read_counters(spark, source_dir), ingested(spark, source_dir, site).views)
    _write_counters(changes.select("post_id", F.col("new_count").alias("lifetime_views")), out_dir)
    return changes


def _write_counters(counters: DataFrame, out_dir: str | None) -> None:
    out = out_dir or store.new_store(counters.sparkSession, "counters")
    store.write_table(counters, os.path.join(out, "counters"))


def override_counters(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Administrator counter edits applied in time order, with old and new values.

    The corrected table is written to ``counters`` below ``out_dir``, by default a
    new folder below the checkpoint folder.
    """
    per_edit, corrected = apply_edits(read_counters(spark, source_dir), read_table(spark, source_dir, "counter_edits"))
    _write_counters(corrected, out_dir)
    return per_edit


def post_log_summary(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per post: logged views, first and last hour, stored counter."""
    views = ingested(spark, source_dir, site).views
    s = views.groupBy("post_id").agg(
        F.sum("views").cast("long").alias("logged"), F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"))
    return s.join(read_counters(spark, source_dir), "post_id", "left").select(
        "post_id", "logged", "first_hour", "last_hour", F.col("lifetime_views").alias("counter"))


def posts_by_lifetime(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Published posts with a counter, highest counter first."""
    posts = read_posts(spark, source_dir).where(F.col("status") == "publish")
    j = posts.select("post_id", "title").join(read_counters(spark, source_dir), "post_id")
    top = top_n(j, [F.desc("lifetime_views"), F.asc("post_id")], limit)
    return top.select(F.col("rank").cast("int"), "post_id", decode_entities(F.col("title")).alias("title"),
                      F.col("lifetime_views").cast("long"))


def popular_posts(spark: SparkSession, source_dir: str, total: int = 10, window_days: int = 30,
                  now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """The popular-posts widget list with its fallback tiers; ``tier`` says which applied."""
    n = to_instant(now)
    views = ingested(spark, source_dir, site).views
    posts = read_posts(spark, source_dir)
    cand = posts.where((F.col("post_type") == "post") & (F.col("status") == "publish")) \
        .select("post_id", "published_at")
    since = n - dt.timedelta(days=window_days)
    win = views.where(F.col("hour") >= lit_ts(since)) if window_days > 0 else views
    win_views = win.groupBy("post_id").agg(F.sum("views").alias("w"))
    counters = read_counters(spark, source_dir).select("post_id", F.col("lifetime_views").alias("c"))
    history = views.agg(F.coalesce(
        F.floor((F.lit(int(n.timestamp())) - F.unix_seconds(F.min("hour"))) / 86400), F.lit(0)
    ).alias("history"))
    young = history.select((F.col("history") < window_days).alias("young"))
    v = attach_row(cand.join(win_views, "post_id", "left").join(counters, "post_id", "left"), young)
    t1 = F.when(F.col("young"), F.when(F.col("c") > 0, F.col("c")).otherwise(F.col("w")))
    tiers = F.array(
        F.struct(F.lit(1).alias("tier"), t1.alias("value")),
        F.struct(F.lit(2).alias("tier"), F.col("w").alias("value")),
        F.struct(F.lit(3).alias("tier"), F.col("c").alias("value")),
        F.struct(F.lit(4).alias("tier"), F.lit(None).cast("long").alias("value")),
    )
    rows = v.select("post_id", "published_at", F.explode(tiers).alias("x")) \
        .select("post_id", "published_at", "x.tier", "x.value") \
        .where((F.col("tier") == 4) | (F.col("value") > 0)) \
        .withColumn("_sort", F.when(F.col("tier") == 4, F.unix_micros("published_at")).otherwise(F.col("value")))
    best = rows.agg(F.min("tier").alias("tier"))
    chosen = rows.join(F.broadcast(best), "tier")
    order = [F.desc("_sort"), F.asc("post_id")]
    top = top_n(chosen, order, total)
    return top.select(F.col("rank").cast("int"), "post_id", F.col("tier").cast("int"),
                      F.col("value").cast("long").alias("views"))


def recent_posts(spark: SparkSession, source_dir: str, per_page: int = 10) -> DataFrame:
    """Published posts newest first, paged, with counters and the page count."""
    posts = read_posts(spark, source_dir).where((F.col("post_type") == "post") & (F.col("status") == "publish"))
    j = posts.select("post_id", "title", "published_at").join(read_counters(spark, source_dir), "post_id", "left")
    ranked = dense_rank_by_buckets(j, utc_date(F.col("published_at")),
                                   [F.desc("published_at"), F.desc("post_id")])
    pages = posts.agg(F.ceil(F.count("*") / per_page).cast("int").alias("pages"))
    return attach_row(ranked, pages).select(
        F.col("rank").cast("int"), F.ceil(F.col("rank") / per_page).cast("int").alias("page"),
        "post_id", decode_entities(F.col("title")).alias("title"), "published_at",
        F.coalesce("lifetime_views", F.lit(0)).cast("long").alias("views"), "pages")


def search_posts(spark: SparkSession, source_dir: str, term: str = "AI", limit: int = 50) -> DataFrame:
    """Published posts containing a literal term, best title matches and newest first."""
    m = search_matches(read_posts(spark, source_dir), term)
    top = top_n(m, search_order(), limit)
    return top.select(F.col("rank").cast("int"), "post_id", "tier", "title", "published_at")


def search_with_counts(spark: SparkSession, source_dir: str, term: str = "AI", limit: int = 10,
                       site: Site = DEFAULT_SITE) -> DataFrame:
    """Up to ten search matches with lifetime counter and logged views."""
    posts = read_posts(spark, source_dir)
    if len(term.strip().encode("utf-8")) < 2:
        return spark.createDataFrame([], "rank int, post_id bigint, title string, post_type string, "
                                         "counter bigint, logged bigint")
    top = top_n(search_matches(posts, term), search_order(), limit)
    logged = logged_per_post(ingested(spark, source_dir, site).views)
    return top.join(read_counters(spark, source_dir), "post_id", "left").join(logged, "post_id", "left").select(
        F.col("rank").cast("int"), "post_id", decode_entities(F.col("title")).alias("title"), "post_type",
        F.coalesce("lifetime_views", F.lit(0)).cast("long").alias("counter"),
        F.coalesce("logged", F.lit(0)).cast("long").alias("logged"))


def top_post_share(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                   site: Site = DEFAULT_SITE) -> DataFrame:
    """The period's top post when it took at least a fifth of all views."""
    from viewtally.functions.num import share_pct
    views = in_days(ingested(spark, source_dir, site).views, first_day, last_day)
    total = views.agg(sum0("views").alias("total"))
    top = per_post(views).orderBy(F.desc("views"), F.asc("post_id")).limit(1)
    posts = read_posts(spark, source_dir).select("post_id", decode_entities(F.col("title")).alias("title"))
    j = attach_row(top.join(posts, "post_id"), total) \
        .withColumn("pct", share_pct(F.col("views"), F.col("total")))
    return j.where((F.col("total") > 0) & (F.col("pct") >= 20)).select(
        "post_id", "title", short_title(F.col("title")).alias("short_title"),
        F.col("views").cast("long"), F.col("pct").cast("int"))


def post_series(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per post: sparse daily views over 180 days and hourly views over 48 hours."""
    n = to_instant(now)
    views = ingested(spark, source_dir, site).views
    daily = views.where(F.col("hour") >= lit_ts(n - dt.timedelta(days=180))) \
        .groupBy("post_id", utc_date(F.col("hour")).alias("d")).agg(F.sum("views").alias("views")) \
        .select("post_id", F.lit("day").alias("grain"),
                F.timestamp_micros(F.unix_date("d").cast("long") * 86_400_000_000).alias("bucket"), "views")
    hourly = views.where(F.col("hour") >= lit_ts(n - dt.timedelta(hours=48))) \
        .groupBy("post_id", F.col("hour").alias("bucket")).agg(F.sum("views").alias("views")) \
        .select("post_id", F.lit("hour").alias("grain"), "bucket", "views")
    return daily.unionByName(hourly).select("post_id", "grain", "bucket", F.col("views").cast("long"))


def post_countries(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """All-time views per post and country."""
    return ingested(spark, source_dir, site).geo.groupBy("post_id", "country_code") \
        .agg(F.sum("views").cast("long").alias("views"))


def post_referrers(spark: SparkSession, source_dir: str, limit: int = 10, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each post's ten biggest all-time referrers, query strings removed."""
    from viewtally.functions.urls import strip_query
    refs = ingested(spark, source_dir, site).referrers \
        .groupBy("post_id", strip_query(F.col("referrer")).alias("referrer")).agg(F.sum("views").alias("views"))
    top = top_n_per(refs, ["post_id"], [F.desc("views"), F.asc("referrer")], limit)
    return top.select("post_id", F.col("rank").cast("int"), "referrer", F.col("views").cast("long"))


def post_timeline(spark: SparkSession, source_dir: str, now=NOW, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per post and day over 180 days: views, self-referred views, top external referrer."""
    from viewtally.functions.urls import self_nowww, url_host
    n = to_instant(now)
    r = ingested(spark, source_dir, site)
    since = lit_ts(n - dt.timedelta(days=180))
    daily = r.views.where(F.col("hour") >= since).groupBy("post_id", utc_date(F.col("hour")).alias("day")) \
        .agg(F.sum("views").alias("views"))
    refs = r.referrers.where(F.col("hour") >= since) \
        .groupBy("post_id", utc_date(F.col("hour")).alias("day"), "referrer").agg(F.sum("views").alias("rv")) \
        .withColumn("is_self", self_nowww(url_host(F.col("referrer")), site.host))
    self_hits = refs.where("is_self").groupBy("post_id", "day").agg(F.sum("rv").alias("self_hits"))
    ext = top_n_per(refs.where(~F.col("is_self")), ["post_id", "day"], [F.desc("rv"), F.asc("referrer")], 1)
    ext = ext.select("post_id", "day", F.col("referrer").alias("top_ref"), F.col("rv").alias("ref_hits"))
    return daily.join(self_hits, ["post_id", "day"], "left").join(ext, ["post_id", "day"], "left").select(
        "post_id", "day", F.col("views").cast("long"),
        F.coalesce("self_hits", F.lit(0)).cast("long").alias("self_hits"),
        "top_ref", F.coalesce("ref_hits", F.lit(0)).cast("long").alias("ref_hits"))
