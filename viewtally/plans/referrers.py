"""Referrer and country reports.

Labels are row-local expressions on the referrers rollup (host regex plus an
ordered needle test), so labelling adds no join or shuffle; every report
groups the labelled rows of the range once, with no cap before grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions import urls
from viewtally.functions.num import share_pct
from viewtally.functions.text import decode_entities
from viewtally.functions.timecols import monday, utc_date
from viewtally.plans.common import (
    PERIOD_FROM, PERIOD_TO, RANGE_FROM, RANGE_TO, attach_row, in_days, sum0, top_n, top_n_per,
)
from viewtally.plans.ingest import ingested
from viewtally.sources.tables import read_posts


# DuckDB references over the stored rollups (geo, referrers), for the default
# parameters of the reports below.
TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(views) DESC, country_code) AS INTEGER) AS rank,
       country_code, CAST(sum(views) AS BIGINT) AS views
FROM geo
WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
  AND country_code <> ''
GROUP BY country_code
QUALIFY rank <= 20
"""

TOP_REFERRER_DOMAINS_SQL = """
WITH h AS (
  SELECT views, regexp_replace(regexp_replace(
           regexp_extract(referrer, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') AS a,
         referrer
  FROM referrers
  WHERE hour BETWEEN TIMESTAMPTZ '2026-06-24 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
), x AS (SELECT views, CASE WHEN a = '' THEN referrer ELSE a END AS host FROM h)
SELECT CAST(row_number() OVER (ORDER BY sum(views) DESC, host) AS INTEGER) AS rank,
       host, CAST(sum(views) AS BIGINT) AS views
FROM x
WHERE lower(host) <> 'www.site.example'
GROUP BY host
QUALIFY rank <= 10
"""


# Referrer rows of the insights period with host and source label, in DuckDB.
_LABELLED_SQL = """
WITH h AS (
  SELECT post_id, hour, referrer, views,
         regexp_replace(regexp_replace(
           regexp_extract(referrer, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') AS a
  FROM referrers
  WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
), x AS (
  SELECT *, CASE WHEN a = '' THEN referrer ELSE a END AS host FROM h
), l AS (
  SELECT *, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lh FROM x
)
SELECT post_id, hour, referrer, views, host,
  CASE WHEN contains(lh, 'www.site.example') THEN 'Self'
       WHEN contains(lh, 'google') THEN 'Google' WHEN contains(lh, 'bing') THEN 'Bing'
       WHEN contains(lh, 'yahoo') THEN 'Yahoo' WHEN contains(lh, 'duckduckgo') THEN 'DuckDuckGo'
       WHEN contains(lh, 'ecosia') THEN 'Ecosia' WHEN contains(lh, 'yandex') THEN 'Yandex'
       WHEN contains(lh, 'baidu') THEN 'Baidu' WHEN contains(lh, 'linkedin') THEN 'LinkedIn'
       WHEN contains(lh, 'facebook') THEN 'Facebook' WHEN contains(lh, 'instagram') THEN 'Instagram'
       WHEN contains(lh, 'twitter') THEN 'Twitter/X' WHEN contains(lh, 'x.com') THEN 'Twitter/X'
       WHEN contains(lh, 't.co') THEN 'Twitter/X' WHEN contains(lh, 'reddit') THEN 'Reddit'
       WHEN contains(lh, 'pinterest') THEN 'Pinterest' WHEN contains(lh, 'youtube') THEN 'YouTube'
       ELSE host END AS label
FROM l
"""

TOP_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(views) DESC, label) AS INTEGER) AS rank,
       label, CAST(sum(views) AS BIGINT) AS views, label = 'Self' AS is_self
FROM (""" + _LABELLED_SQL + """)
GROUP BY label
QUALIFY rank <= 15
"""

TRAFFIC_SOURCES_SQL = """
WITH lab AS (SELECT label, sum(views) AS views FROM (""" + _LABELLED_SQL + """) GROUP BY label),
tot AS (SELECT coalesce(sum(views), 0) AS t FROM views
        WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00')
SELECT label, CAST(views AS BIGINT) AS views, label = 'Self' AS is_self FROM lab
UNION ALL
SELECT 'Direct', CAST(t - (SELECT coalesce(sum(views), 0) FROM lab) AS BIGINT), false FROM tot
WHERE t - (SELECT coalesce(sum(views), 0) FROM lab) > 0
"""

# Without titles and links. ``posts`` is the site's own table.
LANDING_PAGES_SQL = """
WITH c AS (SELECT label, post_id, sum(views) AS v FROM (""" + _LABELLED_SQL + """) WHERE post_id > 0 GROUP BY label, post_id),
t AS (SELECT label, sum(v) AS n FROM c GROUP BY label ORDER BY n DESC, label LIMIT 10),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY v DESC, post_id) AS k FROM c JOIN t USING (label) QUALIFY k <= 5)
SELECT label, CAST(n AS BIGINT) AS label_total, label = 'Self' AS is_self, CAST(k AS INTEGER) AS page_rank, post_id, CAST(v AS BIGINT) AS views
FROM r WHERE post_id IN (SELECT post_id FROM posts)
"""

POSTS_BY_REFERRER_SQL = """
WITH c AS (SELECT label, post_id, sum(views) AS v FROM (""" + _LABELLED_SQL + """) WHERE post_id > 0 GROUP BY label, post_id),
l AS (SELECT label FROM c GROUP BY label ORDER BY sum(v) DESC, label LIMIT 8),
p AS (SELECT post_id FROM c GROUP BY post_id ORDER BY sum(v) DESC, post_id LIMIT 15)
SELECT post_id, label, CAST(coalesce(v, 0) AS BIGINT) AS views
FROM p CROSS JOIN l LEFT JOIN c USING (post_id, label) WHERE post_id IN (SELECT post_id FROM posts)
"""

POST_REFERRERS_SQL = """
SELECT post_id, CAST(rank AS INTEGER) AS rank, referrer, views FROM (
  SELECT post_id, split_part(referrer, '?', 1) AS referrer, CAST(sum(views) AS BIGINT) AS views,
         row_number() OVER (PARTITION BY post_id ORDER BY sum(views) DESC, split_part(referrer, '?', 1)) AS rank
  FROM referrers GROUP BY post_id, split_part(referrer, '?', 1)
) WHERE rank <= 10
"""

NEW_COUNTRIES_SQL = """
WITH cur AS (SELECT DISTINCT country_code FROM geo
             WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
               AND country_code NOT IN ('', '--')),
pri AS (SELECT DISTINCT country_code FROM geo
        WHERE hour BETWEEN TIMESTAMPTZ '2026-05-02 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
          AND country_code NOT IN ('', '--')),
n AS (SELECT country_code FROM cur EXCEPT SELECT country_code FROM pri)
SELECT CAST(count(*) AS BIGINT) AS new_count,
       coalesce(list_slice(list_sort(list(country_code)), 1, 8), []) AS codes
FROM n
"""


REFERRER_GROWTH_SQL = """
WITH r AS (SELECT label, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS bucket, views FROM (""" + _LABELLED_SQL + """)),
top AS (SELECT label FROM r GROUP BY label ORDER BY sum(views) DESC, label LIMIT 8),
b AS (SELECT DISTINCT bucket FROM r),
c AS (SELECT label, bucket, sum(views) AS v FROM r GROUP BY label, bucket)
SELECT top.label, b.bucket, CAST(coalesce(c.v, 0) AS BIGINT) AS views, top.label = 'Self' AS is_self
FROM top CROSS JOIN b LEFT JOIN c ON c.label = top.label AND c.bucket = b.bucket
"""

COUNTRIES_OVER_TIME_SQL = """
WITH r AS (SELECT country_code, CAST(hour AT TIME ZONE 'UTC' AS DATE) AS bucket, views FROM geo
           WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
             AND country_code <> ''),
top AS (SELECT country_code FROM r GROUP BY country_code ORDER BY sum(views) DESC, country_code LIMIT 5),
b AS (SELECT DISTINCT bucket FROM r),
c AS (SELECT country_code, bucket, sum(views) AS v FROM r GROUP BY country_code, bucket)
SELECT top.country_code, b.bucket, CAST(coalesce(c.v, 0) AS BIGINT) AS views
FROM top CROSS JOIN b LEFT JOIN c ON c.country_code = top.country_code AND c.bucket = b.bucket
"""

SOURCE_CONCENTRATION_SQL = """
WITH t AS (SELECT coalesce(sum(views), 0) AS total FROM views
           WHERE hour BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'),
s AS (SELECT label, sum(views) AS views FROM (""" + _LABELLED_SQL + """) WHERE label <> 'Self'
      GROUP BY label ORDER BY views DESC, label LIMIT 1)
SELECT s.label, CAST(s.views AS BIGINT) AS views,
       CAST(round(CAST(s.views * 100 AS DECIMAL(22, 0)) / t.total) AS INTEGER) AS pct
FROM s, t
WHERE t.total > 0 AND round(CAST(s.views * 100 AS DECIMAL(22, 0)) / t.total) >= 30
"""

FASTEST_GROWING_SOURCE_SQL = """
WITH cur AS (SELECT label, sum(views) AS v FROM (""" + _LABELLED_SQL + """) WHERE label <> 'Self' GROUP BY label),
prev_rows AS (
  SELECT regexp_replace(regexp_replace(
           regexp_extract(referrer, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '') AS a,
         referrer, views
  FROM referrers
  WHERE hour BETWEEN TIMESTAMPTZ '2026-05-02 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 23:59:59+00'
), pl AS (
  SELECT CASE WHEN a = '' THEN referrer ELSE a END AS host, views FROM prev_rows
), pll AS (
  SELECT host, views, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lh FROM pl
), prev AS (
  SELECT CASE WHEN contains(lh, 'www.site.example') THEN 'Self'
       WHEN contains(lh, 'google') THEN 'Google' WHEN contains(lh, 'bing') THEN 'Bing'
       WHEN contains(lh, 'yahoo') THEN 'Yahoo' WHEN contains(lh, 'duckduckgo') THEN 'DuckDuckGo'
       WHEN contains(lh, 'ecosia') THEN 'Ecosia' WHEN contains(lh, 'yandex') THEN 'Yandex'
       WHEN contains(lh, 'baidu') THEN 'Baidu' WHEN contains(lh, 'linkedin') THEN 'LinkedIn'
       WHEN contains(lh, 'facebook') THEN 'Facebook' WHEN contains(lh, 'instagram') THEN 'Instagram'
       WHEN contains(lh, 'twitter') THEN 'Twitter/X' WHEN contains(lh, 'x.com') THEN 'Twitter/X'
       WHEN contains(lh, 't.co') THEN 'Twitter/X' WHEN contains(lh, 'reddit') THEN 'Reddit'
       WHEN contains(lh, 'pinterest') THEN 'Pinterest' WHEN contains(lh, 'youtube') THEN 'YouTube'
       ELSE host END AS label, sum(views) AS v
  FROM pll GROUP BY 1
), g AS (
  SELECT cur.label, cur.v AS cur, prev.v AS prev,
         CAST(cur.v - prev.v AS DECIMAL(22, 0)) / prev.v AS g
  FROM cur JOIN prev USING (label)
  WHERE cur.v >= 10 AND prev.v >= 5
), best AS (SELECT * FROM g ORDER BY g DESC, cur DESC, label LIMIT 1)
SELECT label, CAST(cur AS BIGINT) AS cur, CAST(prev AS BIGINT) AS prev, CAST(g AS DOUBLE) AS growth,
       CAST(round(g + 1, 1) AS DOUBLE) AS multiple,
       CASE WHEN round(g + 1, 1) >= 2 THEN 'multiple' ELSE 'percent' END AS shown_as,
       CASE WHEN round(g + 1, 1) >= 2 THEN NULL ELSE CAST(round(g * 100) AS INTEGER) END AS pct
FROM best WHERE g >= 0.5
"""


# ---------------------------------------------------------------- operators

def labelled(refs: DataFrame, own_host: str) -> DataFrame:
    """Referrer rollup rows with host, label and is_self."""
    host = urls.referrer_host(F.col("referrer"))
    return refs.withColumn("host", host) \
        .withColumn("label", urls.source_label(F.col("host"), own_host)) \
        .withColumn("is_self", F.col("label") == urls.SELF_LABEL)


def label_totals(refs: DataFrame, own_host: str) -> DataFrame:
    return labelled(refs, own_host).groupBy("label").agg(
        F.sum("views").alias("views"), F.first("is_self").alias("is_self"))


def external_hosts(refs: DataFrame, own_host: str) -> DataFrame:
    h = refs.withColumn("host", urls.referrer_host(F.col("referrer")))
    return h.where(~urls.self_equal(F.col("host"), own_host))


def bucket_of(period_days: int) -> Column:
    d = utc_date(F.col("hour"))
    return monday(d) if period_days > 30 else d


def zero_filled_grid(rows: DataFrame, key: str, top_keys: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Views of each top key in every bucket that holds any row, 0 when none.

    The bucket list is the distinct buckets of ``rows`` (a few hundred at
    most); the top keys are a fixed handful, so their product is bounded.
    """
    buckets = rows.select("bucket").distinct()
    cells = rows.join(top_keys.select(key), key, "left_semi").groupBy(key, "bucket").agg(F.sum("views").alias("v"))
    grid = top_keys.withColumn("_b", F.lit(1)).join(
        F.broadcast(buckets.withColumn("_b", F.lit(1))), "_b").drop("_b")
    return grid.join(cells, [key, "bucket"], "left").select(
        key, "bucket", F.coalesce("v", F.lit(0)).cast("long").alias("views"), *(extra or []))


# ------------------------------------------------------------------ queries

def _refs(spark, source_dir, site, first_day=None, last_day=None) -> DataFrame:
    refs = ingested(spark, source_dir, site).referrers
    return refs if first_day is None else in_days(refs, first_day, last_day)


def referrer_hosts(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Host of every stored referrer, or the whole string when it has none."""
    refs = _refs(spark, source_dir, site).select("referrer").distinct()
    return refs.select("referrer", urls.referrer_host(F.col("referrer")).alias("host"))


def flag_self_referrals(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """The three self-referral rules for every stored referrer."""
    refs = _refs(spark, source_dir, site).select("referrer").distinct() \
        .withColumn("host", urls.referrer_host(F.col("referrer")))
    h = F.col("host")
    return refs.select(
        "referrer", urls.self_equal(h, site.host).alias("self_equal"),
        urls.self_contains(h, site.host).alias("self_contains"),
        urls.self_nowww(h, site.host).alias("self_nowww"))


def label_referrers(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """A source label for every stored referrer."""
    refs = _refs(spark, source_dir, site).select("referrer").distinct()
    return labelled(refs.withColumn("views", F.lit(0)), site.host).select("referrer", "label", "is_self")


def top_referrer_domains(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                         limit: int = 10, site: Site = DEFAULT_SITE) -> DataFrame:
    """External referring hosts ranked by views."""
    per_host = external_hosts(_refs(spark, source_dir, site, first_day, last_day), site.host) \
        .groupBy("host").agg(F.sum("views").alias("views"))
    top = top_n(per_host, [F.desc("views"), F.asc("host")], limit)
    return top.select(F.col("rank").cast("int"), "host", F.col("views").cast("long"))


def top_referrer_pages(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                       limit: int = 20, site: Site = DEFAULT_SITE) -> DataFrame:
    """External referring URLs ranked by views, with their host."""
    per_ref = external_hosts(_refs(spark, source_dir, site, first_day, last_day), site.host) \
        .groupBy("referrer", "host").agg(F.sum("views").alias("views"))
    top = top_n(per_ref, [F.desc("views"), F.asc("referrer")], limit)
    return top.select(F.col("rank").cast("int"), "referrer", "host", F.col("views").cast("long"))


def top_sources(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                limit: int = 15, site: Site = DEFAULT_SITE) -> DataFrame:
    """Source labels ranked by views, Self included, Direct excluded."""
    totals = label_totals(_refs(spark, source_dir, site, first_day, last_day), site.host)
    top = top_n(totals, [F.desc("views"), F.asc("label")], limit)
    return top.select(F.col("rank").cast("int"), "label", F.col("views").cast("long"), "is_self")


def share_of_total(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                   limit: int = 15, show_self: bool = True, site: Site = DEFAULT_SITE) -> DataFrame:
    """Shares of the visible source rows: of their sum and of the largest."""
    rows = top_sources(spark, source_dir, first_day, last_day, limit, site)
    if not show_self:
        rows = rows.where(~F.col("is_self"))
    whole = rows.agg(F.sum("views").alias("_sum"), F.max("views").alias("_max"))
    return attach_row(rows, whole).select(
        "rank", "label", "views", share_pct(F.col("views"), F.col("_sum")).alias("share"),
        share_pct(F.col("views"), F.col("_max")).alias("share_of_max"))


def traffic_sources(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                    site: Site = DEFAULT_SITE) -> DataFrame:
    """Every source label plus Direct: total views minus labelled views, when positive."""
    r = ingested(spark, source_dir, site)
    totals = label_totals(in_days(r.referrers, first_day, last_day), site.host)
    total = in_days(r.views, first_day, last_day).agg(sum0("views").alias("total"))
    labelled_sum = totals.agg(sum0("views").alias("lab"))
    direct = attach_row(total, labelled_sum).select(
        F.lit("Direct").alias("label"), (F.col("total") - F.col("lab")).alias("views"),
        F.lit(False).alias("is_self")).where(F.col("views") > 0)
    return totals.select("label", F.col("views").cast("long"), "is_self").unionByName(direct) \
        .orderBy(F.desc("views"), F.asc("label"))


def posts_by_referrer(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                      max_posts: int = 15, max_labels: int = 8, site: Site = DEFAULT_SITE) -> DataFrame:
    """Top posts by referred views against top labels, zero-filled; missing posts dropped."""
    rows = labelled(_refs(spark, source_dir, site, first_day, last_day).where(F.col("post_id") > 0), site.host)
    cells = rows.groupBy("post_id", "label").agg(F.sum("views").alias("v"))
    top_labels = cells.groupBy("label").agg(F.sum("v").alias("lv")) \
        .orderBy(F.desc("lv"), F.asc("label")).limit(max_labels).select("label")
    top_posts = cells.groupBy("post_id").agg(F.sum("v").alias("pv")) \
        .orderBy(F.desc("pv"), F.asc("post_id")).limit(max_posts).select("post_id")
    posts = read_posts(spark, source_dir).select(
        "post_id", decode_entities(F.col("title")).alias("title"), "url")
    kept_posts = top_posts.join(posts, "post_id")
    # At most max_posts x max_labels cells.
    grid = kept_posts.withColumn("_g", F.lit(1)).join(F.broadcast(top_labels.withColumn("_g", F.lit(1))), "_g").drop("_g")
    return grid.join(cells, ["post_id", "label"], "left").select(
        "post_id", "label", "title", "url", F.coalesce("v", F.lit(0)).cast("long").alias("views"))


def landing_pages(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                  max_labels: int = 10, max_pages: int = 5, site: Site = DEFAULT_SITE) -> DataFrame:
    """For each top source label: its total and its five most-visited posts."""
    rows = labelled(_refs(spark, source_dir, site, first_day, last_day).where(F.col("post_id") > 0), site.host)
    cells = rows.groupBy("label", "post_id").agg(F.sum("views").alias("views"), F.first("is_self").alias("is_self"))
    totals = cells.groupBy("label").agg(F.sum("views").alias("label_total"))
    top_labels = totals.orderBy(F.desc("label_total"), F.asc("label")).limit(max_labels)
    pages = top_n_per(cells.join(F.broadcast(top_labels), "label"), ["label"],
                      [F.desc("views"), F.asc("post_id")], max_pages, "page_rank")
    posts = read_posts(spark, source_dir).select(
        "post_id", decode_entities(F.col("title")).alias("title"), "url")
    return pages.join(posts, "post_id").select(
        "label", F.col("label_total").cast("long"), "is_self", F.col("page_rank").cast("int"),
        "post_id", "title", "url", F.col("views").cast("long"))


def referrer_growth(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                    period: int = 30, max_labels: int = 8, site: Site = DEFAULT_SITE) -> DataFrame:
    """Daily (or weekly) views of the top source labels, zero-filled over observed buckets."""
    rows = labelled(_refs(spark, source_dir, site, first_day, last_day), site.host) \
        .withColumn("bucket", bucket_of(period))
    top = rows.groupBy("label").agg(F.sum("views").alias("lv"), F.first("is_self").alias("is_self")) \
        .orderBy(F.desc("lv"), F.asc("label")).limit(max_labels).select("label", "is_self")
    return zero_filled_grid(rows, "label", top, ["is_self"])


def countries_over_time(spark: SparkSession, source_dir: str, first_day=PERIOD_FROM, last_day=PERIOD_TO,
                        period: int = 30, max_countries: int = 5, site: Site = DEFAULT_SITE) -> DataFrame:
    """Daily (or weekly) views of the top countries, zero-filled over observed buckets."""
    rows = in_days(ingested(spark, source_dir, site).geo, first_day, last_day) \
        .where(F.col("country_code") != "").withColumn("bucket", bucket_of(period))
    top = rows.groupBy("country_code").agg(F.sum("views").alias("cv")) \
        .orderBy(F.desc("cv"), F.asc("country_code")).limit(max_countries).select("country_code")
    return zero_filled_grid(rows, "country_code", top)


def top_countries(spark: SparkSession, source_dir: str, first_day=RANGE_FROM, last_day=RANGE_TO,
                  limit: int = 20, site: Site = DEFAULT_SITE) -> DataFrame:
    """Countries ranked by views; '' dropped, ZZ kept; limit 0 means all."""
    rows = in_days(ingested(spark, source_dir, site).geo, first_day, last_day).where(F.col("country_code") != "")
    per = rows.groupBy("country_code").agg(F.sum("views").alias("views"))
    top = top_n(per, [F.desc("views"), F.asc("country_code")], limit)
    return top.select(F.col("rank").cast("int"), "country_code", F.col("views").cast("long"))
