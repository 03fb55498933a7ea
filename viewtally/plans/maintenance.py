"""Broken-link log, rollup upserts and retention purges.

Plain Parquet has no MERGE, so an upsert writes each batch's rows under
``batch=<id>`` (a retry of the same id overwrites its own folder) and the
merged table is the upsert rule applied over the base and every batch.
Compaction writes that result as a new version folder; nothing is edited in
place, so a failed run leaves the previous version readable.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.operators import rollups
from viewtally.plans import insights, store, traffic
from viewtally.plans.common import TODAY, one_row, top_n
from viewtally.plans.ingest import ingested, open_rollups, reading
from viewtally.plans.site_tables import SiteTables
from viewtally.sources import schemas
from viewtally.sources.tables import read_table


# ------------------------------------------------------------ upsert store

class RollupStore:
    """A folder of batch deltas for one rollup, merged by that rollup's rule."""

    RULES = {
        "views": lambda df: rollups.merge_counts(df, ["post_id", "hour"]),
        "referrers": lambda df: rollups.merge_counts(df, ["post_id", "hour", "referrer"]),
        "geo": lambda df: rollups.merge_counts(df, ["post_id", "hour", "country_code"]),
        "visitors": rollups.merge_visitors,
        "sessions": rollups.merge_sessions,
        "not_found": rollups.merge_not_found,
        "counters": rollups.merge_counters,
    }
    SCHEMAS = {
        "views": schemas.VIEWS, "referrers": schemas.REFERRERS, "geo": schemas.GEO,
        "visitors": schemas.VISITORS, "sessions": schemas.SESSIONS, "not_found": schemas.NOT_FOUND,
        "counters": schemas.COUNTERS,
    }

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark, self.root, self.table = spark, root, table

    def batch_path(self, batch_id: str) -> str:
        return os.path.join(self.root, self.table, "deltas", f"batch={batch_id}")

    def put(self, batch_id: str, rows: DataFrame) -> None:
        """Write one batch's rows; repeating the same batch id replaces them."""
        rows.select(*self.SCHEMAS[self.table].fieldNames()).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self) -> DataFrame:
        """The merged table over every batch written so far."""
        deltas = os.path.join(self.root, self.table, "deltas")
        parts = self.spark.read.schema(self.SCHEMAS[self.table]).option("basePath", deltas) \
            .parquet(os.path.join(deltas, "batch=*"))
        return self.RULES[self.table](parts.select(*self.SCHEMAS[self.table].fieldNames()))

    def compact(self, version: str) -> DataFrame:
        """Write the merged table as a new version and return it."""
        out = os.path.join(self.root, self.table, "versions", version)
        store.write_table(self.read(), out)
        return self.spark.read.schema(self.SCHEMAS[self.table]).parquet(out)


# DuckDB references over the raw missing-page log.
ROLLUP_NOT_FOUND_SQL = """
SELECT substr('https://www.site.example' || coalesce(url, ''), 1, 512) AS url,
       substr(coalesce(referrer, ''), 1, 512) AS referrer,
       CAST(count(*) AS BIGINT) AS hits, min(ts) AS first_seen, max(ts) AS last_seen
FROM not_found_hits
GROUP BY 1, 2
"""

NOT_FOUND_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pairs, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits
FROM (""" + ROLLUP_NOT_FOUND_SQL + """)
"""

TOP_NOT_FOUND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, last_seen DESC, url, referrer) AS INTEGER) AS rank,
       url, referrer, hits, first_seen, last_seen
FROM (""" + ROLLUP_NOT_FOUND_SQL + """)
QUALIFY rank <= 50
"""


# ------------------------------------------------------------------ queries

def rollup_not_found(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE, out_dir: str | None = None,
                     batch_id: str = "request-log") -> DataFrame:
    """Merge the request log into the stored broken-link table and return that table.

    It has hits, first and last time per (URL, referrer) and lies below
    ``out_dir``, by default a new folder below the checkpoint folder. Logs with
    other batch ids add up; the same id again replaces its own rows.
    """
    table = RollupStore(spark, out_dir or store.new_store(spark, "not-found"), "not_found")
    table.put(batch_id, _broken_links(spark, source_dir, site))
    return table.read()


def _broken_links(spark: SparkSession, source_dir: str, site: Site) -> DataFrame:
    return rollups.rollup_not_found(read_table(spark, source_dir, "not_found_hits"), site.home_url)


def stored_broken_links(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """The broken-link table of the site's store, filled from the request log where the store has none yet."""
    tables = ingested(spark, source_dir, site).tables
    if "not_found" not in tables.days:
        tables.write("not_found", _broken_links(spark, source_dir, site))
        tables.publish()
    return tables.read("not_found")


def not_found_totals(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Number of (URL, referrer) pairs and total missing-page hits."""
    t = stored_broken_links(spark, source_dir, site)
    return t.agg(F.count("*").cast("long").alias("pairs"),
                 F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"))


def top_not_found(spark: SparkSession, source_dir: str, limit: int = 50, site: Site = DEFAULT_SITE) -> DataFrame:
    """The fifty most requested missing URLs with their referrers."""
    t = stored_broken_links(spark, source_dir, site)
    top = top_n(t, [F.desc("hits"), F.desc("last_seen"), F.asc("url"), F.asc("referrer")], limit)
    return top.select(F.col("rank").cast("int"), "url", "referrer", F.col("hits").cast("long"),
                      "first_seen", "last_seen")


def merge_rollups(spark: SparkSession, source_dir: str, batch_id: str = "hit-log",
                  site: Site = DEFAULT_SITE) -> DataFrame:
    """Upsert the hit log's hourly views into the stored hourly rollup."""
    root = store.new_store(spark, "merge")
    st = RollupStore(spark, root, "views")
    base = read_table(spark, source_dir, "view_store").dropDuplicates(["post_id", "hour"])
    st.put("base", base)
    st.put(batch_id, ingested(spark, source_dir, site).views)
    return st.compact("v1")


def purge(tables: SiteTables, name: str, today=TODAY, days: int = 90) -> DataFrame:
    """Take rows older than ``days`` (all with 0) out of a stored table and publish; reports rows ``deleted`` and ``remaining``.

    Only whole days go, so no file is written. Reports that open the tables afterwards no longer see those rows.
    """
    cutoff = dt.date.fromisoformat(str(today)[:10]) - dt.timedelta(days=days)
    held = tables.days.get(name, {})
    old = [d for d in held if days <= 0 or d < str(cutoff)]
    count = lambda which, part: tables.read(name, which).agg(F.count("*").alias(part))
    report = one_row(count(old, "deleted"), count(set(held) - set(old), "remaining"))
    if old:
        tables.drop_days(name, old)
        tables.publish()
    return report


def _trial(spark: SparkSession, source_dir: str, site: Site) -> SiteTables:
    """The site's tables on a line of their own, so that other reports keep what a purge takes away."""
    stored_broken_links(spark, source_dir, site)
    return ingested(spark, source_dir, site).tables.fork(f"purged-{uuid.uuid4().hex[:12]}")


def purge_visitors(spark: SparkSession, source_dir: str, today=TODAY, days: int = 90,
                   site: Site = DEFAULT_SITE) -> DataFrame:
    """Delete visitor rows older than the cut-off; report deleted and remaining."""
    return purge(_trial(spark, source_dir, site), "visitors", today, days)


def purge_not_found(spark: SparkSession, source_dir: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Empty the broken-link table (a purge with no retention)."""
    return purge(_trial(spark, source_dir, site), "not_found", TODAY, 0)


def purge_store(spark: SparkSession, source_dir: str, today=TODAY, days: int = 90, site: Site = DEFAULT_SITE) -> DataFrame:
    """Delete old visitor rows and all broken links, and show what reports read before and after."""
    tables = _trial(spark, source_dir, site)

    def figures(column: str) -> DataFrame:
        stats, returning = traffic.visitor_table_stats(spark, source_dir, site=site), insights.new_vs_returning(spark, source_dir, site=site)
        links = not_found_totals(spark, source_dir, site)
        found = {"visitor_rows": (stats, F.sum("rows")), "all_visitors": (stats, F.sum("visitors")),
                 "week_visitors": (traffic.unique_visitors(spark, source_dir, site=site), F.sum("visitors")),
                 "returning_visitors": (returning, F.sum("returning_visitors")),
                 "not_found_pairs": (links, F.sum("pairs")), "not_found_hits": (links, F.sum("hits")),
                 "views": (traffic.lifetime_totals(spark, source_dir, site=site), F.sum("views"))}
        parts = [rows.agg(F.coalesce(value, F.lit(0)).cast("long").alias(column)).select(F.lit(name).alias("figure"), column)
                 for name, (rows, value) in found.items()]
        return reduce(DataFrame.unionByName, parts)

    before = figures("before_purge")
    purge(tables, "visitors", today, days)
    purge(tables, "not_found", today, 0)
    with reading(spark, source_dir, open_rollups(SiteTables(spark, tables.root, tables.branch)), site):
        after = figures("after_purge")
    return before.join(after, "figure")
