"""Admission gates: the first failing check names why a view is not counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site


def reject_reason(site: Site = DEFAULT_SITE):
    """Ordered gate expression over a hit joined to its post (``p_status``, ``p_type``)."""
    pid = F.col("post_id")
    expr = F.when(~F.col("kept"), F.lit("duplicate"))
    expr = expr.when(F.col("body_bytes") > site.max_body_bytes, F.lit("body_too_large"))
    if site.paused:
        expr = expr.when(F.lit(True), F.lit("paused"))
    expr = expr.when(pid.isNull() | (pid <= 0), F.lit("invalid_id"))
    expr = expr.when(F.col("p_status").isNull(), F.lit("post_missing"))
    expr = expr.when(F.col("p_status") != "publish", F.lit("not_published"))
    if site.tracked_types:
        expr = expr.when(~F.col("p_type").isin(*site.tracked_types), F.lit("type_not_tracked"))
    if site.token_check:
        expr = expr.when(~F.coalesce(F.col("token_valid"), F.lit(False)), F.lit("token_invalid"))
    return expr


def admit(hits: DataFrame, posts: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``reject_reason`` to deduplicated hits (they carry ``kept``).

    Only three narrow post columns are joined, so the optimiser can
    broadcast the site-sized posts side when its measured size allows.
    """
    p = posts.select(
        F.col("post_id").alias("_pid"),
        F.col("status").alias("p_status"),
        F.col("post_type").alias("p_type"),
    )
    joined = hits.join(p, hits["post_id"] == p["_pid"], "left")
    return joined.withColumn("reject_reason", reject_reason(site)).drop("_pid", "p_status", "p_type")
