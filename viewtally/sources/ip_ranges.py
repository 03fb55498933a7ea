"""Validate a downloaded address-to-country file into a normalised range table.

Overlap handling is a sweep over sorted start and end events. To keep every
window group bounded, ranges are split into buckets by the leading byte(s)
of the address (one byte for IPv4, two for IPv6): a range is copied into
each bucket it spans, so all ranges touching any address of a bucket meet
in that bucket. Every test made in a bucket is about real ranges, and every
overlap is seen in the bucket where the later range starts, so OR-ing the
per-bucket answers gives the exact pairwise result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions import ip
from viewtally.plans import store
from viewtally.sources.tables import read_table

RANGE_KEY = ["family", "lo", "hi", "country_code"]


def _trimmed(name: str) -> Column:
    """A column without ASCII white space at its ends."""
    return F.trim(F.col(name), F.lit(" \t\n\x0b\x0c\r"))


def parse_ranges(raw: DataFrame) -> DataFrame:
    """Normalise bounds and codes; ``reject_reason`` is NULL for a usable row."""
    raw = raw.withColumn("_s", _trimmed("range_start")).withColumn("_e", _trimmed("range_end"))
    raw = ip.with_ip_bytes(ip.with_ip_bytes(raw, "_s", "_bs"), "_e", "_be")
    bs, be = F.col("_bs"), F.col("_be")
    code = F.upper(_trimmed("country_code"))
    reason = (
        F.when(bs.isNull() | be.isNull(), F.lit("unparsable_bound"))
        .when(F.length(bs) != F.length(be), F.lit("family_mismatch"))
        .when(code.isNull() | ~code.rlike("^[A-Z]{2}$"), F.lit("invalid_code"))
    )
    return raw.select(
        "range_start", "range_end", F.col("country_code").alias("raw_code"),
        F.when(F.length(bs) == 4, F.lit(4)).otherwise(F.lit(6)).alias("family"),
        F.least(bs, be).alias("lo"), F.greatest(bs, be).alias("hi"),
        code.alias("country_code"), reason.alias("reject_reason"),
    )


def _bucket_bytes(family):
    return F.when(family == 4, F.lit(1)).otherwise(F.lit(2))


def _bucket_of(addr, family):
    return F.conv(F.hex(addr.substr(F.lit(1), _bucket_bytes(family))), 16, 10).cast("int")


def _copies(ranges: DataFrame) -> DataFrame:
    """One row per (range, bucket it spans); at most 256 or 65536 buckets per range."""
    return ranges.withColumn("b_lo", _bucket_of(F.col("lo"), F.col("family"))) \
        .withColumn("b_hi", _bucket_of(F.col("hi"), F.col("family"))) \
        .withColumn("bucket", F.explode(F.sequence("b_lo", "b_hi")))


def _events(copies: DataFrame) -> DataFrame:
    """Start (0), probe-at-start (1), probe-at-end (2) and end (3) events per copy."""
    ev = F.explode(F.array(
        F.struct(F.col("lo").alias("pos"), F.lit(0).alias("t")),
        F.struct(F.col("lo").alias("pos"), F.lit(1).alias("t")),
        F.struct(F.col("hi").alias("pos"), F.lit(2).alias("t")),
        F.struct(F.col("hi").alias("pos"), F.lit(3).alias("t")),
    ))
    return copies.select("*", ev.alias("ev")).select("*", "ev.pos", "ev.t").drop("ev")


def find_conflicts(ranges: DataFrame) -> DataFrame:
    """``conflict`` per distinct range: it overlaps a range with another code."""
    order = ["pos", "t", "lo", "hi", "country_code"]
    w_all = Window.partitionBy("family", "bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_code = Window.partitionBy("family", "bucket", "country_code").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_s = F.when(F.col("t") == 0, 1).otherwise(0)
    is_e = F.when(F.col("t") == 3, 1).otherwise(0)
    ev = (
        _events(_copies(ranges))
        .withColumn("s_all", F.sum(is_s).over(w_all))
        .withColumn("e_all", F.sum(is_e).over(w_all))
        .withColumn("s_code", F.sum(is_s).over(w_code))
        .withColumn("e_code", F.sum(is_e).over(w_code))
        .where(F.col("t").isin(1, 2))
    )
    other_cover = (F.col("s_all") - F.col("e_all")) - (F.col("s_code") - F.col("e_code"))
    other_starts = F.col("s_all") - F.col("s_code")
    per_bucket = ev.groupBy(*RANGE_KEY, "bucket").agg(
        F.max(F.when(F.col("t") == 1, other_cover)).alias("cover"),
        F.max(F.when(F.col("t") == 1, other_starts)).alias("s_at_lo"),
        F.max(F.when(F.col("t") == 2, other_starts)).alias("s_at_hi"),
    )
    hit = (F.col("cover") > 0) | (F.col("s_at_hi") > F.col("s_at_lo"))
    return per_bucket.groupBy(*RANGE_KEY).agg(F.bool_or(hit).alias("conflict"))


def merge_islands(ranges: DataFrame) -> DataFrame:
    """Union overlapping ranges (all of one code) into maximal ranges."""
    copies = _copies(ranges)
    ev = _events(copies).where(F.col("t").isin(0, 3))
    w = Window.partitionBy("family", "bucket").orderBy("pos", "t", "lo", "hi") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("cover", F.sum(F.when(F.col("t") == 0, 1).otherwise(-1)).over(w))
    starts = ev.where((F.col("t") == 0) & (F.col("bucket") == F.col("b_lo")) & (F.col("cover") == 1))
    ends = ev.where((F.col("t") == 3) & (F.col("bucket") == F.col("b_hi")) & (F.col("cover") == 0))

    def ranked(df: DataFrame) -> DataFrame:
        # Global order number = islands in earlier buckets + rank in the bucket.
        counts = df.groupBy("family", "bucket").agg(F.count("*").alias("n"))
        before = Window.partitionBy("family").orderBy("bucket") \
            .rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
        local = Window.partitionBy("family", "bucket").orderBy("pos")
        return df.withColumn("r", F.row_number().over(local)) \
            .join(F.broadcast(counts.select("family", "bucket", "base")), ["family", "bucket"]) \
            .withColumn("k", F.col("base") + F.col("r"))

    s = ranked(starts).select("family", "k", F.col("pos").alias("range_start"), "country_code")
    e = ranked(ends).select("family", "k", F.col("pos").alias("range_end"))
    return s.join(e, ["family", "k"]).select("family", "range_start", "range_end", "country_code")


def validate_ranges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted range table, rejected rows with reject_reason)."""
    parsed = store.cut(parse_ranges(raw))
    bad = parsed.where(F.col("reject_reason").isNotNull())
    good = parsed.where(F.col("reject_reason").isNull()).select(*RANGE_KEY).distinct()
    flagged = find_conflicts(good)
    accepted = flagged.where(~F.col("conflict")).select(*RANGE_KEY)
    conflicting = flagged.where(F.col("conflict")).select(
        *RANGE_KEY, F.lit("overlap_conflict").alias("reject_reason"))
    rejected = bad.select(
        "family", "lo", "hi", "country_code", "reject_reason",
        "range_start", "range_end", "raw_code",
    ).unionByName(conflicting, allowMissingColumns=True)
    return merge_islands(accepted), rejected


def load_ip_ranges(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Install the validated, non-overlapping range table of a downloaded file.

    ``out_dir``, by default a new folder below the checkpoint folder, receives the
    table as ``ip_ranges`` and the rejected rows with their reasons as
    ``ip_ranges_rejected``.
    """
    out = out_dir or store.new_store(spark, "ranges")
    table, rejected = validate_ranges(read_table(spark, source_dir, "ip_ranges"))
    store.write_table(rejected, os.path.join(out, "ip_ranges_rejected"))
    store.write_table(table, os.path.join(out, "ip_ranges"))
    return spark.read.parquet(os.path.join(out, "ip_ranges"))
