"""Exact splitting of hot keys for the order-dependent folds.

Every fold here forgets a key completely after an idle gap: the throttle and
ban after more than their longest window (no count, block or ban outlives
it), the dedup after more than 24 hours (the next view is kept), the read
limit after more than 60 seconds. Rows of one key separated by such a gap
can therefore be folded independently, by different tasks.

``with_segments`` adds ``seg``, the start time of the idle-gap segment of
each row of a hot key, and 0 for all other rows, which are not shuffled for
it. It never sorts a hot key in one task: window groups are (key, bucket)
where the bucket is a time slice at least as wide as the gap, so a gap can
only cross into the next slice. A small per-bucket summary carries the
previous slice's last time and the last segment start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is split by time slices once more than this many rows share it. The
# broadcast list of such keys is bounded by rows / HOT_ROWS and MAX_HOT_KEYS;
# hot keys beyond that bound are folded whole (still exact).
HOT_ROWS = 2_000_000
MAX_HOT_KEYS = 50_000
DAY_US = 86_400_000_000
# Groups of keys that are counted first: a hot key makes its group at least as large.
KEY_GROUPS = 4096


def hot_keys(df: DataFrame, keys: list[str], participates: Column, hot_rows: int = HOT_ROWS,
             limit: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys with more than ``hot_rows`` taking part rows, at most ``limit`` (largest first).

    Single keys are counted only in groups of keys that are large enough to hold a hot one.
    """
    taking_part, group = df.where(participates), F.pmod(F.hash(*keys), F.lit(KEY_GROUPS))
    groups = taking_part.groupBy(group.alias("_group")).agg(F.count("*").alias("_n"))
    large = [r[0] for r in groups.where(F.col("_n") > hot_rows).select("_group").collect()]
    counts = taking_part.where(group.isin(large)).groupBy(*keys).agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") > hot_rows).orderBy(F.desc("_n"), *keys).limit(limit).select(*keys)


def with_segments(df: DataFrame, keys: list[str], t_col: str, order_col: str, gap_us: int,
                  participates: Column, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``seg``: the start time of the idle-gap segment for rows of hot keys, 0 for all others.

    Whether any key is hot is checked first, so data without hot keys keeps the
    plain plan. ``df`` is read several times, so pass a stored table.
    """
    hot_list = hot_keys(df, keys, participates, hot_rows)
    if not hot_list.limit(1).collect():
        return df.withColumn("seg", F.lit(0).cast("long"))
    width = max(DAY_US, gap_us + 1)
    hot = F.broadcast(hot_list.withColumn("_hot", F.lit(True)))
    marked = df.withColumn("_part", F.coalesce(participates, F.lit(False))).join(hot, keys, "left") \
        .withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)) & F.col("_part"))
    others = marked.where(~F.col("_hot")).select(*df.columns, F.lit(0).cast("long").alias("seg"))
    b = marked.where("_hot").withColumn("_b", F.floor(F.col(t_col) / width))
    w = Window.partitionBy(*keys, "_b").orderBy(t_col, order_col)
    b = b.withColumn("_lag", F.lag(t_col).over(w))
    # The last time of the previous slice, and the last segment start of all
    # earlier slices (one row per key and slice).
    last_in_bucket = b.groupBy(*keys, "_b").agg(F.max(t_col).alias("_prev_max")) \
        .withColumn("_b", F.col("_b") + 1)
    rows = b.join(last_in_bucket, [*keys, "_b"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_max"))
    rows = rows.withColumn("_start", F.when(prev.isNull() | (F.col(t_col) - prev > gap_us), F.col(t_col)))
    rows = rows.withColumn("_local", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max("_start").alias("_bucket_start"))
    carry = per_bucket.withColumn("_carry", F.max("_bucket_start").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))) \
        .select(*keys, "_b", "_carry")
    rows = rows.join(carry, [*keys, "_b"], "left")
    return others.unionByName(rows.select(*df.columns, F.coalesce("_local", "_carry").cast("long").alias("seg")))
