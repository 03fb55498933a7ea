"""Helpers shared by the report plans: range filters, ranking, one-row results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.timecols import end_of, lit_date, lit_ts, start_of, utc_date

# Report parameters the dashboards use unless a caller passes others.
TODAY = dt.date(2026, 6, 30)
NOW = dt.datetime(2026, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
RANGE_FROM, RANGE_TO = dt.date(2026, 6, 24), dt.date(2026, 6, 30)
PERIOD_FROM, PERIOD_TO = dt.date(2026, 6, 1), dt.date(2026, 6, 30)


def hours_between(df: DataFrame, start, end, col: str = "hour") -> DataFrame:
    """Rows whose bucket start lies in [start, end], both instants inclusive. Files of other dates are not read."""
    found = df.where(F.col(col).between(lit_ts(start), lit_ts(end)))
    if col == "hour" and "date" in df.columns:
        found = found.where(F.col("date").between(utc_date(lit_ts(start)), utc_date(lit_ts(end))))
    return found


def in_days(df: DataFrame, first_day, last_day, col: str = "hour") -> DataFrame:
    """Hour rows from first_day 00:00:00 to last_day 23:59:59."""
    return hours_between(df, start_of(first_day), end_of(last_day), col)


def days_between(df: DataFrame, first_day, last_day, col: str = "day") -> DataFrame:
    return df.where(F.col(col).between(lit_date(first_day), lit_date(last_day)))


def sum0(c: Column | str) -> Column:
    """SUM as bigint, 0 when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def sum_when(cond: Column, value: str = "views") -> Column:
    return sum0(F.when(cond, F.col(value)))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (a total order) numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window
    then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n) if n and n > 0 else df
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per(df: DataFrame, keys: list[str], order: list[Column], n: int,
              rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key group; the filter on row_number lets Spark
    cut each group to n rows before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def one_row(*parts: DataFrame) -> DataFrame:
    """Glue single-row aggregates with distinct columns into one row, without a join."""
    cols: list[str] = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    aligned = []
    for p in parts:
        aligned.append(p.select(*[
            F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]))
    u = aligned[0]
    for a in aligned[1:]:
        u = u.unionByName(a, allowMissingColumns=True)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def attach_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    ``one`` holds exactly one row, so broadcasting it is size-safe; the join
    key is a constant, which plans as a broadcast hash join.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")


def dense_rank_by_buckets(df: DataFrame, bucket: Column, order: list[Column],
                          rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` in a total ``order`` without a single-task window.

    ``bucket`` must be monotone in ``order`` (for example the date of the
    first sort key). Rows are numbered within their bucket, and each bucket
    is offset by the row count of the buckets before it, taken from a small
    per-bucket count table.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count("*").alias("_n"))
    ascending = _bucket_ascending(order)
    w_before = Window.orderBy(F.col("_bucket").asc() if ascending else F.col("_bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(w_before), F.lit(0)))
    local = Window.partitionBy("_bucket").orderBy(*order)
    return (
        b.withColumn("_r", F.row_number().over(local))
        .join(F.broadcast(counts.select("_bucket", "_base")), "_bucket")
        .withColumn(rank_col, (F.col("_base") + F.col("_r")).cast("int"))
        .drop("_bucket", "_base", "_r")
    )


def _bucket_ascending(order: list[Column]) -> bool:
    return "DESC" not in str(order[0]).upper()
