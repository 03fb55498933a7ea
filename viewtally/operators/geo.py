"""Address-to-country lookup as an equi-join on byte-prefix buckets.

A bare ``between`` join is a nested loop. Instead each validated range is
filed under the shortest byte prefix at which its two ends still differ in
only one byte (its common prefix plus one byte), so it needs at most 256
bucket rows. An address probes every prefix length (4 for IPv4, 16 for
IPv6). Because accepted ranges never overlap, at most three ranges share a
bucket at any one length, so the join fan-out is bounded and the join is an
ordinary shuffle or broadcast equi-join chosen by the optimiser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions import ip
from viewtally.plans import store


def _nbytes(family: Column) -> Column:
    return F.when(family == 4, F.lit(4)).otherwise(F.lit(16))


def range_buckets(ranges: DataFrame) -> DataFrame:
    """(family, plen, bucket, range_start, range_end, country_code) rows of a range table."""
    n = _nbytes(F.col("family"))
    hl, hh = F.hex("range_start"), F.hex("range_end")
    same = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: hl.substr(i * 2 - 1, F.lit(2)) == hh.substr(i * 2 - 1, F.lit(2)),
    )
    first_diff = F.array_position(same, False)
    lcp = F.when(first_diff == 0, n).otherwise(first_diff - 1)
    plen = F.least(lcp + 1, n)
    return (
        ranges.withColumn("plen", plen.cast("int"))
        .withColumn("_pre", hl.substr(F.lit(1), (F.col("plen") - 1) * 2))
        .withColumn("_b0", F.conv(hl.substr(F.col("plen") * 2 - 1, F.lit(2)), 16, 10).cast("int"))
        .withColumn("_b1", F.conv(hh.substr(F.col("plen") * 2 - 1, F.lit(2)), 16, 10).cast("int"))
        .withColumn("_v", F.explode(F.sequence("_b0", "_b1")))
        .withColumn("bucket", F.unhex(F.concat(F.col("_pre"), F.lpad(F.hex("_v"), 2, "0"))))
        .select("family", "plen", "bucket", "range_start", "range_end", "country_code")
    )


def geolocate(addresses: DataFrame, ranges: DataFrame, addr_col: str = "client_ip",
              bytes_col: str | None = None) -> DataFrame:
    """Country code per distinct address text of ``addresses``; '' when none applies.

    ``bytes_col`` names a column that already holds the parsed address; without
    it the distinct addresses are parsed and materialised first. Private and
    reserved addresses get '' without a lookup.
    """
    cols = [F.col(addr_col).alias("addr_text")] + ([F.col(bytes_col).alias("addr")] if bytes_col else [])
    addr = addresses.select(*cols).where(F.col("addr_text").isNotNull() & (F.col("addr_text") != "")).distinct()
    if not bytes_col:
        addr = store.cut(ip.with_ip_bytes(addr, "addr_text", "addr"))
    addr = addr.withColumn("family", F.when(F.length("addr") == 4, 4).otherwise(6)) \
        .withColumn("local", ip.is_non_public(F.col("addr")))
    probes = addr.where(F.col("addr").isNotNull() & ~F.col("local")) \
        .withColumn("plen", F.explode(F.sequence(F.lit(1), _nbytes(F.col("family"))))) \
        .withColumn("bucket", F.col("addr").substr(F.lit(1), F.col("plen")))
    found = probes.join(range_buckets(ranges), ["family", "plen", "bucket"]) \
        .where((F.col("addr") >= F.col("range_start")) & (F.col("addr") <= F.col("range_end"))) \
        .groupBy("addr_text").agg(F.min("country_code").alias("found"))
    return addr.join(found, "addr_text", "left").select(
        F.col("addr_text").alias(addr_col),
        F.coalesce(F.col("found"), F.lit("")).alias("country_code"),
    )
