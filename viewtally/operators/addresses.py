"""Client address resolution, pseudonymisation and the country header.

All row-local column expressions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.config import DEFAULT_SITE, Site
from viewtally.functions import ip

_WS = " \t\n\r\x0b"


def _non_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) != ""


def salted_hash(addr: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the address followed by the salt; '' for ''."""
    return F.when(addr == "", F.lit("")).otherwise(F.sha2(F.concat(addr, F.lit(salt)), 256))


def visitor_hash(addr: Column, ip_hash: Column) -> Column:
    """The address hash, except '' for no address and for the loopback addresses."""
    return F.when(addr.isin("", "127.0.0.1", "::1"), F.lit("")).otherwise(ip_hash)


HASHES = ("ip_hash", "visitor_hash")


def once(rows: DataFrame) -> DataFrame:
    """Rows without the visitor hash where it only repeats the address hash: there it is NULL."""
    if not set(HASHES) <= set(rows.columns):
        return rows
    return rows.withColumn("visitor_hash", F.when(~F.col("visitor_hash").eqNullSafe(F.col("ip_hash")), F.col("visitor_hash")))


def repeated(rows: DataFrame) -> DataFrame:
    """Rows of ``once`` with every visitor hash again."""
    return rows.withColumn("visitor_hash", F.coalesce("visitor_hash", "ip_hash")) if set(HASHES) <= set(rows.columns) else rows


def in_bytes(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.unhex(c) for c in HASHES if c in rows.columns})


def packed(rows: DataFrame) -> DataFrame:
    """The address hashes as bytes, half as long as their hex digits, and none twice: for rows that are about to be moved."""
    return in_bytes(once(rows))


def unpacked(rows: DataFrame) -> DataFrame:
    """The address hashes as hex digits again."""
    return repeated(rows).withColumns({c: F.lower(F.hex(c)) for c in HASHES if c in rows.columns})


def packed_commands(unblocks: DataFrame) -> DataFrame:
    """Unblock commands for packed rows. Text that is no address hash stays one that no address has."""
    digits, found = F.col("ip_hash"), F.unhex("ip_hash")
    one = F.when(F.lower(F.hex(found)) == digits, found).otherwise(F.unhex(F.lit("")))
    return unblocks.withColumn("ip_hash", F.when(digits.isNotNull(), one))


def header_country(cdn_country: Column, trusted: Column) -> Column:
    """Country header of a trusted peer: trimmed, two characters, upper case; else ''."""
    return F.when(
        trusted & cdn_country.isNotNull(),
        F.upper(F.substring(F.trim(cdn_country, F.lit(_WS)), 1, 2)),
    ).otherwise(F.lit(""))


def final_country(code: Column) -> Column:
    """Unknown, Tor and empty codes all become 'ZZ'."""
    return F.when(code.isin("XX", "T1", "") | code.isNull(), F.lit("ZZ")).otherwise(code)


def client_candidate(site: Site = DEFAULT_SITE) -> Column:
    """The address text the resolution rules pick, trimmed; it may still be invalid."""
    cdn, fwd, real, peer = (F.col(c) for c in ("cdn_client_ip", "forwarded_for", "real_ip", "remote_addr"))
    cand = (
        F.when(F.col("trusted") & _non_empty(cdn), cdn)
        .when(_non_empty(fwd), F.substring_index(fwd, ",", 1))
        .when(_non_empty(real), real)
        .otherwise(peer)
    )
    return F.trim(cand, F.lit(_WS))


def with_trusted(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``trusted``: the connecting peer is inside a trusted CDN range."""
    return ip.with_ip_bytes(hits, "remote_addr", "_peer_bytes") \
        .withColumn("trusted", ip.in_cidrs(F.col("_peer_bytes"), site.trusted_proxies)) \
        .drop("_peer_bytes")


def with_client_ip(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add ``trusted``, ``client_ip`` ('' when the chosen candidate is invalid)
    and ``client_bytes``, the parsed address (NULL when invalid)."""
    df = with_trusted(hits, site).withColumn("_cand", client_candidate(site))
    df = ip.with_ip_bytes(df, "_cand", "_cand_bytes")
    return df.withColumn(
        "client_ip", F.when(F.col("_cand_bytes").isNotNull(), F.col("_cand")).otherwise(F.lit(""))
    ).withColumnRenamed("_cand_bytes", "client_bytes").drop("_cand")


def with_addresses(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add trusted, client_ip, ip_hash, visitor_hash and hdr_country to raw hits."""
    return (
        with_client_ip(hits, site)
        .withColumn("ip_hash", salted_hash(F.col("client_ip"), site.salt))
        .withColumn("visitor_hash", visitor_hash(F.col("client_ip"), F.col("ip_hash")))
        .withColumn("hdr_country", header_country(F.col("cdn_country"), F.col("trusted")))
    )
