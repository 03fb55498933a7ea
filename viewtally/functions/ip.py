"""IP address column expressions, all built from JVM-side Spark functions.

Addresses become fixed-width big-endian bytes (4 for IPv4, 16 for IPv6), so
range tests are plain binary comparisons: Spark orders ``binary`` values as
unsigned byte strings, which equals numeric order for equal widths.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}(\.{_OCTET}){{3}}$"
_H = "[0-9A-Fa-f]{1,4}"
# Eight groups, or fewer around a single '::'; the tail may be a dotted quad.
_V6_FULL = rf"^({_H}:){{7}}{_H}$"
_V6_GAP = rf"^(({_H}:){{0,6}}{_H})?::(({_H}:){{0,6}}{_H})?$"
_V6_TAIL4 = rf"^(.*:)({_OCTET}(\.{_OCTET}){{3}})$"


def _v4_hex(s: Column) -> Column:
    """Eight hex digits of a valid dotted quad."""
    parts = F.split(s, r"\.")
    return F.concat(*[F.lpad(F.hex(parts.getItem(i).cast("int")), 2, "0") for i in range(4)])


def _group_count(part: Column) -> Column:
    return F.when(part == "", F.lit(0)).otherwise(F.size(F.split(part, ":")))


def _groups(part: Column) -> Column:
    return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))


def with_ip_bytes(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: big-endian bytes of the address text in ``src``, NULL when invalid.

    Built in steps so each intermediate is computed once per row; a single
    nested expression would repeat the IPv6 parser many times over.
    """
    tmp = f"__{out}_"
    s = F.col(src)
    v6 = F.instr(s, ":") > 0   # the IPv6 steps run only for texts that can be IPv6
    df = (
        df.withColumn(tmp + "tail4", F.when(v6, F.regexp_extract(s, _V6_TAIL4, 2)))
        .withColumn(tmp + "head", F.when(v6, F.regexp_extract(s, _V6_TAIL4, 1)))
    )
    tail4, head = F.col(tmp + "tail4"), F.col(tmp + "head")
    v4h = _v4_hex(tail4)
    df = df.withColumn(tmp + "t", F.when(v6, F.when(
        tail4 != "", F.concat(head, F.substring(v4h, 1, 4), F.lit(":"), F.substring(v4h, 5, 4))
    ).otherwise(s)))
    t = F.col(tmp + "t")
    df = (
        df.withColumn(tmp + "gap", F.instr(t, "::") > 0)
        .withColumn(tmp + "left", F.substring_index(t, "::", 1))
        .withColumn(tmp + "right", F.when(F.col(tmp + "gap"), F.substring_index(t, "::", -1)).otherwise(F.lit("")))
    )
    gap, left, right = F.col(tmp + "gap"), F.col(tmp + "left"), F.col(tmp + "right")
    df = df.withColumn(tmp + "n", F.when(v6, _group_count(left) + _group_count(right)))
    n = F.col(tmp + "n")
    valid6 = ((t.rlike(_V6_FULL) & ~gap) | (t.rlike(_V6_GAP) & (n <= 7)))
    groups = F.when(
        gap, F.concat(_groups(left), F.array_repeat(F.lit("0"), F.lit(8) - n), _groups(right))
    ).otherwise(F.split(t, ":"))
    df = df.withColumn(tmp + "g", F.when(v6, groups))
    g = F.col(tmp + "g")
    hex32 = F.concat(*[F.lpad(g.getItem(i), 4, "0") for i in range(8)])
    df = df.withColumn(out, F.when(v6, F.when(F.coalesce(valid6, F.lit(False)), F.unhex(hex32)))
                       .when(s.rlike(IPV4_RE), F.unhex(_v4_hex(s))))
    return df.drop(*[tmp + x for x in ("tail4", "head", "t", "gap", "left", "right", "n", "g")])


def ip_to_bytes(s: Column) -> Column:
    """Expression form of ``with_ip_bytes`` for small inputs such as literals.

    It repeats the parser for each use of ``s``; prefer ``with_ip_bytes`` on tables.
    """
    tail4 = F.regexp_extract(s, _V6_TAIL4, 2)
    head = F.regexp_extract(s, _V6_TAIL4, 1)
    v4h = _v4_hex(tail4)
    t = F.when(tail4 != "", F.concat(head, F.substring(v4h, 1, 4), F.lit(":"), F.substring(v4h, 5, 4))).otherwise(s)
    gap = F.instr(t, "::") > 0
    left = F.substring_index(t, "::", 1)
    right = F.when(gap, F.substring_index(t, "::", -1)).otherwise(F.lit(""))
    n = _group_count(left) + _group_count(right)
    groups = F.when(gap, F.concat(_groups(left), F.array_repeat(F.lit("0"), F.lit(8) - n), _groups(right))) \
        .otherwise(F.split(t, ":"))
    hex32 = F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")
    valid6 = (t.rlike(_V6_FULL) & ~gap) | (t.rlike(_V6_GAP) & (n <= 7))
    return F.when(s.rlike(IPV4_RE), F.unhex(_v4_hex(s))).when(F.coalesce(valid6, F.lit(False)), F.unhex(hex32))


def ip_family(s: Column) -> Column:
    """4 or 6 for a valid address text, else NULL."""
    b = ip_to_bytes(s)
    return F.when(F.length(b) == 4, F.lit(4)).when(F.length(b) == 16, F.lit(6))


def is_valid_ip(s: Column) -> Column:
    return F.coalesce(ip_to_bytes(s).isNotNull(), F.lit(False))


def cidr_bounds(cidr: str) -> tuple[int, bytes, bytes]:
    """(family, first address, last address) of a CIDR, as bytes."""
    net = ipaddress.ip_network(cidr.strip(), strict=False)
    return net.version, net.network_address.packed, net.broadcast_address.packed


def in_ranges(addr: Column, ranges: list[tuple[int, bytes, bytes]]) -> Column:
    """True when ``addr`` (bytes) lies in one of ``ranges``; a width mismatch never matches."""
    cond = F.lit(False)
    for _fam, lo, hi in ranges:
        cond = cond | ((F.length(addr) == len(lo)) & (addr >= F.lit(lo)) & (addr <= F.lit(hi)))
    return F.coalesce(cond, F.lit(False))


def in_cidrs(addr: Column, cidrs: tuple[str, ...] | list[str]) -> Column:
    return in_ranges(addr, [cidr_bounds(c) for c in cidrs])


# Address blocks that never reach a country lookup: private and reserved space.
NON_PUBLIC = (
    "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7",
    "0.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "240.0.0.0/4",
    "::/128", "::1/128", "fe80::/10", "::ffff:0:0/96",
)


def is_non_public(addr: Column) -> Column:
    return in_cidrs(addr, NON_PUBLIC)
