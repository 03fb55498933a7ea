"""Referrer URL expressions: host extraction, self-referral rules and source labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Authority after 'scheme://' or a leading '//'.
_AUTHORITY_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"

# Source labels: the lower-cased host is tested for each needle in this
# order and the first match names the source.
SOURCE_NEEDLES = (
    ("google", "Google"), ("bing", "Bing"), ("yahoo", "Yahoo"),
    ("duckduckgo", "DuckDuckGo"), ("ecosia", "Ecosia"), ("yandex", "Yandex"),
    ("baidu", "Baidu"), ("linkedin", "LinkedIn"), ("facebook", "Facebook"),
    ("instagram", "Instagram"), ("twitter", "Twitter/X"), ("x.com", "Twitter/X"),
    ("t.co", "Twitter/X"), ("reddit", "Reddit"), ("pinterest", "Pinterest"),
    ("youtube", "YouTube"),
)
SELF_LABEL = "Self"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(c, _UPPER, _LOWER)


def url_host(ref: Column) -> Column:
    """Host of a URL (case and 'www.' kept); '' when it has no authority."""
    auth = F.regexp_extract(ref, _AUTHORITY_RE, 1)
    return F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")


def referrer_host(ref: Column) -> Column:
    """Host of a URL (case and 'www.' kept), or the whole string when it has none."""
    host = url_host(ref)
    return F.when(host == "", ref).otherwise(host)


def strip_www(c: Column) -> Column:
    return F.regexp_replace(c, r"^www\.", "")


def self_equal(host: Column, own_host: str) -> Column:
    return ascii_lower(host) == own_host.lower()


def self_contains(host: Column, own_host: str) -> Column:
    return F.instr(ascii_lower(host), own_host.lower()) > 0


def self_nowww(host: Column, own_host: str) -> Column:
    own = own_host[4:] if own_host.startswith("www.") else own_host
    return strip_www(host) == own


def source_label(host: Column, own_host: str, needles=SOURCE_NEEDLES) -> Column:
    """'Self', the first matching known source, or the host itself."""
    low = ascii_lower(host)
    expr = F.when(self_contains(host, own_host), F.lit(SELF_LABEL))
    for needle, label in needles:
        expr = expr.when(F.instr(low, needle) > 0, F.lit(label))
    return expr.otherwise(host)


def strip_query(ref: Column) -> Column:
    """The referrer cut before its first '?'."""
    return F.substring_index(ref, "?", 1)
