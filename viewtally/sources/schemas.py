"""Declared schemas of every input and stored table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _TS, _B, _I, _D = (T.LongType(), T.StringType(), T.TimestampType(),
                           T.BooleanType(), T.IntegerType(), T.DateType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


HITS = _schema(
    ("hit_id", _L), ("ts", _TS), ("logged_at", _TS), ("post_id", _L),
    ("client_id", _S), ("body", _S), ("header_referrer", _S),
    ("remote_addr", _S), ("cdn_client_ip", _S), ("forwarded_for", _S),
    ("real_ip", _S), ("cdn_country", _S), ("user_agent", _S),
    ("token_valid", _B), ("is_admin", _B),
)
POSTS = _schema(
    ("post_id", _L), ("title", _S), ("content", _S), ("excerpt", _S),
    ("post_type", _S), ("status", _S), ("published_at", _TS), ("url", _S),
)
COUNTERS = _schema(("post_id", _L), ("lifetime_views", _L))
COUNTER_EDITS = _schema(("edit_id", _L), ("ts", _TS), ("post_id", _L), ("new_count", _L))
VIEW_STORE = _schema(("post_id", _L), ("hour", _TS), ("views", _L))
NOT_FOUND_HITS = _schema(("request_id", _L), ("ts", _TS), ("url", _S), ("referrer", _S))
IP_RANGES_RAW = _schema(("range_start", _S), ("range_end", _S), ("country_code", _S))
UNBLOCKS = _schema(("unblock_id", _L), ("ts", _TS), ("ip_hash", _S), ("tier", _I))

# Stored rollups.
VIEWS = _schema(("post_id", _L), ("hour", _TS), ("views", _L))
REFERRERS = _schema(("post_id", _L), ("hour", _TS), ("referrer", _S), ("views", _L))
GEO = _schema(("post_id", _L), ("hour", _TS), ("country_code", _S), ("views", _L))
VISITORS = _schema(("visitor_hash", _S), ("post_id", _L), ("day", _D))
SESSIONS = _schema(("session_id", _S), ("post_id", _L), ("day", _D))
BLOCK_EVENTS = _schema(("ip_hash", _S), ("tier", _I), ("at", _TS), ("expires_at", _TS))
IP_RANGES = _schema(("family", _I), ("range_start", T.BinaryType()), ("range_end", T.BinaryType()), ("country_code", _S))
# Every distinct hit with its verdict. It has no address, only hashes and the country.
JUDGED_HITS = _schema(
    ("hit_id", _L), ("ts", _TS), ("date", _D), ("post_id", _L), ("client_id", _S), ("is_admin", _B), ("trusted", _B),
    ("hdr_country", _S), ("referrer", _S), ("session_id", _S), ("ip_hash", _S), ("visitor_hash", _S), ("country_code", _S),
    ("own_reason", _S),     # what rejects the hit whatever came before it
    ("kept", _B), ("gate_reason", _S), ("accepted", _B), ("reject_reason", _S), ("admitted", _B),
    # When the browser's views of the post, and the address's requests, began without a pause that resets the rules.
    ("viewing_since_us", _L), ("busy_since_us", _L),
)
# Further columns in the files of judged hits: until when the block or ban lasts that a hit started when it was last judged.
BLOCK_STARTS = _schema(("blocked_until_us", _L), ("banned_until_us", _L))
# The read-limit verdict of every hit, and when its address began to send requests without a pause.
READ_LIMITS = _schema(("hit_id", _L), ("ts", _TS), ("date", _D), ("ip_hash", _S), ("limited", _B), ("reading_since_us", _L))
LAST_LOGGED = _schema(("logged_at", _TS))
NOT_FOUND = _schema(("url", _S), ("referrer", _S), ("hits", _L),
                    ("first_seen", _TS), ("last_seen", _TS))

TABLES = {
    "hits": HITS, "posts": POSTS, "counters": COUNTERS,
    "counter_edits": COUNTER_EDITS, "view_store": VIEW_STORE,
    "not_found_hits": NOT_FOUND_HITS, "ip_ranges": IP_RANGES_RAW,
    "unblocks": UNBLOCKS,
}
