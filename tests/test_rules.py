"""Hand-worked boundary cases of the individual rules, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtally.config import Site, Throttle
from viewtally.functions import urls
from viewtally.functions.num import pct_change, pct_change_half_up
from viewtally.operators import addresses, folds, rollups
from viewtally.operators.segments import with_segments
from viewtally.plans import health, traffic
from viewtally.plans.ingest import throttle_gated
from viewtally.plans.posts import search_matches
from viewtally.sources.hits import clean_referrer, clean_session_id, parse_body

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _hits(spark, seconds, key="k"):
    rows = [(i + 1, T0 + dt.timedelta(seconds=s), key, False) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "hit_id long, ts timestamp, ip_hash string, is_admin boolean")


def _throttle(spark, seconds, cfg, unblocks=None):
    out = folds.throttle(_hits(spark, seconds), unblocks, Site(throttle=cfg))
    verdicts, events = folds.split_throttle_output(out)
    acc = [r.accepted for r in verdicts.orderBy("hit_id").collect()]
    ev = sorted(((r.tier, (r.at.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) for r in events.collect()))
    return acc, ev


def test_session_depth_percentiles(spark):
    rows = [(f"s{d}", p, dt.date(2026, 6, 25)) for d in (1, 2, 3, 10) for p in range(d)]
    sessions = spark.createDataFrame(rows, "session_id string, post_id long, day date")
    r = traffic.depth_stats(sessions, "2026-06-24", "2026-06-30").first()
    assert (r.p50, r.p95, r.p99, r.mean, r.max, r.sessions) == (2, 3, 3, 4.0, 10, 4)
    empty = traffic.depth_stats(sessions, "2025-01-01", "2025-01-02").first()
    assert (empty.p50, empty.mean, empty.sessions) == (0, 0.0, 0)


@pytest.mark.parametrize("views,count,pct", [((5, 3, 2), 1, 50.0), ((4, 3, 3), 2, 70.0), ((), 0, 0.0)])
def test_hot_pages(spark, views, count, pct):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(views)], "post_id long, views long")
    r = traffic.hot_stats(df).first()
    assert (r.hot_count, r.hot_pct, r.total, r.posts_with_views) == (count, pct, sum(views), len(views))


def test_dedup_window_counts_from_last_kept(spark):
    hours = [0, 20, 24, 25, 40]
    rows = [(i + 1, T0 + dt.timedelta(hours=h), 7, "browser") for i, h in enumerate(hours)]
    rows += [(1, T0, 7, "browser")]  # a redelivered copy of the first row
    rows += [(10, T0, 7, None), (11, T0, 7, None)]
    hits = spark.createDataFrame(rows, "hit_id long, ts timestamp, post_id long, client_id string")
    kept = {r.hit_id: r.kept for r in folds.dedup_views(hits).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: True, 5: False, 10: True, 11: True}


def test_only_rows_of_hot_keys_get_segments(spark):
    days = [("busy", 0), ("busy", 0), ("busy", 5), ("busy", 6), ("calm", 3), ("calm", 9), (None, 1)]
    rows = [(i, key, day * 86_400_000_000 + i) for i, (key, day) in enumerate(days, 1)]
    df = spark.createDataFrame(rows, "id long, key string, t long")
    found = {r.id: r.seg for r in with_segments(df, ["key"], "t", "id", 2 * 86_400_000_000, F.col("key").isNotNull(), 2).collect()}
    assert found == {1: 1, 2: 1, 3: rows[2][2], 4: rows[2][2], 5: 0, 6: 0, 7: 0}


def test_hashes_are_shuffled_as_bytes(spark):
    digits = "0a" * 32
    visits = spark.createDataFrame([(digits, 1, T0.date()), (digits, 1, T0.date()), ("", 1, T0.date())], "visitor_hash string, post_id long, day date")
    people = rollups.rollup_visitors(visits)
    assert [r.visitor_hash for r in people.collect()] == [digits]
    assert "unhex" in people._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[1]
    # A command for something that is no address hash must not become one for every address.
    commands = spark.createDataFrame([(1, digits), (2, None), (3, "nobody"), (4, "0A" * 32), (5, "")], "unblock_id long, ip_hash string")
    found = {r.unblock_id: r.ip_hash for r in addresses.packed_commands(commands).collect()}
    assert found == {1: bytes.fromhex(digits), 2: None, 3: b"", 4: b"", 5: b""}


def test_throttle_idle_reset(spark):
    acc, ev = _throttle(spark, [0, 3000, 6000, 9000, 9601], Throttle(limit=3, window_s=3600))
    assert acc == [True, True, False, False, True]
    assert ev == [(1, 6000.0)]


def test_throttle_blocks_again_inside_a_long_window(spark):
    acc, ev = _throttle(spark, [0, 1, 2, 3700], Throttle(limit=3, window_s=7200, block_s=3600))
    assert acc == [True, True, False, False]
    assert ev == [(1, 2.0), (1, 3700.0)]


def test_ban_counts_throttled_requests(spark):
    acc, ev = _throttle(spark, [0, 1, 2, 3], Throttle(limit=2, ban_limit=4))
    assert acc == [True, False, False, False]
    assert ev == [(1, 1.0), (2, 3.0)]


def test_unblock_clears_block_and_count(spark):
    cmds = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=5), None, 1)],
                                 "unblock_id long, ts timestamp, ip_hash string, tier int")
    acc, _ = _throttle(spark, [0, 1, 2, 5, 6], Throttle(limit=2), cmds)
    # Blocked at 1; the command for every address at 5 acts before the hit at 5.
    assert acc == [True, False, False, True, False]


def test_read_flood_limit(spark):
    hits = _hits(spark, [0, 1, 2, 3, 62, 63]).drop("is_admin")
    got = [r.limited for r in folds.flag_read_floods(hits, Site(read_limit=2)).orderBy("hit_id").collect()]
    assert got == [False, False, True, True, False, False]


def test_labels_follow_needle_order(spark):
    df = spark.createDataFrame([("https://www.reddit.com/r/x",), ("https://www.google.de/",),
                                ("https://WWW.SITE.EXAMPLE/a",), ("not a url",)], "r string")
    host = urls.referrer_host(F.col("r"))
    got = [x.l for x in df.select(urls.source_label(host, "www.site.example").alias("l")).collect()]
    assert got == ["Twitter/X", "Google", "Self", "not a url"]


def test_change_and_colours(spark):
    df = spark.createDataFrame([(15, 10), (5, 10), (9, 0), (1050, 1000), (1051, 1000), (949, 1000), (5, 2)],
                               "cur long, prev long")
    rows = df.select(pct_change(F.col("cur"), F.col("prev")).alias("p"),
                     pct_change(F.col("cur"), F.col("prev"), 1).alias("p1"),
                     pct_change_half_up(F.col("cur"), F.col("prev")).alias("h")).collect()
    assert [r.p for r in rows] == [50, -50, None, 5, 5, -5, 150]
    p1 = [r.p1 for r in rows]
    assert p1[3:6] == [5.0, 5.1, -5.1]
    colours = df.select(health._colour(pct_change(F.col("cur"), F.col("prev"), 1)).alias("c")).collect()
    assert [c.c for c in colours][3:6] == ["amber", "green", "red"]
    halves = spark.createDataFrame([(195, 200), (205, 200)], "cur long, prev long").select(
        pct_change(F.col("cur"), F.col("prev")).alias("away"),
        pct_change_half_up(F.col("cur"), F.col("prev")).alias("up")).collect()
    assert [h.away for h in halves] == [-3, 3] and [h.up for h in halves] == [-2, 3]


def test_search_tiers(spark):
    posts = spark.createDataFrame([
        (1, "AI today", "", "", "post", "publish", T0), (2, "AI: today", "", "", "post", "publish", T0),
        (3, "Waiting", "", "", "post", "publish", T0), (4, "Other", "all about AI", "", "post", "publish", T0),
        (5, "AI", "", "", "revision", "publish", T0), (6, "AI", "", "", "post", "draft", T0)],
        "post_id long, title string, content string, excerpt string, post_type string, status string, published_at timestamp")
    got = {r.post_id: r.tier for r in search_matches(posts, " AI ").collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}


def test_shifted_periods():
    assert health.shifted_periods("2026-01-08", "2026-01-14")[2:] == (dt.date(2026, 1, 2), dt.date(2026, 1, 8))
    assert health.shifted_periods("2026-06-30", "2026-06-30")[2:] == (dt.date(2026, 6, 29), dt.date(2026, 6, 29))


def test_body_and_cleaning(spark):
    # Made-up request bodies covering the malformed shapes the tracker receives.
    bodies = ['{"referrer":"https://a.example/","session_id":"Ab-C_d"}', '{"referrer": 42, "session_id": ["x"]}',
              '[1,2]', 'not json', '', None, '{"session_id":"' + "z" * 80 + '"}']
    df = spark.createDataFrame([(b, "https://www.site.example/?p=1") for b in bodies], "body string, header_referrer string")
    rows = parse_body(df).select(
        "body_json", "body_bytes",
        clean_referrer(F.col("body_referrer"), F.col("header_referrer")).alias("ref"),
        clean_session_id(F.col("body_session_id")).alias("sid")).collect()
    assert [r.body_json for r in rows] == [True, True, False, False, False, False, True]
    assert rows[0].ref == "https://a.example/" and rows[0].sid == "AbCd"
    assert rows[1].ref == "https://www.site.example/?p=1" and rows[1].sid == ""
    assert rows[5].body_bytes == 0 and len(rows[6].sid) == 64


def test_body_with_text_after_the_object(spark):
    # Made-up bodies: an object followed by white space is valid, by anything else not.
    ends = {" \n": True, " garbage": False, "]": False, "}": False, ",{}": False, ',"b":1': False, "],[{}": False, "{}": False}
    df = spark.createDataFrame([('{"referrer":"a"}' + e,) for e in ends], "body string")
    assert {r.body[16:]: r.body_json for r in parse_body(df).collect()} == ends


def test_entity_decoding(spark):
    from viewtally.functions.text import decode_entities, short_title
    titles = ["&quot;x&quot; &apos; &#039; &#x27; &amp;amp;", "Fi &#8217; &hellip; &bogus; &#0; & plain", None, ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.d for r in df.select(decode_entities(F.col("t")).alias("d")).collect()]
    assert got == ["\"x\" ' ' ' &amp;", "Fi ’ … &bogus; &#0; & plain", None, ""]
    long = spark.createDataFrame([("x" * 53,), ("y" * 52,)], "t string")
    cut = [r.s for r in long.select(short_title(F.col("t")).alias("s")).collect()]
    assert cut == ["x" * 49 + "…", "y" * 52]


def test_numeric_entities_may_have_leading_zeros(spark):
    from viewtally.functions.text import decode_entities

    df = spark.createDataFrame([("it&#000000039;s &#x0000000000000000000026; &#00000000000000000000000000065;b",)], "t string")
    assert df.select(decode_entities(F.col("t"))).first()[0] == "it's & Ab"


def test_the_hit_that_starts_a_block_tells_until_when(spark):
    cfg = Throttle(limit=2, window_s=100, block_s=100, ban_limit=3, ban_window_s=1000, ban_s=500)
    reason = F.when(F.col("hit_id") == 4, "duplicate")
    hits = _hits(spark, [0, 10, 20, 30], "0a" * 32).withColumn("reject_reason", reason)
    judged = throttle_gated(hits, None, Site(throttle=cfg))
    end = lambda us: None if us is None else us / 1e6 - T0.timestamp()
    rows = [(r.hit_id, r.accepted, end(r.blocked_until_us), end(r.banned_until_us)) for r in judged.orderBy("hit_id").collect()]
    assert rows == [(1, True, None, None), (2, False, 110, None), (3, False, None, 520), (4, True, None, None)]
