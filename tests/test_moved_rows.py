"""How the ingest moves rows: countries reach hits where these are judged, and groups of a day need one shuffle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtally.config import Site
from viewtally.operators import folds, rollups

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("hot_key_rows", [2_000_000, 2], ids=["whole", "split"])
def test_judged_hits_get_the_country_of_their_address(spark, hot_key_rows):
    # Hits of "a" lie days apart, so that a split address has several parts.
    hits = spark.createDataFrame(
        [(i, START + dt.timedelta(days=3 * i), "a") for i in range(5)] + [(9, START, "b"), (10, START, "c")], "hit_id long, ts timestamp, ip_hash string")
    countries = spark.createDataFrame([("a", "DE"), ("b", "FR"), ("x", "US")], "hashed string, found string")
    judged = folds.throttle(hits, None, Site(hot_key_rows=hot_key_rows), countries=countries)
    assert {r.hit_id: r.found for r in judged.collect()} == {**dict.fromkeys(range(5), "DE"), 9: "FR", 10: None}
    assert judged.count() == 7


def test_dealt_rows_are_grouped_without_another_shuffle(spark, capsys):
    rows = [(1, START, "DE", "https://news.example/a", "v"), (1, START, "DE", "https://news.example/a", "v"), (1, START, "FR", "", "")]
    views = rollups.with_buckets(spark.createDataFrame(
        rows, "post_id long, ts timestamp, country_code string, referrer string, visitor_hash string"))
    deal = lambda part, *keys: part.withColumn("part", F.pmod(F.hash(*keys), F.lit(3))).repartition("day", "part")
    for rollup in (rollups.rollup_geo, rollups.rollup_referrers, rollups.rollup_visitors):
        dealt = rollup(views, deal)
        dealt.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, rollup(views).collect()))
