"""The Spark ingest job against the brute-force model, on the small and the odd tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests import model
from viewtally.config import Site
from viewtally.plans import guard
from viewtally.plans.ingest import run_ingest


def _load(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


@pytest.fixture(scope="module", params=[("sf0.001", None), ("odd", None), ("odd", 5)],
                ids=["small", "odd", "odd-split-hot-keys"])
def both(request, spark, data_root):
    folder, hot_rows = request.param
    d = os.path.join(data_root, folder)
    # A tiny hot-key threshold splits almost every key into idle-gap segments.
    site = Site() if hot_rows is None else Site(hot_key_rows=hot_rows)
    spark_out = run_ingest(spark, d, site)
    ref = model.ingest(_load(d, "hits"), _load(d, "posts"), _load(d, "ip_ranges"), _load(d, "unblocks"))
    return spark_out, ref


def test_per_hit_decisions(both):
    r, (p, _, _, _) = both
    v = r.verdicts.select("hit_id", "kept", "gate_reason", "ip_hash", "visitor_hash",
                          "trusted", "hdr_country", "referrer", "session_id").toPandas()
    m = v.merge(p, on="hit_id", suffixes=("", "_ref"))
    assert len(v) == len(p) == len(m)
    for col in ["kept", "ip_hash", "visitor_hash", "trusted", "hdr_country", "referrer", "session_id"]:
        bad = m[m[col] != m[col + "_ref"]]
        assert bad.empty, (col, bad[["hit_id", col, col + "_ref"]].head())
    g = m.gate_reason.fillna("-") != m.gate_reason_ref.fillna("-")
    assert not g.any(), m[g][["hit_id", "gate_reason", "gate_reason_ref"]].head()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_client_addresses(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    p, *_ = model.ingest(_load(d, "hits"), _load(d, "posts"), _load(d, "ip_ranges"), _load(d, "unblocks"))
    assert {tuple(r) for r in guard.resolve_client_ip(spark, d).collect()} == set(zip(p.hit_id, p.client_ip))


def test_throttle_and_events(both):
    r, (p, _, events, _) = both
    v = r.verdicts.where("gate_reason is null").select("hit_id", "accepted").toPandas()
    ref = p[p.gate_reason.isna()][["hit_id", "accepted"]]
    m = v.merge(ref, on="hit_id", suffixes=("", "_ref"))
    assert len(m) == len(v) == len(ref)
    assert (m.accepted == m.accepted_ref.astype(bool)).all()
    ev = r.block_events.toPandas()
    got = sorted((int(e.tier), e.ip_hash, int(pd.Timestamp(e.at).value // 1000)) for e in ev.itertuples())
    want = sorted((t, k, at) for t, k, at, _ in events)
    assert got == want


def test_ranges(both, spark):
    r, (_, _, _, ranges) = both
    got = sorted((int(x.family), int.from_bytes(x.range_start, "big"), int.from_bytes(x.range_end, "big"),
                  x.country_code) for x in r.ranges.collect())
    assert got == ranges


def test_rollups(both):
    r, (_, adm, _, _) = both
    views = r.views.toPandas()
    want = adm.groupby(["post_id", "hour"]).size().rename("views").reset_index()
    want["hour"] = want["hour"].dt.tz_convert(None) if want["hour"].dt.tz is not None else want["hour"]
    views["hour"] = pd.to_datetime(views["hour"])
    if views["hour"].dt.tz is not None:
        views["hour"] = views["hour"].dt.tz_convert(None)
    a = views.sort_values(["post_id", "hour"]).reset_index(drop=True)
    b = want.sort_values(["post_id", "hour"]).reset_index(drop=True)
    assert a["views"].sum() == len(adm)
    pd.testing.assert_frame_equal(a[["post_id", "hour", "views"]], b[["post_id", "hour", "views"]], check_dtype=False)
    geo = r.geo.toPandas().groupby("country_code")["views"].sum().sort_index()
    gw = adm.groupby("country_code").size().sort_index()
    assert geo.to_dict() == gw.to_dict()


def _cmp(got, want, keys):
    g = sorted(tuple(r[k] for k in keys) for r in got.collect())
    w = sorted(tuple(r[k] for k in keys) for r in want.to_dict("records"))
    assert g == w


def test_other_rollups(both):
    r, (_, adm, _, _) = both
    adm = adm.copy()
    adm["hour"] = adm["hour"].dt.tz_convert(None).dt.to_pydatetime()
    adm["day"] = [h.date() for h in adm["hour"]]
    refs = adm[adm.referrer != ""].assign(referrer=lambda d: d.referrer.str.slice(0, 512))
    want = refs.groupby(["post_id", "hour", "referrer"]).size().rename("views").reset_index()
    got = r.referrers.toPandas()
    got["hour"] = pd.to_datetime(got["hour"]).dt.tz_localize(None) if pd.to_datetime(got["hour"]).dt.tz is None \
        else pd.to_datetime(got["hour"]).dt.tz_convert(None)
    a = got.sort_values(["post_id", "hour", "referrer"]).reset_index(drop=True)
    b = want.sort_values(["post_id", "hour", "referrer"]).reset_index(drop=True)
    assert len(a) == len(b) and a["views"].sum() == b["views"].sum()
    assert (a["referrer"].tolist(), a["views"].tolist()) == (b["referrer"].tolist(), b["views"].tolist())
    vis = adm[adm.visitor_hash != ""][["visitor_hash", "post_id", "day"]].drop_duplicates()
    _cmp(r.visitors, vis, ["visitor_hash", "post_id", "day"])
    ses = adm[adm.session_id != ""].groupby(["session_id", "post_id"])["day"].min().reset_index()
    _cmp(r.sessions, ses, ["session_id", "post_id", "day"])


def test_read_floods_same_when_keys_split(spark, data_root):
    from viewtally.operators import folds
    v = run_ingest(spark, os.path.join(data_root, "odd")).verdicts.select("hit_id", "ts", "ip_hash")
    whole = sorted(folds.flag_read_floods(v, Site()).collect())
    split = sorted(folds.flag_read_floods(v, Site(hot_key_rows=3)).collect())
    assert whole == split and any(r.limited for r in whole)
