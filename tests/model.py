"""A brute-force, single-process model of the ingest rules, used only by tests.

It re-states each rule directly in plain Python (json, ipaddress, hashlib,
loops over sorted rows) so the Spark job can be compared with an independent
implementation on small tables.
"""

from __future__ import annotations

import hashlib
import ipaddress
import json
import re
from collections import defaultdict

import pandas as pd

SALT = "synthetic-salt-41"
OWN_HOST = "www.site.example"
TRUSTED = [ipaddress.ip_network("198.51.100.0/24")]
NON_PUBLIC = [ipaddress.ip_network(c) for c in (
    "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7", "0.0.0.0/8", "127.0.0.0/8",
    "169.254.0.0/16", "240.0.0.0/4", "::/128", "::1/128", "fe80::/10", "::ffff:0:0/96")]
US = 1_000_000


def parse_ip(text):
    if text is None or text == "" or "%" in text or text != text.strip():
        return None
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def body_fields(body):
    if body is None:
        return 0, False, None, None
    n = len(body.encode("utf-8"))
    try:
        doc = json.loads(body)
    except ValueError:
        return n, False, None, None
    if not isinstance(doc, dict):
        return n, False, None, None
    ref = doc.get("referrer")
    sid = doc.get("session_id")
    return n, True, ref if isinstance(ref, str) else None, sid if isinstance(sid, str) else None


def client_ip(row, trusted):
    def ne(v):
        return v is not None and v != ""
    if trusted and ne(row.cdn_client_ip):
        cand = row.cdn_client_ip
    elif ne(row.forwarded_for):
        cand = row.forwarded_for.split(",")[0]
    elif ne(row.real_ip):
        cand = row.real_ip
    else:
        cand = row.remote_addr
    cand = cand.strip(" \t\n\r\x0b") if cand is not None else ""
    return cand if parse_ip(cand) is not None else ""


def prepared_hits(hits: pd.DataFrame) -> pd.DataFrame:
    h = hits.drop_duplicates("hit_id").copy()
    out = []
    for r in h.itertuples(index=False):
        n, is_obj, bref, bsid = body_fields(r.body)
        peer = parse_ip(r.remote_addr)
        trusted = peer is not None and any(peer in net for net in TRUSTED if net.version == peer.version)
        cip = client_ip(r, trusted)
        ref = bref if bref else (r.header_referrer if r.header_referrer else "")
        sid = re.sub("[^A-Za-z0-9]", "", bsid)[:64] if bsid is not None else ""
        ip_hash = hashlib.sha256((cip + SALT).encode()).hexdigest() if cip else ""
        vis = "" if cip in ("", "127.0.0.1", "::1") else ip_hash
        hdr = r.cdn_country.strip(" \t\n\r\x0b")[:2].upper() if trusted and r.cdn_country is not None else ""
        out.append(dict(
            hit_id=int(r.hit_id), t=int(r.ts.value // 1000), ts=r.ts, post_id=None if pd.isna(r.post_id) else int(r.post_id),
            client_id=r.client_id, body_bytes=n, body_json=is_obj, referrer=ref[:2048], session_id=sid,
            trusted=trusted, client_ip=cip, ip_hash=ip_hash, visitor_hash=vis, hdr_country=hdr,
            token_valid=bool(r.token_valid), is_admin=bool(r.is_admin)))
    df = pd.DataFrame(out)
    df["post_id"] = pd.Series([o["post_id"] for o in out], dtype=object)
    return df


def dedup(p: pd.DataFrame) -> dict:
    kept = {}
    last = {}
    for r in p.sort_values(["t", "hit_id"]).itertuples(index=False):
        if r.client_id is None or r.post_id is None:
            kept[r.hit_id] = True
            continue
        k = (r.client_id, r.post_id)
        if k not in last or r.t - last[k] > 86400 * US:
            last[k] = r.t
            kept[r.hit_id] = True
        else:
            kept[r.hit_id] = False
    return kept


def gate(p: pd.DataFrame, posts: pd.DataFrame, kept: dict) -> dict:
    info = {int(r.post_id): (r.status, r.post_type) for r in posts.itertuples(index=False)}
    reasons = {}
    for r in p.itertuples(index=False):
        post = info.get(r.post_id) if r.post_id is not None else None
        if not kept[r.hit_id]:
            why = "duplicate"
        elif r.body_bytes > 4096:
            why = "body_too_large"
        elif r.post_id is None or r.post_id <= 0:
            why = "invalid_id"
        elif post is None:
            why = "post_missing"
        elif post[0] != "publish":
            why = "not_published"
        elif post[1] not in ("post", "page"):
            why = "type_not_tracked"
        elif not r.token_valid:
            why = "token_invalid"
        else:
            why = None
        reasons[r.hit_id] = why
    return reasons


def throttle(p: pd.DataFrame, reasons: dict, unblocks: pd.DataFrame | None,
             limit=50, window=3600, block=3600, ban_limit=1000, ban_window=3600, ban=7200):
    """accepted per admitted hit and the list of (tier, ip_hash, at_us, expires_us) events."""
    rows = [r for r in p.itertuples(index=False) if reasons[r.hit_id] is None]
    by_key = defaultdict(list)
    accepted = {}
    for r in rows:
        if r.ip_hash == "" or r.is_admin:
            accepted[r.hit_id] = True
        else:
            by_key[r.ip_hash].append((r.t, 1, r.hit_id, None))
    cmds = [] if unblocks is None else [
        (int(u.ts.value // 1000), int(u.tier), u.ip_hash) for u in unblocks.itertuples(index=False) if u.tier in (1, 2)]
    events = []
    for key, seq in by_key.items():
        seq = seq + [(t, 0, -1, tier) for t, tier, h in cmds if h is None or h == key]
        seq.sort(key=lambda x: (x[0], x[1], x[2]))
        c1 = c2 = 0
        e1 = e2 = b1 = b2 = -(1 << 62)
        for t, kind, hid, tier in seq:
            if kind == 0:
                if tier == 1:
                    b1, c1 = -(1 << 62), 0
                else:
                    b2, c2 = -(1 << 62), 0
                continue

            def tier2():
                nonlocal c2, e2, b2
                c2 = (c2 if e2 >= t else 0) + 1
                e2 = t + ban_window * US
                if c2 >= ban_limit:
                    b2 = t + ban * US
                    events.append((2, key, t, b2))
                    return True
                return False

            if t <= b2:
                accepted[hid] = False
            elif t <= b1:
                tier2()
                accepted[hid] = False
            else:
                c1 = (c1 if e1 >= t else 0) + 1
                e1 = t + window * US
                if c1 >= limit:
                    b1 = t + block * US
                    events.append((1, key, t, b1))
                    tier2()
                    accepted[hid] = False
                else:
                    accepted[hid] = not tier2()
    return accepted, events


def validated_ranges(raw: pd.DataFrame):
    parsed = set()
    for r in raw.itertuples(index=False):
        a, b = parse_ip((r.range_start or "").strip()), parse_ip((r.range_end or "").strip())
        code = (r.country_code or "").strip().upper() if r.country_code is not None else None
        if a is None or b is None or a.version != b.version or code is None or not re.fullmatch("[A-Z]{2}", code):
            continue
        lo, hi = sorted([int(a), int(b)])
        parsed.add((a.version, lo, hi, code))
    items = sorted(parsed)
    bad = set()
    for i, x in enumerate(items):
        for y in items[i + 1:]:
            if x[0] == y[0] and x[1] <= y[2] and y[1] <= x[2] and x[3] != y[3]:
                bad.add(x)
                bad.add(y)
    good = sorted(x for x in items if x not in bad)
    merged = []
    for fam, lo, hi, code in good:
        if merged and merged[-1][0] == fam and lo <= merged[-1][2]:
            merged[-1] = (fam, merged[-1][1], max(hi, merged[-1][2]), code)
        else:
            merged.append((fam, lo, hi, code))
    return merged


def lookup(ip_text: str, ranges) -> str:
    a = parse_ip(ip_text)
    if a is None or any(a in n for n in NON_PUBLIC if n.version == a.version):
        return ""
    v = int(a)
    for fam, lo, hi, code in ranges:
        if fam == a.version and lo <= v <= hi:
            return code
    return ""


def ingest(hits, posts, ranges_raw, unblocks):
    p = prepared_hits(hits)
    kept = dedup(p)
    reasons = gate(p, posts, kept)
    accepted, events = throttle(p, reasons, unblocks)
    ranges = validated_ranges(ranges_raw)
    p["kept"] = p.hit_id.map(kept)
    p["gate_reason"] = p.hit_id.map(reasons)
    p["accepted"] = p.hit_id.map(accepted)
    ok = [reasons[h] is None and accepted.get(h, False) for h in p.hit_id]
    adm = p[ok].copy()
    cache = {}

    def country(r):
        code = r.hdr_country
        if code == "":
            if r.client_ip not in cache:
                cache[r.client_ip] = lookup(r.client_ip, ranges) if r.client_ip else ""
            code = cache[r.client_ip]
        return "ZZ" if code in ("XX", "T1", "") else code

    adm["country_code"] = [country(r) for r in adm.itertuples(index=False)]
    adm["hour"] = adm.ts.dt.floor("h")
    return p, adm, events, ranges
