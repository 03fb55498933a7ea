"""Order-dependent folds: view dedup, the address throttle and ban, read floods.

Whether a hit is kept depends on earlier decisions for the same key, so none
of these is a window function. Each fold shuffles rows by key, sorts each
partition by (key, time, id) and streams it through ``mapInArrow``: state is
carried across Arrow batches, so a key with millions of rows is never loaded
as one frame, and memory per task is one batch plus one key's state.

The throttle input may also have rows that need no decision (rejected hits,
admins, hits without an address): they are spread by hit id, pass through
untouched, and let the same stage emit one verdict row per hit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.config import DEFAULT_SITE, Site, Throttle
from viewtally.operators.segments import with_segments

US = 1_000_000
NEG = -(1 << 62)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _out_schema(df: DataFrame, *extra: T.StructField) -> T.StructType:
    """The fold's output schema: input columns, all nullable, plus ``extra``."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields] + list(extra))


SINCE = ("viewing_since_us", "busy_since_us")


def lags(rows: DataFrame, *columns: str) -> DataFrame:
    """Each time since when a row's browser or address has been active, as the time that has passed until the row.

    Most of these are zero or short and take little space while rows are moved. A second call gives the times again.
    """
    return rows.withColumns({c: F.unix_micros("ts") - F.col(c) for c in columns or SINCE if c in rows.columns})


# --------------------------------------------------------------------------
# Dedup of repeat views per (browser, post)
# --------------------------------------------------------------------------

def _dedup_fn(window_us: int):
    def fold(batches):
        last_id = None
        last_key = None
        last_kept = last_t = since = NEG
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            hid = rb.column("hit_id").to_numpy(zero_copy_only=False)
            t = rb.column("t_us").to_numpy(zero_copy_only=False)
            cl = rb.column("client_id").to_pylist()
            po = rb.column("post_id").to_pylist()
            sg = rb.column("seg").to_pylist()
            keep = np.ones(n, dtype=bool)
            first = np.ones(n, dtype=bool)
            begun = t.copy()
            for i in range(n):
                h = hid[i]
                if h == last_id:        # redelivered copy: same row again
                    first[i] = False
                    continue
                last_id = h
                c, p = cl[i], po[i]
                if c is None or p is None:
                    continue
                key = (c, p, sg[i])
                ti = t[i]
                if key != last_key or ti - last_t > window_us:
                    since = ti
                last_t, begun[i] = ti, since
                if key != last_key:
                    last_key, last_kept = key, ti
                elif ti - last_kept > window_us:
                    last_kept = ti
                else:
                    keep[i] = False
            out = rb.append_column("kept", pa.array(keep)).append_column("viewing_since_us", pa.array(begun))
            yield out.filter(pa.array(first))
    return fold


def dedup_views(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row per distinct hit_id, with ``kept`` from the 24-hour repeat-view rule.

    ``viewing_since_us`` tells when the browser's views of the post began without
    a pause longer than that; nothing earlier can change what comes after.

    ``hits`` may hold redelivered copies (whole-row equal); they land next to
    each other after the sort and are dropped by the fold, which saves a
    separate shuffle on hit_id. Rows without a browser or post id are kept
    and are spread by hit id, so they never pile up in one task.
    """
    keyed = F.col("client_id").isNotNull() & F.col("post_id").isNotNull()
    window_us = int(round(site.dedup_window_s * US))
    segmented = with_segments(hits.withColumn("t_us", F.unix_micros("ts")), ["client_id", "post_id"],
                              "t_us", "hit_id", window_us, keyed, site.hot_key_rows)
    pkey = F.when(keyed, F.hash("client_id", "post_id", "seg")).otherwise(F.hash("hit_id"))
    prepared = segmented.repartition(pkey).sortWithinPartitions("client_id", "post_id", "seg", "t_us", "hit_id")
    schema = _out_schema(prepared, T.StructField("kept", T.BooleanType()), T.StructField("viewing_since_us", T.LongType()))
    return prepared.mapInArrow(_dedup_fn(window_us), schema).drop("t_us", "seg")


# --------------------------------------------------------------------------
# Throttle (tier 1) and ban (tier 2) per address hash, with unblock commands
# --------------------------------------------------------------------------

ROW_GLOBAL, ROW_KEYED, ROW_PASS = 0, 1, 2          # partition sort groups
KIND_CMD, KIND_HIT, KIND_PLACE = 0, 1, 2           # a command acts before a hit at the same time
STARTS = {1: "blocked_until_us", 2: "banned_until_us"}  # set on the hit that starts a block or ban, by tier


@dataclass
class _AddrState:
    c1: int = 0
    e1: int = NEG
    c2: int = 0
    e2: int = NEG
    b1: int = NEG
    b2: int = NEG


class _ThrottleStep:
    """One step of the throttle state machine, on integer microseconds."""

    def __init__(self, cfg: Throttle):
        self.cfg = cfg
        self.win1 = int(round(cfg.window_s * US))
        self.block = int(round(cfg.block_s * US))
        self.win2 = int(round(cfg.ban_window_s * US))
        self.ban = int(round(cfg.ban_s * US))

    def _tier2(self, s: _AddrState, t: int, events: list) -> bool:
        """Count a request for the ban tier; True when it starts a ban."""
        s.c2 = (s.c2 if s.e2 >= t else 0) + 1
        s.e2 = t + self.win2
        if s.c2 >= self.cfg.ban_limit:
            s.b2 = t + self.ban
            events.append((2, t, s.b2))
            return True
        return False

    def hit(self, s: _AddrState, t: int, events: list) -> bool:
        """Decide one request; True when it is accepted."""
        if t <= s.b2:
            return False
        if not self.cfg.enabled:
            return not self._tier2(s, t, events)
        if t <= s.b1:
            self._tier2(s, t, events)
            return False
        s.c1 = (s.c1 if s.e1 >= t else 0) + 1
        s.e1 = t + self.win1
        if s.c1 >= self.cfg.limit:
            s.b1 = t + self.block
            events.append((1, t, s.b1))
            self._tier2(s, t, events)
            return False
        return not self._tier2(s, t, events)

    @staticmethod
    def unblock(s: _AddrState, tier: int) -> None:
        if tier == 1:
            s.b1, s.c1 = NEG, 0
        elif tier == 2:
            s.b2, s.c2 = NEG, 0


def _throttle_fn(cfg: Throttle, reset_us: int):
    step = _ThrottleStep(cfg)

    def fold(batches):
        global_cmds: dict[int, tuple[int, int]] = {}   # id -> (t, tier); copies collapse
        g_times: list[int] = []
        g_tiers: list[int] = []
        key = None
        state = None
        gi = 0
        hit_key, last_t, since = None, NEG, NEG
        place_key = place = None
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            sk = rb.column("sk").to_numpy(zero_copy_only=False)
            kind = rb.column("kind").to_numpy(zero_copy_only=False)
            keys = rb.column("ip_hash").to_pylist()
            segs = rb.column("seg").to_pylist()
            t = rb.column("t_us").to_numpy(zero_copy_only=False)
            rid = rb.column("row_id").to_numpy(zero_copy_only=False)
            tier = rb.column("tier").to_pylist()
            accepted = np.ones(n, dtype=bool)
            begun = t.copy()
            until: dict[int, list[int | None]] = {tr: [None] * n for tr in STARTS}
            located = "found" in rb.schema.names
            found = rb.column("found").to_pylist() if located else [None] * n
            for i in range(n):
                g = sk[i]
                if g == ROW_GLOBAL:
                    global_cmds[int(rid[i])] = (int(t[i]), tier[i])
                    continue
                if g == ROW_PASS:
                    continue
                if global_cmds and not g_times:
                    ordered = sorted(global_cmds.values())
                    g_times = [x[0] for x in ordered]
                    g_tiers = [x[1] for x in ordered]
                k = keys[i]
                ti = int(t[i])
                if kind[i] == KIND_PLACE:   # comes before all else of its key
                    place_key, place = (k, segs[i]), found[i]
                    continue
                if kind[i] == KIND_HIT:
                    if (k, segs[i]) == place_key:
                        found[i] = place
                    if (k, segs[i]) != hit_key or ti - last_t > reset_us:
                        since = ti
                    hit_key, last_t, begun[i] = (k, segs[i]), ti, since
                if (k, segs[i]) != key:
                    # Commands up to a segment's first row find no state to clear.
                    key, state = (k, segs[i]), _AddrState()
                    gi = int(np.searchsorted(g_times, ti, side="right")) if g_times else 0
                while gi < len(g_times) and g_times[gi] <= ti:
                    step.unblock(state, g_tiers[gi])
                    gi += 1
                if kind[i] == KIND_CMD:
                    step.unblock(state, tier[i])
                    continue
                ev: list = []
                accepted[i] = step.hit(state, ti, ev)
                for tr, _, expires in ev:
                    until[tr][i] = expires
            keep = (kind == KIND_HIT) & (sk != ROW_GLOBAL)
            if located:
                rb = rb.set_column(rb.schema.get_field_index("found"), "found", pa.array(found, pa.string()))
            out = rb.append_column("accepted", pa.array(accepted)).append_column("busy_since_us", pa.array(begun))
            for tr, name in STARTS.items():
                out = out.append_column(name, pa.array(until[tr], pa.int64()))
            yield out.filter(pa.array(keep))
    return fold


def reset_us(cfg: Throttle) -> int:
    """The pause after which nothing of an address's state is left."""
    return int(round(max(cfg.window_s, cfg.ban_window_s, cfg.block_s, cfg.ban_s) * US))


def throttle(hits: DataFrame, unblocks: DataFrame | None, site: Site = DEFAULT_SITE,
             decide: Column | None = None, countries: DataFrame | None = None) -> DataFrame:
    """Run the throttle and ban over ``hits`` in (ts, hit_id) order per ip_hash.

    ``hits`` must have hit_id, ts and ip_hash; other columns pass through.
    Rows where ``decide`` is false get accepted = true without touching any
    state. The flag only steers partitioning and sort order, never filters,
    so no predicate is pushed back into the expressions that built the
    columns. ``unblocks`` rows (unblock_id, ts, ip_hash, tier) clear a tier's
    block and count; a NULL ip_hash clears every address. The result has
    every input hit once, with ``accepted``. ``blocked_until_us`` and ``banned_until_us``
    are set on the hit that starts a block or ban. ``busy_since_us`` tells when the
    address's requests began without a pause that clears its state.

    With ``countries`` (hashed, found; one row per address hash), deciding hits also
    get their address's ``found``: it travels to where they are judged, so they are
    not shuffled once more to be joined.
    """
    n = _shuffle_partitions(hits) * 4
    cols = hits.columns
    flag = F.lit(True) if decide is None else F.coalesce(decide, F.lit(False))
    cfg = site.throttle
    reset = reset_us(cfg)
    marked = with_segments(
        hits.withColumn("_decide", flag).withColumn("t_us", F.unix_micros("ts")),
        ["ip_hash"], "t_us", "hit_id", reset, F.col("_decide"), site.hot_key_rows)
    rows = marked.select(
        *cols,
        F.when(F.col("_decide"), F.lit(ROW_KEYED)).otherwise(F.lit(ROW_PASS)).alias("sk"),
        F.lit(KIND_HIT).alias("kind"), "t_us", F.col("hit_id").alias("row_id"),
        F.lit(None).cast("int").alias("tier"), "seg",
        F.pmod(F.when(F.col("_decide"), F.hash("ip_hash", "seg")).otherwise(F.hash("hit_id")), F.lit(n)).alias("part"),
    )
    merged = rows
    if unblocks is not None:
        valid = unblocks.where(F.col("tier").isin(1, 2))
        fill = [F.lit(None).cast(hits.schema[c].dataType).alias(c) for c in cols if c != "ip_hash"]
        # A command for one address acts inside the segment whose time span holds it;
        # outside every segment it meets fresh state and changes nothing.
        for_one = valid.where(F.col("ip_hash").isNotNull())
        spans = marked.where(F.col("_decide")).join(for_one.select("ip_hash"), "ip_hash", "left_semi") \
            .groupBy("ip_hash", "seg").agg(F.max("t_us").alias("_end"))
        cmd_t = F.unix_micros("ts")
        keyed = for_one.join(spans, "ip_hash") \
            .where((cmd_t > F.col("seg")) & (cmd_t <= F.col("_end"))).select(
                F.col("ip_hash"), *fill,
                F.lit(ROW_KEYED).alias("sk"), F.lit(KIND_CMD).alias("kind"),
                cmd_t.alias("t_us"), F.col("unblock_id").alias("row_id"), F.col("tier"), "seg",
                F.pmod(F.hash("ip_hash", "seg"), F.lit(n)).alias("part"),
            )
        # A command for every address is copied to each partition value, so
        # every task sees it without a broadcast of unknown size.
        everyone = valid.where(F.col("ip_hash").isNull()).select(
            F.col("ip_hash"), *fill,
            F.lit(ROW_GLOBAL).alias("sk"), F.lit(KIND_CMD).alias("kind"),
            F.unix_micros("ts").alias("t_us"), F.col("unblock_id").alias("row_id"),
            F.col("tier"), F.lit(None).cast("long").alias("seg"),
            F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("part"),
        )
        merged = merged.unionByName(keyed.select(*rows.columns)).unionByName(everyone.select(*rows.columns))
    if countries is not None:
        # An address whose hits are split needs its country in every segment.
        split = marked.where(F.col("_decide") & (F.col("seg") != 0)).select("ip_hash", "seg").distinct()
        places = countries.select(F.col("hashed").alias("ip_hash"), "found")
        places = places.withColumn("seg", F.lit(0).cast("long")).unionByName(places.join(split, "ip_hash"))
        merged = merged.unionByName(places.select(
            "ip_hash", "found", F.lit(ROW_KEYED).alias("sk"), F.lit(KIND_PLACE).alias("kind"), F.lit(NEG).alias("t_us"),
            F.lit(0).cast("long").alias("row_id"), "seg", F.pmod(F.hash("ip_hash", "seg"), F.lit(n)).alias("part")), allowMissingColumns=True)
    prepared = (
        merged.repartition(_shuffle_partitions(hits), "part")
        .drop("part")
        .sortWithinPartitions("sk", "ip_hash", "seg", "t_us", "kind", "row_id")
    )
    schema = _out_schema(prepared, T.StructField("accepted", T.BooleanType()),
                         *(T.StructField(c, T.LongType()) for c in ("busy_since_us", *STARTS.values())))
    return prepared.mapInArrow(_throttle_fn(site.throttle, reset), schema).drop("sk", "kind", "t_us", "row_id", "tier", "seg")


def block_starts(judged: DataFrame) -> DataFrame:
    """``ip_hash, tier, at, expires_at`` of every block and ban that a hit of a ``throttle`` result starts."""
    starts = F.array(*(F.struct(F.lit(tier).alias("tier"), F.col(c).alias("until")) for tier, c in STARTS.items()))
    begun = judged.where(" OR ".join(f"{c} IS NOT NULL" for c in STARTS.values()))
    return begun.select("ip_hash", F.col("ts").alias("at"), F.inline(starts)).where("until IS NOT NULL").select(
        "ip_hash", "tier", "at", F.timestamp_micros("until").alias("expires_at"))


def split_throttle_output(out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdict rows, block/ban event rows) of a ``throttle`` result."""
    return out.drop(*STARTS.values()), block_starts(out)


STATE = T.StructType([
    T.StructField("ip_hash", T.StringType()),
    T.StructField("throttle_count", T.LongType()), T.StructField("throttle_expires_us", T.LongType()),
    T.StructField("ban_count", T.LongType()), T.StructField("ban_expires_us", T.LongType()),
    T.StructField("blocked_until_us", T.LongType()), T.StructField("banned_until_us", T.LongType()),
])


def _state_fn(cfg: Throttle, at_us: int):
    step = _ThrottleStep(cfg)

    def row(key: str, s: _AddrState) -> dict:
        c1, c2 = (c if e >= at_us else 0 for c, e in ((s.c1, s.e1), (s.c2, s.e2)))
        values = (key, c1, s.e1 if c1 else None, c2, s.e2 if c2 else None, *(b if b >= at_us else None for b in (s.b1, s.b2)))
        return dict(zip(STATE.names, values))

    def fold(batches):
        schema = pa.schema([(f.name, pa.string() if f.name == "ip_hash" else pa.int64()) for f in STATE])
        key, state = None, _AddrState()
        for rb in batches:
            done = []
            for k, t, tier in zip(*(rb.column(c).to_pylist() for c in ("ip_hash", "t_us", "tier"))):
                if k != key:
                    if key is not None:
                        done.append(row(key, state))
                    key, state = k, _AddrState()
                if tier is None:
                    step.hit(state, t, [])
                else:
                    step.unblock(state, tier)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if key is not None:
            yield pa.RecordBatch.from_pylist([row(key, state)], schema=schema)
    return fold


def throttle_state(requests: DataFrame, at_us: int, site: Site = DEFAULT_SITE) -> DataFrame:
    """What the throttle and ban remember of each address at an instant, once everything before it was judged.

    ``requests`` has ``ip_hash, t_us, tier``: counted requests without a tier, and
    unblock commands with theirs. Counts and blocks that ended before the instant
    are 0 and NULL; addresses of which nothing is left have no row.
    """
    ordered = requests.select("ip_hash", "t_us", "tier").repartition("ip_hash").sortWithinPartitions(
        "ip_hash", "t_us", F.desc_nulls_last("tier"))
    left = ordered.mapInArrow(_state_fn(site.throttle, at_us), STATE)
    return left.where("throttle_count > 0 OR ban_count > 0 OR blocked_until_us IS NOT NULL OR banned_until_us IS NOT NULL")


# --------------------------------------------------------------------------
# Read-rate flag per address hash
# --------------------------------------------------------------------------

def _flood_fn(limit: int, window_us: int):
    def fold(batches):
        key, c, e = None, 0, NEG
        last_t = since = NEG
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            keys = rb.column("ip_hash").to_pylist()
            segs = rb.column("seg").to_pylist()
            t = rb.column("t_us").to_numpy(zero_copy_only=False)
            limited = np.zeros(n, dtype=bool)
            begun = t.copy()
            for i in range(n):
                if keys[i] == "" or keys[i] is None:
                    continue
                k = (keys[i], segs[i])
                ti = int(t[i])
                if k != key or ti - last_t > window_us:
                    since = ti
                last_t, begun[i] = ti, since
                if k != key:
                    key, c, e = k, 0, NEG
                cur = c if e >= ti else 0
                if cur >= limit:
                    limited[i] = True
                    continue
                c, e = cur + 1, ti + window_us
            yield rb.append_column("limited", pa.array(limited)).append_column("reading_since_us", pa.array(begun))
    return fold


def flag_read_floods(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """``limited`` per request: over the read limit within the address's window.

    ``hits`` needs hit_id, ts and ip_hash, one row per request. Requests
    without an address are never limited and are spread by hit id.
    ``reading_since_us`` tells when the address's requests began without a pause
    longer than the window; nothing earlier can change what comes after.
    """
    window_us = int(round(site.read_window_s * US))
    takes_part = F.coalesce(F.col("ip_hash"), F.lit("")) != ""
    segmented = with_segments(hits.select("hit_id", "ip_hash", F.unix_micros("ts").alias("t_us")),
                              ["ip_hash"], "t_us", "hit_id", window_us, takes_part, site.hot_key_rows)
    pkey = F.when(takes_part, F.hash("ip_hash", "seg")).otherwise(F.hash("hit_id"))
    prepared = segmented.repartition(pkey).sortWithinPartitions("ip_hash", "seg", "t_us", "hit_id")
    schema = _out_schema(prepared, T.StructField("limited", T.BooleanType()), T.StructField("reading_since_us", T.LongType()))
    judged = prepared.mapInArrow(_flood_fn(site.read_limit, window_us), schema)
    return judged.select("hit_id", F.timestamp_micros("t_us").alias("ts"), "ip_hash", "limited", "reading_since_us")
