"""Operators against brute-force Python versions on random events with a hot key.

Tiny time chunks force sessions across many chunks, so the two-level scan is
exercised far beyond what the tables do.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventloom.operators.changelog import replay_changes, session_changelog
from eventloom.operators.joins import chained_interval_join, interval_join
from eventloom.operators.sessions import latest_per_source, session_cogroup
from eventloom.operators.stitch import merge_sessions

GAP = 60
FIELDS = {"created": "f1", "shipped": "f2", "invoiced": "f3"}
SCHEMA = "source STRING, key STRING, seq BIGINT, t BIGINT, cid STRING, field STRING"


def random_events(seed: int, n: int = 400) -> list[tuple]:
    """Made-up events: one key holds about a third of them, times collide, values are sometimes null."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(12)}"
        t = rnd.randrange(0, 3000) if key == "hot" else rnd.randrange(0, 900)
        if rnd.random() < 0.1 and rows:
            t = rows[-1][3]
        src = rnd.choice(list(FIELDS))
        val = None if rnd.random() < 0.15 else f"v{seq}"
        rows.append((src, key, seq, t, None if rnd.random() < 0.1 else f"c{seq}", val))
    return rows


def brute_sessions(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    out = {}
    for key, evs in by_key.items():
        evs.sort(key=lambda r: (r[3], r[2]))
        cur = None
        for r in evs:
            if cur is None or r[3] - cur["end"] > GAP:
                cur = {"start": r[3], "end": r[3], "cid": None, "f1": None, "f2": None, "f3": None, "n": 0}
                out[(key, r[3])] = cur
            cur["end"] = r[3]
            cur["cid"] = r[4]
            cur[FIELDS[r[0]]] = r[5]
            cur["n"] += 1
    return {k: (v["end"], v["n"], v["cid"], v["f1"], v["f2"], v["f3"]) for k, v in out.items()}


def brute_changelog(rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[1]].append(r)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda r: (r[3], r[2]))
        cur = None
        for r in evs:
            t = r[3]
            if cur is None or t - cur["end"] > GAP:
                cur = {"start": t, "end": t, "cid": None, "f1": None, "f2": None, "f3": None}
            else:
                if not (cur["start"] == t and cur["end"] == t):
                    out.append((key, r[2], "delete", cur["start"], cur["end"], None, None, None, None))
                cur["end"] = t
            cur["cid"] = r[4]
            cur[FIELDS[r[0]]] = r[5]
            out.append((key, r[2], "upsert", cur["start"], t, cur["cid"], cur["f1"], cur["f2"], cur["f3"]))
    return sorted(out, key=str)


def _events_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [7, 45, 10_000])
def test_sessions_match_brute_force(spark, seed, chunk):
    rows = random_events(seed)
    order = [F.col("t"), F.col("seq")]
    s = session_cogroup(_events_df(spark, rows), ["key"], "t", GAP, FIELDS, order, id_col="cid",
                        counts={"created": "n1"}, chunk_us=chunk).toPandas()
    got = {(r.key, r.start_us): (r.end_us, r.events, r.cid, r.f1, r.f2, r.f3) for r in s.itertuples()}
    assert got == brute_sessions(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_with_narrow_chunks_for_busy_keys(spark, seed):
    # Keys with more than 30 rows get chunks sized for about 30 rows each.
    rows = random_events(seed)
    order = [F.col("t"), F.col("seq")]
    s = session_cogroup(_events_df(spark, rows), ["key"], "t", GAP, FIELDS, order, id_col="cid").toPandas()
    got = {(r.key, r.start_us): (r.end_us, r.events, r.cid, r.f1, r.f2, r.f3) for r in s.itertuples()}
    assert got == brute_sessions(rows)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("chunk", [7, 10_000])
def test_changelog_matches_brute_force_and_replays(spark, seed, chunk):
    rows = random_events(seed)
    order = [F.col("t"), F.col("seq")]
    ch = session_changelog(_events_df(spark, rows), ["key"], "t", GAP, FIELDS, order, "seq", id_col="cid",
                           chunk_us=chunk)
    got = sorted((tuple(r) for r in ch.select("key", "seq", "op", "start_us", "end_us", "cid", "f1", "f2", "f3")
                  .collect()), key=str)
    assert got == brute_changelog(rows)


def test_replay_keeps_the_largest_change(spark):
    # Made-up changes: out of order, a repeated delivery, a delete of a never-upserted row.
    changes = [(3, "k", 0, 5, "upsert", "c"), (1, "k", 0, 5, "upsert", "a"), (2, "k", 0, 5, "delete", None),
               (3, "k", 0, 5, "upsert", "c"), (5, "j", 1, 1, "delete", None), (4, "k", 0, 9, "upsert", "x"),
               (6, "k", 0, 9, "delete", None)]
    df = spark.createDataFrame(changes, "seq BIGINT, key STRING, s BIGINT, e BIGINT, op STRING, v STRING")
    got = [tuple(r) for r in replay_changes(df, ["key", "s", "e"], "seq", ["v"]).collect()]
    assert got == [("k", 0, 5, "c")]


def brute_pairs(left, right, within):
    return sorted((a[2], b[2]) for a in left for b in right if a[1] == b[1] and abs(b[3] - a[3]) <= within)


@pytest.mark.parametrize("seed", [6, 7])
@pytest.mark.parametrize("bucket", [GAP, 2 * GAP, 7 * GAP + 3])
def test_bucketed_interval_joins_match_brute_force(spark, seed, bucket):
    rows = random_events(seed, 300)
    a = [r for r in rows if r[0] == "created"]
    b = [r for r in rows if r[0] == "shipped"]
    c = [r for r in rows if r[0] == "invoiced"]

    def side(rs, p):
        return spark.createDataFrame(rs, SCHEMA).select(
            F.col("key").alias(f"{p}_key"), F.col("seq").alias(f"{p}_seq"), F.col("t").alias(f"{p}_t"))

    pairs, triples = chained_interval_join(side(a, "a"), side(b, "b"), side(c, "c"), [("a_key", "b_key", "c_key")],
                                           ("a_t", "b_t", "c_t"), GAP, bucket_us=bucket)
    got = sorted((r.a_seq, r.b_seq) for r in pairs.collect())
    assert got == brute_pairs(a, b, GAP)
    want3 = sorted((x[2], y[2], z[2]) for x in a for y in b for z in c
                   if x[1] == y[1] == z[1] and abs(y[3] - x[3]) <= GAP and abs(z[3] - max(x[3], y[3])) <= GAP)
    assert sorted((r.a_seq, r.b_seq, r.c_seq) for r in triples.collect()) == want3
    plain = interval_join(side(a, "a"), side(b, "b"), [("a_key", "b_key")], "a_t", "b_t", GAP)
    assert sorted((r.a_seq, r.b_seq) for r in plain.collect()) == got


def brute_merge(parts, gap):
    """Connected groups of intervals per key (linked when later start - earlier end <= gap)."""
    groups = []
    by_key = defaultdict(list)
    for p in parts:
        by_key[p[0]].append(p)
    for key, ps in by_key.items():
        ps.sort(key=lambda p: (p[1], p[2]))
        cur, end = [], None
        for p in ps:
            if cur and p[1] - end > gap:
                groups.append((key, cur))
                cur = []
            end = p[2] if not cur else max(end, p[2])
            cur.append(p)
        groups.append((key, cur))
    out = {}
    for key, g in groups:
        firsts = []
        for i in range(3, 5):
            vals = sorted((p[1], p[2], p[i]) for p in g if p[i] is not None)
            firsts.append(vals[0][2] if vals else None)
        out[(key, min(p[1] for p in g))] = (max(p[2] for p in g), len(g), *firsts)
    return out


@pytest.mark.parametrize("seed", [8, 9])
@pytest.mark.parametrize("chunk", [13, 10_000])
def test_merge_sessions_matches_brute_force(spark, seed, chunk):
    rnd = random.Random(seed)
    parts = []
    for i in range(250):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(8)}"
        s = rnd.randrange(0, 4000)
        e = s + (rnd.randrange(0, 400) if rnd.random() < 0.2 else rnd.randrange(0, 30))
        parts.append((key, s, e, None if rnd.random() < 0.3 else f"a{i}", None if rnd.random() < 0.5 else f"b{i}"))
    df = spark.createDataFrame(parts, "key STRING, s BIGINT, e BIGINT, va STRING, vb STRING")
    m = merge_sessions(df, ["key"], "s", "e", GAP, ["va", "vb"], [F.col("s"), F.col("e")], chunk_us=chunk,
                       drop_copies=False).toPandas()
    got = {(r.key, r.start_us): (r.end_us, r.partials, r.va, r.vb) for r in m.itertuples()}
    assert got == brute_merge(parts, GAP)


def test_latest_per_source_keeps_a_later_null(spark):
    rows = [("created", "k", 1, 10, "c1", "old"), ("created", "k", 2, 20, "c2", None), ("shipped", "k", 3, 5, None, "s")]
    out = latest_per_source(_events_df(spark, rows), ["key"], FIELDS, [F.col("t"), F.col("seq")], id_col="cid")
    assert [tuple(r) for r in out.collect()] == [("k", "c2", None, "s", None)]
