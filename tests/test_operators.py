"""Skew-safe operators against brute-force Python on small invented rows."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.operators.components import connected_components
from marquee.operators.sessions import sessionize
from marquee.operators.stats import histogram_median, sorted_rank_median


def _sessions_brute(events, gap):
    out = {}
    by_user = {}
    for u, t, m in events:
        by_user.setdefault(u, []).append((t, m))
    for u, evs in by_user.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out[(u, cur[0][0])] = (cur[-1][0], len(cur), len({m for _, m in cur}))
                cur = [e]
            else:
                cur.append(e)
        out[(u, cur[0][0])] = (cur[-1][0], len(cur), len({m for _, m in cur}))
    return out


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    # One very busy user and a few quiet ones; exact repeats and equal times included.
    events = [(1, rnd.randrange(0, 400_000), rnd.randrange(20)) for _ in range(3000)]
    events += [(u, rnd.randrange(0, 50_000), rnd.randrange(20)) for u in range(2, 8) for _ in range(30)]
    events += events[:50]
    df = spark.createDataFrame(events, "u long, t long, m long")
    got = {(r["u"], r["session_start"]): (r["session_end"], r["rows"], r["distinct_count"])
           for r in sessionize(df, "u", "t", 1800, distinct_of="m").collect()}
    assert got == _sessions_brute(events, 1800)


def test_medians(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.choice([0.5, 1.0, 3.5, 4.0, 5.0])) for _ in range(2001)]
    rows += [("even", v) for v in (1.0, 2.0, 4.0, 5.0)] + [("one", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    expected = {k: statistics.median([v for kk, v in rows if kk == k]) for k in ("hot", "even", "one")}
    hist = {r["k"]: r["median"] for r in histogram_median(df, ["k"], "v").collect()}
    assert hist == expected
    ranked = {r["k"]: r["median"] for r in sorted_rank_median(df.repartition(7), ["k"], "v").collect()}
    assert ranked == expected
    cont = spark.createDataFrame([("g", rnd.random()) for _ in range(999)], "k string, v double")
    exp = statistics.median([r["v"] for r in cont.collect()])
    assert sorted_rank_median(cont.repartition(5), ["k"], "v").first()["median"] == exp


def test_components(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("f", "e"), ("z", "y")]
    nodes = spark.createDataFrame([(n,) for n in "abcdefghyz"], "node string")
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d",
                   "g": "g", "h": "h", "y": "y", "z": "y"}


def test_sessions_shuffle_events_once_and_their_buckets_once(spark):
    df = spark.createDataFrame([(1, 0, 5), (1, 10, 6)], "u long, t long, m long")
    plan = sessionize(df, "u", "t", 1800, distinct_of="m")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
