"""Joins of overlapping periods against all pairs; the periods are made up for the test."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np

from quarry.operators.periods import bridge_join, join_periods
from quarry.plans import audit

HOUR = 3_600_000_000


def made_up(rng, n):
    rows = []
    for i in range(n):
        start = int(rng.integers(-50, 20_000)) * HOUR // int(rng.integers(1, 4))
        length = int(rng.choice([0, 1, HOUR, 24 * HOUR, 500 * HOUR, 10**6 * HOUR, -5]))
        rows.append((i, int(rng.integers(0, 3)), start, None if rng.random() < 0.1 else start + length))
    return rows + [(n, 0, None, 5), (n + 1, None, 0, 5)]


def meets(a, b):
    if None in (a[1], b[1], a[2], b[2]) or a[1] != b[1]:
        return None
    ends = [x[3] for x in (a, b)]
    if any(e is not None and e <= x[2] for e, x in zip(ends, (a, b))):
        return None
    start, end = max(a[2], b[2]), min([e for e in ends if e is not None], default=None)
    return (start, end) if end is None or start < end else None


def test_overlaps_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    left, right = made_up(rng, 250), made_up(rng, 250)
    a = spark.createDataFrame(left, "a long, k long, a0 long, a1 long")
    b = spark.createDataFrame(right, "b long, k long, b0 long, b1 long")
    got = sorted((r.a, r.b, r.overlap_start, r.overlap_end or -1) for r in join_periods(a, b, ["k"], ("a0", "a1"), ("b0", "b1")).collect())
    want = sorted((x[0], y[0], m[0], m[1] or -1) for x in left for y in right if (m := meets(x, y)))
    assert len(want) > 1000 and got == want


def test_links_hold_for_a_period(spark):
    people = spark.createDataFrame([("ann", 0, 10), ("bob", 20, None)], "person string, p0 long, p1 long")
    links = spark.createDataFrame([("ann", "x", 5, 6), ("ann", "y", 10, 12), ("bob", "x", 0, 21), ("bob", "y", 3, None), ("bob", "z", 0, 20)], "person string, team string, t0 long, t1 long")
    teams = spark.createDataFrame([("x", "red"), ("y", "blue"), ("z", "green")], "team string, colour string")
    got = bridge_join(people, links, teams, ["person"], ["team"], ("p0", "p1"), ("t0", "t1"))
    assert sorted((r.person, r.colour) for r in got.collect()) == [("ann", "red"), ("bob", "blue"), ("bob", "red")]


def test_exposed_tokens_match_plain_python(spark, medium):
    medium = medium.replace("sf0.01", "sf0.1")
    runs, off, tokens = defaultdict(dict), defaultdict(lambda: True), defaultdict(set)
    for r in spark.read.parquet(f"{medium}/inventory.parquet").where("run_completed").distinct().collect():
        runs[r.tenant][r.run_id] = r.check_time
        try:
            v = json.loads(r.payload)
        except ValueError:
            continue
        if r.kind == "setting" and v.get("name") == "enableIpAccessLists" and str(v.get("value")).lower() == "true":
            off[r.tenant, r.run_id] = False
        if r.kind == "token" and v.get("token_id") is not None and v.get("creation_time") is not None:
            end = v.get("expiry_time")
            tokens[r.tenant].add((v["token_id"], v["creation_time"], None if end in (None, -1) else end))
    moment = lambda ms: datetime(1970, 1, 1) + timedelta(milliseconds=ms)
    want = []
    for tenant, own in runs.items():
        order = sorted(own, key=lambda k: (own[k], k))
        periods = []
        for i, run in enumerate(order):
            if off[tenant, run]:
                if not i or not off[tenant, order[i - 1]]:
                    periods.append([own[run], None])
                periods[-1][1] = own[order[i + 1]] if i + 1 < len(order) else None
        for token, start, end in tokens[tenant]:
            for a, b in periods:
                lo, hi = max(a, moment(start)), min([x for x in (b, None if end is None else moment(end)) if x], default=None)
                if (hi is None or lo < hi) and (end is None or start < end):
                    want.append((tenant, token, lo, hi or datetime.max))
    got = [(r.tenant, r.token_id, r.exposed_from, r.exposed_to or datetime.max) for r in audit.token_exposure_periods(spark, medium).collect()]
    assert want and sorted(got) == sorted(want)
