"""Operators without SQL of their own, checked against brute-force Python on small
made-up rows (hot keys, ties, NULLs, repeats included)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from sensorlogs.operators.graph import shared_sensor_components
from sensorlogs.operators.sampling import stratified_sample

BASE = dt.datetime(2026, 1, 5)


def _events(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)   # key 1 is hot
        ts = BASE + dt.timedelta(seconds=rnd.randint(0, 20 * 86400) // 7 * 7)  # many ties
        rows.append((key, ts, f"f{rnd.randint(0, 3)}", i, rnd.uniform(-50, 50)))
    return rows


def test_stratified_sample_has_exact_sizes_and_is_repeatable(spark):
    rnd = random.Random(3)
    groups = ["hot"] * 5000 + ["a"] * 250 + ["b"] * 1 + [None] * 399 + ["c"] * 100
    rows = [(g, i, rnd.random()) for i, g in enumerate(groups)] + [("a", 10**6, 0.5)] * 3  # repeats
    df = spark.createDataFrame(rows, "g string, id bigint, x double").repartition(5)
    s1 = stratified_sample(df, "g", 0.01, 42, ["id", "x"])
    s2 = stratified_sample(df.repartition(3), "g", 0.01, 42, ["id", "x"])
    sizes = Counter(r["g"] for r in s1.collect())
    totals = Counter(r[0] for r in rows)
    assert sizes == {g: math.ceil(0.01 * n) for g, n in totals.items()}
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(map(tuple, s2.collect()), key=str)
    other = stratified_sample(df, "g", 0.01, 7, ["id", "x"])
    assert sorted(map(tuple, other.collect()), key=str) != sorted(map(tuple, s1.collect()), key=str)
    # Drawn rows are real rows of their group.
    assert not (Counter(map(tuple, s1.collect())) - Counter(rows))


def test_components_read_fewer_edges_in_each_round(spark, monkeypatch):
    from sensorlogs.operators import graph
    written, keep = [], graph.stored

    def stored(df, name):
        out = keep(df, name)
        written.extend([out.count()] if name == "component-edges" else [])
        return out

    monkeypatch.setattr(graph, "stored", stored)
    order = random.Random(4).sample(range(1000), 1000)
    pairs = list(zip(order, order[1:]))
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    got = graph.connected_components(spark.range(1001).toDF("node"), edges)
    assert {tuple(r) for r in got.collect()} == {(n, 0) for n in range(1000)} | {(1000, 1000)}
    assert written[0] == 1998 and written[-1] == 0 and sum(written) < 2 * written[0]


def test_components_match_union_find(spark):
    rnd = random.Random(4)
    wiring = [(rnd.randint(1, 60), rnd.randint(1, 150)) for _ in range(220)]
    wiring += [(7, None), (99, None), (5, 1000), (5, 1000)]       # NULL sensor, repeats
    wiring += [(100 + i, 2000 + i) for i in range(10)] + [(100 + i + 1, 2000 + i) for i in range(10)]  # a chain
    df = spark.createDataFrame(wiring, "equipment_id bigint, sensor_id bigint")
    got = {r["equipment_id"]: (r["component"], r["component_size"])
           for r in shared_sensor_components(df).collect()}

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    on_sensor = defaultdict(set)
    for e, s in wiring:
        if s is not None:
            parent.setdefault(e, e)
            on_sensor[s].add(e)
    for machines in on_sensor.values():
        ms = sorted(machines)
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for e in parent:
        members[find(e)].append(e)
    want = {e: (min(ms), len(ms)) for ms in members.values() for e in ms}
    assert got == want
    assert 99 not in got and got[100][1] == 11


def test_rate_limited_alerts_match_greedy_scan(spark):
    from sensorlogs.operators.alerts import alerts_from_candidates
    rnd = random.Random(9)
    rows = set()
    midnight = int(dt.datetime(2026, 1, 6).replace(tzinfo=dt.timezone.utc).timestamp())
    for sensor in range(1, 6):
        for _ in range(300):
            rows.add((1, sensor, (midnight + rnd.randint(-20000, 20000)) * 1_000_000))
    # A sensor above the threshold every 7 seconds for three hours, across midnight.
    rows |= {(2, 99, (midnight - 5000 + 7 * i) * 1_000_000) for i in range(1500)}
    data = [(e, s, t, float(t % 97)) for e, s, t in rows]
    df = spark.createDataFrame(data, "equipment_id bigint, sensor_id bigint, t bigint, temperature double")
    got = sorted(tuple(r) for r in alerts_from_candidates(df, 900).collect())
    want = []
    by = defaultdict(list)
    for e, s, t, v in data:
        by[(e, s)].append((t, v))
    for (e, s), items in by.items():
        last = None
        for t, v in sorted(items):
            if last is None or t >= last + 900_000_000:
                want.append((e, s, t, v))
                last = t
    assert got == sorted(want)
