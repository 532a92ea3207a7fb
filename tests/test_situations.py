"""Interval, as-of and jam reports against plain computations."""

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.operators.asof import join_last_before
from roadpulse.operators.intervals import overlap_join
from roadpulse.plans import network, raw, situations, summaries
from roadpulse.plans.simlog import stops_of, stretches_of
from roadpulse.sources import tables
from tests.compare import assert_same_rows


def test_overlapping_intervals_pair_once(spark):
    """Also with one very long interval, single points, nulls and a hot key."""
    draw = np.random.default_rng(4)
    span = lambda i: (None if i % 7 == 0 else "hot" if i % 3 else "k", lo := int(draw.integers(-500, 5000)), lo + int(draw.integers(0, 1 + 2 ** draw.integers(0, 9))))
    left = [(i, *span(i)) for i in range(300)] + [(300, "hot", -(10**12), 10**12), (301, "hot", 5, None), (302, "hot", 9, 8), (303, "hot", 7, 7)]
    right = [(i, *span(i)) for i in range(200)] + [(200, "hot", 0, 10**12)]
    a = spark.createDataFrame(left, "i long, k string, lo long, hi long")
    b = spark.createDataFrame(right, "j long, k string, start long, stop long")
    got = [(r.i, r.j) for r in overlap_join(a, b, ["k"], ("lo", "hi"), ("start", "stop")).collect()]
    expected = {(i, j) for i, k, lo, hi in left for j, m, s, e in right if k == m and hi is not None and lo <= hi and max(lo, s) <= min(hi, e)}
    assert len(got) == len(set(got)) and set(got) == expected


def test_log_rows_are_summed_up_before_stops_are_sought(spark):
    """Two stops on two links, one over a cut, with copies, a gap and an unknown speed."""
    steps = [(t, "A", 9.0) for t in range(0, 500, 5)] + [(t, "A", 0.0) for t in range(500, 700, 5)] + [(t, "B", 0.0) for t in range(700, 800, 5)]
    steps += [(800, "B", None), (805, "B", 0.0), (815, "B", 0.0), (820, "trip_end", 0.0)]
    log = spark.createDataFrame([(None, "1", *row) for row in steps * 2], "run long, name string, t long, link string, v double")
    stretches = stretches_of(log, ["run", "name"])
    got = sorted(tuple(r) for r in stops_of(stretches, ["run", "name"]).select("start_t", "end_t", "steps", "link").collect())
    assert got == [(500, 795, 60, "A"), (805, 805, 1, "B"), (815, 815, 1, "B")]
    assert stretches.count() == 7


def test_last_state_before_each_row(spark):
    """States far back, at the same time, after all rows, and of a null key."""
    draw = np.random.default_rng(6)
    rows = [(i, [None, "a", "b"][i % 3], int(draw.integers(0, 3000))) for i in range(200)] + [(200, "a", None), (201, "c", 5)]
    states = [(["a", None][i % 2], t, int(draw.integers(0, 99))) for i, t in enumerate(draw.integers(0, 40, 30).tolist() + [1500, 1500, 2999, 5000])]
    a = spark.createDataFrame(rows, "i long, k string, t long")
    b = spark.createDataFrame(states, "k string, t long, v long")
    got = {r.i: r.s and tuple(r.s) for r in join_last_before(a, b, ["k"], "t", F.floor(F.col("t") / 100), ["t", "v"], "s").collect()}
    assert got == {i: max(((u, v) for m, u, v in states if m == k and t is not None and u < t), default=None) for i, k, t in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jams_equal_union_find(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    places = [(r.minute, r.link) for r in raw.congested_link_minutes(spark, root).collect()]
    links = {r.link_id: r for r in tables.road_links(spark, root).collect()}
    leads = defaultdict(set)
    for a in links.values():
        leads[a.link_id] = {b.link_id for b in links.values() if a.to_node == b.from_node} | {a.link_id}
    parent = {p: p for p in places}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for minute, link in places:
        for step in (-1, 0, 1):
            for other in leads[link]:
                near = minute + pd.Timedelta(minutes=step).to_pytimedelta(), other
                if near in parent:
                    a, b = sorted((find((minute, link)), find(near)))
                    parent[b] = a
    jams = defaultdict(list)
    for p in places:
        jams[find(p)].append(p)
    rows = []
    for start, own in jams.items():
        length = defaultdict(float)
        for minute, link in own:
            length[minute] += links[link].length
        rows.append((*start, max(m for m, _ in own), len({link for _, link in own}), len(own), max(length.values())))
    got = situations.traffic_jams(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))
    assert got.link_minutes.sum() == len(places) > 0


def test_arrivals_equal_dijkstra(spark, data_root):
    root = f"{data_root}/odd"
    links = {r.link_id: r for r in tables.road_links(spark, root).collect()}
    log = pd.read_parquet(f"{root}/sim_log.parquet")
    steps = log[(log.t % 5 == 0) & log.link.isin(links)].drop_duplicates(["name", "t"])
    ends = log[log.link == "trip_end"].groupby("name").t.apply(sorted).to_dict()
    rows = []
    for mark in range(300, int(log.t.max()) + 1, 300):
        now = steps[steps.t == mark]
        v = steps[(steps.t > mark - 300) & (steps.t <= mark)].groupby("link").v.mean().to_dict()
        speed = {k: v[k] if v.get(k, 0) > 0 else r.free_flow_speed for k, r in links.items()}
        into = defaultdict(list)
        for k, r in links.items():
            into[r.to_node].append((r.from_node, r.length / speed[k]))
        to = {}
        for dest in now.dest.dropna().unique():
            dist, heap = {}, [(0.0, dest)]
            while heap:
                d, node = heapq.heappop(heap)
                if node not in dist:
                    dist[node] = d
                    for other, w in into[node]:
                        heapq.heappush(heap, (d + w, other))
            to[dest] = dist
        for r in now.itertuples():
            link, rest = links[r.link], to.get(r.dest, {}).get(links[r.link].to_node)
            eta = None if rest is None or pd.isna(r.x) else max(link.length - r.x, 0) / speed[r.link] + rest
            end = next((t for t in ends.get(r.name, []) if t > mark), None)
            rows.append((mark, r.name, r.link, eta, None if end is None else end - mark))
    got = network.arrival_forecast(spark, root).toPandas()
    assert len(rows) > 10
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_percentiles_over_days(spark, data_root, scratch):
    """Rank error within 1 % for every range, and a new day changes no earlier row."""
    rows = tables.raw_positions(spark, f"{data_root}/sf0.01")
    table = f"{scratch}/speeds"
    summaries.store_speed_summaries(rows.where("time < '2025-03-06'"), table)
    first = {(r.link, r.run_day): r for r in summaries.speed_percentiles(spark.read.parquet(table)).collect()}
    for _ in range(2):  # a repeated day replaces itself
        summaries.store_speed_summaries(rows.where("time >= '2025-03-06'"), table)
    got = {(r.link, r.run_day): r for r in summaries.speed_percentiles(spark.read.parquet(table)).collect()}
    assert first.items() <= got.items() and len(first) < len(got)

    obs = raw.dedupe_raw_positions(spark, f"{data_root}/sf0.01").toPandas()
    obs = obs[obs.time.notna() & obs.name.notna() & obs.link.notna()]
    speeds = {k: v.dropna().sort_values().to_numpy() for k, v in obs.groupby(["link", obs.time.dt.date]).speed}
    assert set(got) == set(speeds)
    for (link, day), r in got.items():
        own = np.sort(np.concatenate([speeds.get((link, day - pd.Timedelta(days=d).to_pytimedelta()), []) for d in range(3)]))
        assert r.speed_n == len(own)
        for p, v in ((0.5, r.p50), (0.85, r.p85)):
            if len(own):
                v = np.float32(v)
                assert v in own and np.searchsorted(own, v, "right") >= (p - 0.01) * len(own) and np.searchsorted(own, v) <= (p + 0.01) * len(own)
            else:
                assert v is None
