"""Network reports against Dijkstra and plain reachability in Python."""

import heapq
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import network


@pytest.fixture(scope="module")
def links(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/road_links.parquet").toPandas()


def dijkstra(adj, source):
    dist, heap = {}, [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if u in dist:
            continue
        dist[u] = d
        for v, w in adj[u]:
            if v not in dist:
                heapq.heappush(heap, (d + w, v))
    return dist


def test_free_flow_shortest_times(spark, data_root, links):
    adj = defaultdict(list)
    for r in links.itertuples():
        adj[r.from_node].append((r.to_node, r.length / r.free_flow_speed))
    nodes = set(links.from_node) | set(links.to_node)
    expected = {}
    for s in nodes:
        for t, d in dijkstra(adj, s).items():
            if t != s:
                expected[(s, t)] = d
    got = {(r.from_node, r.to_node): r.seconds for r in network.free_flow_shortest_times(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) <= 1e-9 * max(1.0, expected[k]) for k in expected)


def test_network_components(spark, data_root, links):
    adj = defaultdict(list)
    for r in links.itertuples():
        adj[r.from_node].append((r.to_node, 1.0))
    nodes = set(links.from_node) | set(links.to_node)
    reach = {s: set(dijkstra(adj, s)) for s in nodes}
    got = {r.node: (r.component, r.size) for r in network.network_components(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == nodes
    for n in nodes:
        members = {m for m in nodes if m == n or (m in reach[n] and n in reach[m])}
        assert got[n] == (min(members), len(members))


def test_shortest_paths_small_graph(spark):
    """A hand-made graph with a cycle, parallel edges and an unreachable node."""
    from roadpulse.operators.graph import all_pairs

    edges = spark.createDataFrame(
        [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 5.0), ("c", "a", 1.0), ("a", "b", 3.0), ("d", "a", 2.0)],
        "src string, dst string, w double",
    )
    got = {(r.origin, r.node): r.dist for r in all_pairs(edges).collect()}
    assert got == {
        ("a", "b"): 1.0, ("a", "c"): 2.0, ("b", "c"): 1.0, ("b", "a"): 2.0, ("c", "a"): 1.0, ("c", "b"): 2.0,
        ("d", "a"): 2.0, ("d", "b"): 3.0, ("d", "c"): 4.0,
    }


def test_gap_fill_on_made_up_trips(spark):
    """A small made-up network (a chain a->b->c->d plus a dead end e) and two
    vehicles whose observations skip links."""
    import datetime as dt

    from roadpulse.plans.network import gap_fill_of

    links = spark.createDataFrame(
        [
            ("AB", "a", "b", 100.0), ("BC", "b", "c", 200.0), ("CD", "c", "d", 300.0),
            ("DA", "d", "a", 50.0), ("CE", "c", "e", 10.0),
        ],
        "link_id string, from_node string, to_node string, length double",
    ).withColumns({"free_flow_speed": F.lit(10.0), "jam_density": F.lit(0.2), "lanes": F.lit(1), "signal_group": F.lit(0)})
    t0 = dt.datetime(2025, 3, 3, 10, 30)
    obs = [
        # v1: AB, then CD (skips BC: 200), back on CD, then AB (skips DA: 50) -> 2 gaps, 250
        ("v1", 0, "AB"), ("v1", 5, "CD"), ("v1", 10, "CD"), ("v1", 400, "AB"),
        # v2: AB then BC (adjacent), then an unknown link, then AB -> no gaps counted
        ("v2", 0, "AB"), ("v2", 5, "BC"), ("v2", 10, "XX"), ("v2", 15, "AB"),
        # v3: CE then AB: no path out of e -> 1 gap, null length
        ("v3", 0, "CE"), ("v3", 90, "AB"),
    ]
    rows = [(i, n, t0 + dt.timedelta(seconds=s), link) for i, (n, s, link) in enumerate(obs)]
    df = spark.createDataFrame(rows, "seq long, name string, time timestamp_ntz, link string").withColumn(
        "run_day", F.to_date("time")
    )
    got = {r.name: (r.gaps, r.filled_length) for r in gap_fill_of(df, links).collect()}
    assert got == {"v1": (2, 250.0), "v3": (1, None)}
