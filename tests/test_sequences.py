"""Bucketed sequence operators against a plain in-order walk (rows made up for
the test: one hot key spanning many buckets with empty buckets between, a few
small keys and a null key)."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadpulse.operators.sequences import next_run, step_bucket, with_neighbor, with_runs


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(11)
    data = []
    for key, n in (("hot", 3000), ("a", 7), ("b", 1), (None, 40)):
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 5, 5, 5, 60, 400])
            data.append((key, t, rnd.choice(["L1", "L2", "L2", None]), rnd.random()))
    return spark.createDataFrame(data, "k string, t long, link string, v double")


def walk(pdf):
    out = {}
    for key, g in pdf.groupby("k", dropna=False):
        g = g.sort_values("t")
        prev = None
        run = 0
        last_link = object()
        for r in g.itertuples():
            if prev is None or not (r.link == last_link or (r.link is None and last_link is None)):
                run += 1
            nxt = None
            out[(r.k, r.t)] = {"prev_t": None if prev is None else prev.t, "run": run}
            prev, last_link = r, r.link
        ts = list(g.t)
        for i, t in enumerate(ts):
            out[(key if key == key else None, t)]["next_t"] = ts[i + 1] if i + 1 < len(ts) else nxt
    return out


def test_neighbors_and_runs(spark, rows):
    expected = walk(rows.toPandas().astype({"k": object}).where(pd.notna, None))
    b = step_bucket("t", 60)
    got = with_neighbor(rows, ["k"], ["t"], b, ["t"], "previous", "p_")
    got = with_neighbor(got, ["k"], ["t"], b, ["t"], "next", "n_")
    got = with_runs(got, ["k"], ["t"], b, "link", "run")
    for r in got.collect():
        e = expected[(r.k, r.t)]
        assert r.p_t == e["prev_t"] and r.p_exists == (e["prev_t"] is not None)
        assert r.n_t == e["next_t"]
        assert r.run == e["run"]


def test_next_run_pairs(spark, rows):
    runs = with_runs(rows, ["k"], ["t"], step_bucket("t", 60), "link", "run")
    per_run = runs.groupBy("k", "run").agg(F.first("link", ignorenulls=False).alias("link"))
    link_of = {(r.k, r.run): r.link for r in per_run.collect()}
    pairs = next_run(per_run, ["k"], "run", ["link"]).collect()
    assert len(pairs) == len(link_of)
    for r in pairs:
        assert r.next_link == link_of.get((r.k, r.run + 1))


def test_bucketed_predecessor_crosses_bucket_edges(spark):
    """Offsets with gaps (some buckets empty) and a tiny bucket size."""
    from roadpulse.operators.ordering import with_predecessor

    rnd = random.Random(5)
    data, expected = [], {}
    for part in (0, 1, 2):
        offsets = sorted(rnd.sample(range(0, 400), 60))
        prev = None
        for o in offsets:
            ts = rnd.randint(0, 1000)
            data.append((part, o, ts))
            expected[(part, o)] = prev
            prev = ts
    df = spark.createDataFrame(data, "p int, o long, ts long")
    got = {(r.p, r.o): r.prev_ts for r in with_predecessor(df, ["p"], "o", ["ts"], bucket_size=7).collect()}
    assert got == expected
