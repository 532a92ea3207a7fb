"""Hand-worked trajectory log: ties, inclusive bounds, all route-distance cases
and the empty range (rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import feed, ingest, questions
from roadpulse.schemas import SIM_LOG

START = dt.datetime(2024, 6, 21, 16, 20, 0)

# name, t, link, x, v (omitted columns do not affect the answers)
LOG = [
    ("a", 0, "waiting_at_origin_node", -1.0, -1.0),
    ("a", 5, "E1I4", 100.0, 40.0),
    ("a", 10, "E1I4", 350.0, 50.0),
    ("a", 15, "I4I3", 100.0, 50.0),
    ("a", 20, "I3I2", 50.0, 30.0),
    ("a", 25, "trip_end", -1.0, -1.0),
    ("b", 5, "N1I1", 0.0, 30.0),
    ("b", 10, "N1I1", 150.0, 30.0),
    ("b", 12, "N1I1", 210.0, 30.0),
    ("c", 10, "N1I1", 20.0, None),
    ("d", 5, "E1I4", 300.0, 20.0),
    ("d", 10, "I4I3", 50.0, 40.0),
    ("d", 20, "I3I2", 250.0, 10.0),
]


@pytest.fixture(scope="module")
def tables_(spark):
    log = spark.createDataFrame(
        [(n, 5, "E1", "W1", t, link, x, 0.0, v) for n, t, link, x, v in LOG], SIM_LOG
    )
    feed_df = feed.feed_of(log, START)
    records = feed_df.orderBy("tick").select(
        F.lit("vehicle_positions").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_add("SECOND", F.col("tick"), F.lit(START).cast("timestamp")).alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    marker = ingest.first_marker(records)
    kept = ingest.kept_messages(records, marker)
    stats = ingest.link_stats_of(kept, marker.getField("time"))
    raw = kept.select(F.col("offset").alias("seq"), "name", "origin", "destination", "time", "link", "position", "spacing", "speed")
    return stats, raw


def test_link_stats(tables_):
    stats, _ = tables_
    got = {(r.link, r.time): (r.vcount, r.vspeed) for r in stats.collect()}
    assert got == {
        ("E1I4", 5): (2, 30.0), ("E1I4", 10): (1, 50.0), ("I3I2", 20): (2, 20.0), ("I4I3", 10): (1, 40.0),
        ("I4I3", 15): (1, 50.0), ("N1I1", 5): (1, 30.0), ("N1I1", 10): (2, 30.0),
    }


@pytest.mark.parametrize(
    "lo,hi,q1,q2,q3",
    [
        (5, 20, ({"I3I2", "I4I3"}, 2), ({"I4I3"}, 45.0), ({"a", "d"}, 950.0)),
        (5, 10, ({"I4I3"}, 1), ({"I4I3"}, 40.0), ({"a", "d"}, 250.0)),
        (100, 200, (set(), None), (set(), None), (set(), None)),
    ],
)
def test_three_questions(tables_, lo, hi, q1, q2, q3):
    stats, raw = tables_
    lo_t, hi_t = START + dt.timedelta(seconds=lo), START + dt.timedelta(seconds=hi)
    r1 = questions.least_occupied(stats, lo, hi).collect()
    r2 = questions.fastest(raw, lo_t, hi_t).collect()
    r3 = questions.longest(raw, lo_t, hi_t).collect()
    assert {r.link for r in r1} == q1[0] and all(r.sum_count == q1[1] for r in r1)
    assert {r.link for r in r2} == q2[0] and all(r.avg_speed == q2[1] for r in r2)
    assert {r.name for r in r3} == q3[0] and all(r.route_distance == q3[1] for r in r3)


def test_route_distances_cover_all_cases(tables_):
    _, raw = tables_
    lo, hi = START + dt.timedelta(seconds=5), START + dt.timedelta(seconds=20)
    got = {r.name: r.route_distance for r in questions.route_table(raw, lo, hi).collect()}
    assert got == {"a": 950.0, "b": 150.0, "c": 0.0, "d": 950.0}


def test_all_null_metric_ties_every_group(spark):
    raw = spark.createDataFrame(
        [(1, "v", "A", None), (2, "w", "B", None)], "seq long, name string, link string, speed float"
    ).withColumn("time", F.lit(START).cast("timestamp_ntz"))
    got = questions.fastest(raw, START, START).collect()
    assert {r.link for r in got} == {"A", "B"} and all(r.avg_speed is None for r in got)


def test_route_order_does_not_depend_on_storage(spark, tables_):
    _, raw = tables_
    lo, hi = START, START + dt.timedelta(seconds=30)
    a = sorted(questions.route_table(raw, lo, hi).collect())
    b = sorted(questions.route_table(raw.orderBy(F.rand(3)).repartition(3), lo, hi).collect())
    assert a == b
