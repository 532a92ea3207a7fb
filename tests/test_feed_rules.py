"""The topic reports against the plain-Python statement of the feed rules."""

import datetime as dt
import math

import pytest

from roadpulse.plans import ingest
from tests.plain_feed_rules import classify, read_record


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    pdf = spark.read.parquet(f"{root}/feed_records.parquet").toPandas()
    records = [
        {"partition": int(r.partition), "offset": int(r.offset), "timestamp": r.timestamp, "value": r.value}
        for r in pdf.itertuples()
    ]
    return root, records


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6)
    return a == b


def test_tap_feed_classifies_every_record(spark, feed):
    root, records = feed
    rows = {(r.partition, r.offset): r for r in ingest.tap_feed(spark, root).collect()}
    assert len(rows) == len(records)
    for rec in records:
        kind, _reason, text, fields = read_record(rec["value"])
        got = rows[(rec["partition"], rec["offset"])]
        assert got.kind == kind, (rec, got)
        assert got.text == text
        if fields is not None:
            assert got.name == fields["name"]
            assert got.time_text == fields["time_text"]


def test_ingest_and_rejects_cover_each_record_once(spark, feed):
    root, records = feed
    expected, _ = classify(records)
    kept = {(r.partition, r.offset): r for r in ingest.ingest_feed(spark, root).collect()}
    rejected = {(r.partition, r.offset): r.reason for r in ingest.feed_rejects(spark, root).collect()}
    assert set(kept) | set(rejected) == set(expected)
    assert not set(kept) & set(rejected)
    for k, (reason, fields) in expected.items():
        if reason is None:
            row = kept[k]
            for col in ("name", "origin", "destination", "link", "time", "position", "spacing", "speed"):
                assert _eq(getattr(row, col), fields[col]), (k, col, getattr(row, col), fields[col])
        else:
            assert rejected[k] == reason, (k, rejected[k], reason)


def test_feed_epoch_and_link_stats(spark, feed):
    root, records = feed
    expected, epoch = classify(records)
    got = ingest.feed_epoch(spark, root).collect()
    assert len(got) == 1 and got[0].epoch == epoch
    stats = {}
    for _k, (reason, f) in expected.items():
        if reason is not None:
            continue
        key = (f["link"], int((f["time"] - epoch) / dt.timedelta(seconds=1)))
        s = stats.setdefault(key, [0, 0.0, 0])
        s[0] += f["link"] is not None
        if f["speed"] is not None:
            s[1] += f["speed"]
            s[2] += 1
    rows = {(r.link, r.time): r for r in ingest.feed_link_stats(spark, root).collect()}
    assert set(rows) == set(stats)
    for key, (vcount, ssum, n) in stats.items():
        r = rows[key]
        assert r.vcount == vcount and r.speed_n == n
        if n:
            assert math.isclose(r.vspeed, ssum / n, rel_tol=1e-9)
        else:
            assert r.vspeed is None and r.speed_sum is None


def test_text_after_the_object_and_impossible_seconds_are_rejected(spark):
    from roadpulse.functions.messages import decode_payload

    # Made-up payloads: one good message, then broken variants of it.
    good = '{"name": "1", "time": "04/03/2025 10:30:00"}'
    bad = [good + ' {"x": 1}', good + " oops }", good + ',"#end",{}', good.replace(":00", ":60"), good.replace(':00"', ':00\\n"')]
    frame = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate([good, *bad])], "i int, value binary")
    assert [r.valid for r in decode_payload(frame).orderBy("i").collect()] == [True] + [False] * len(bad)
