"""Topic audit reports and the statistics upsert against plain Python."""

import datetime as dt
import math

import pandas as pd
import pytest

from roadpulse.plans import ingest, stats
from roadpulse.sources import tables
from tests.plain_feed_rules import classify, read_record


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def topic(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    pdf = spark.read.parquet(tables.table_path(root, "feed_records")).toPandas()
    recs = [
        {"partition": int(r.partition), "offset": int(r.offset), "timestamp": r.timestamp, "value": r.value}
        for r in pdf.itertuples()
    ]
    return root, recs


def test_offset_audit(spark, topic):
    root, recs = topic
    got = {r.partition: r for r in ingest.feed_offset_audit(spark, root).collect()}
    by_part = {}
    for r in recs:
        by_part.setdefault(r["partition"], []).append(r)
    assert set(got) == set(by_part)
    for p, rows in by_part.items():
        rows = sorted(rows, key=lambda r: r["offset"])
        offsets = [r["offset"] for r in rows]
        g = got[p]
        assert g.records == len(rows) and g.min_offset == offsets[0] and g.max_offset == offsets[-1]
        assert g.missing_offsets == offsets[-1] - offsets[0] + 1 - len(set(offsets))
        assert g.null_values == sum(r["value"] is None or len(r["value"]) == 0 for r in rows)
        assert g.markers == sum(read_record(r["value"])[0] == "marker" for r in rows)
        regressions = sum(1 for a, b in zip(rows, rows[1:]) if b["timestamp"] < a["timestamp"])
        assert g.regressions == regressions


def test_duplicate_report(spark, topic):
    root, recs = topic
    groups = {}
    for r in recs:
        if r["value"] is None or len(r["value"]) == 0:
            continue
        groups.setdefault(bytes(r["value"]), []).append(r)
    expected = {}
    for value, rows in groups.items():
        if len(rows) < 2:
            continue
        first = min(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        expected[(first["partition"], first["offset"])] = (
            len(rows), max(r["timestamp"] for r in rows), read_record(value)[0]
        )
    got = {(r.first_partition, r.first_offset): (r.copies, r.last_timestamp, r.kind)
           for r in ingest.feed_duplicate_report(spark, root).collect()}
    assert got == expected


def test_arrival_lag(spark, topic):
    root, recs = topic
    per_time = {}
    for r in recs:
        kind, _, _, fields = read_record(r["value"])
        if kind == "data":
            per_time.setdefault(fields["time"], []).append(r["timestamp"])
    got = {r.time: r for r in ingest.feed_arrival_lag(spark, root).collect()}
    assert set(got) == set(per_time)
    for t, stamps in per_time.items():
        g, first = got[t], min(stamps)
        assert g.messages == len(stamps) and g.first_arrival == first and g.last_arrival == max(stamps)
        assert g.late_messages == sum(s > first + dt.timedelta(seconds=60) for s in stamps)


def test_replay_batches(spark, topic):
    root, recs = topic
    read_records = [(r, read_record(r["value"])) for r in recs]
    valid = [(r, j) for r, j in read_records if j[1] is None]

    def key(r):
        return (r["timestamp"], r["partition"], r["offset"])

    markers = sorted((r for r, j in valid if j[0] == "marker"), key=key)
    first = markers[0] if markers else None
    others = [(r, j) for r, j in valid if r is not first]
    times = sorted({j[3]["time"] for _, j in others})
    rank = {t: i + 1 for i, t in enumerate(times)}
    expected = {(r["partition"], r["offset"]): rank[j[3]["time"]] for r, j in others}
    if first is not None:
        expected[(first["partition"], first["offset"])] = 0
    got = {(r.partition, r.offset): r.batch for r in ingest.replay_feed_by_tick(spark, root).collect()}
    assert got == expected


def test_upsert_statistics(spark, topic):
    root, recs = topic
    expected_rows, epoch = classify(recs)
    target = tables.link_stats(spark, root).toPandas()
    acc = {}
    for r in target.itertuples():
        k = (None if pd.isna(r.link) else r.link, None if pd.isna(r.time) else int(r.time))
        a = acc.setdefault(k, [0, 0.0, 0])
        vc = 0 if pd.isna(r.vcount) else int(r.vcount)
        a[0] += vc
        if not pd.isna(r.vspeed):
            a[1] += vc * r.vspeed
            a[2] += vc
    for (reason, f) in expected_rows.values():
        if reason is not None:
            continue
        k = (f["link"], int((f["time"] - epoch) / dt.timedelta(seconds=1)))
        a = acc.setdefault(k, [0, 0.0, 0])
        a[0] += f["link"] is not None
        if f["speed"] is not None:
            a[1] += f["speed"]
            a[2] += 1
    got = {(r.link, r.time): (r.vcount, r.vspeed) for r in stats.upsert_link_stats(spark, root).collect()}
    assert set(got) == set(acc)
    for k, (vc, ws, wn) in acc.items():
        assert got[k][0] == vc
        if wn:
            assert math.isclose(got[k][1], ws / wn, rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert got[k][1] is None
