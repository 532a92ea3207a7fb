"""Gating rules of the streaming ingest on hand-built record batches (all
records, including the corrupt ones, are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.sources import tables
from roadpulse.streaming.feed_stream import  run_available

T0 = dt.datetime(2024, 6, 21, 16, 20, 0)


def msg(name, time, link="E1I4", speed=10.0):
    return json.dumps(
        {"name": name, "origin": "E1", "destination": "W1", "time": time, "link": link,
         "position": 1.0, "spacing": 2.0, "speed": speed}
    ).encode()


def marker(time):
    return json.dumps({k: "null" for k in ("name", "origin", "destination", "link", "position", "spacing", "speed")} | {"time": time}).encode()


def records(spark, rows, start_offset):
    data = [
        ("topic", 0, start_offset + i, T0 + dt.timedelta(seconds=start_offset + i), 0, None, value)
        for i, value in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.FEED_RECORDS)


def test_a_task_of_the_stream_holds_few_messages(spark, scratch, monkeypatch):
    """A micro-batch of any length is kept in memory in partitions of bounded size."""
    rows = [marker("21/06/2024 16:20:00")] + [msg(f"v{i}", "21/06/2024 16:20:05") for i in range(2000)]
    records(spark, rows, 0).coalesce(1).write.parquet(f"{scratch}/landing")
    monkeypatch.setattr(tables, "PART_BYTES", len(msg("v1000", "21/06/2024 16:20:05")) * 50)
    sizes = []

    def output(kept, batch_id, epoch, out_dir):
        sizes.extend(r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect())

    run_available(spark, f"{scratch}/landing", f"{scratch}/out", {"raw": output})
    assert sum(sizes) == 2000 and max(sizes) < 200
