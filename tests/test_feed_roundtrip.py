"""Encoding laws: decoding the prepared feed gives the log's raw rows, and
decoding re-encoded raw rows gives the stored values back."""

from pyspark.sql import functions as F

from roadpulse.functions.messages import decode_payload
from roadpulse.plans import feed
from roadpulse.sources import tables
from tests.compare import assert_same_rows

COLS = ["name", "origin", "destination", "time", "link", "position", "spacing", "speed"]


def test_prepare_feed_decodes_to_log_to_raw(spark, data_root):
    root = f"{data_root}/odd"
    prepared = feed.prepare_feed(spark, root)
    decoded = decode_payload(prepared.withColumn("value", F.col("value").cast("binary")))
    markers = decoded.where(F.col("kind") == "marker")
    assert markers.count() == 1 and markers.first().tick == -1
    data = decoded.where(F.col("tick") >= 0).select(*COLS)
    assert_same_rows(data.toPandas(), feed.log_to_raw(spark, root).toPandas())


def test_encode_positions_round_trip(spark, data_root):
    root = f"{data_root}/odd"
    encoded = feed.encode_positions(spark, root)
    decoded = decode_payload(encoded.withColumn("value", F.col("value").cast("binary")))
    raw = tables.raw_positions(spark, root).where(F.col("time").isNotNull())
    back = decoded.where(F.col("kind") != "invalid").select("seq", *COLS)
    assert_same_rows(back.toPandas(), raw.select("seq", *COLS).toPandas())
    assert decoded.count() == tables.raw_positions(spark, root).count()


def test_write_feed_orders_marker_first(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    out = f"{scratch}/feed"
    feed.write_feed(feed.prepare_feed(spark, root), out, partitions=4)
    files = sorted(p for p in __import__("os").listdir(out) if p.startswith("part-"))
    first_lines = [open(f"{out}/{f}").readline() for f in files]
    assert '"name":"null"' in first_lines[0]
