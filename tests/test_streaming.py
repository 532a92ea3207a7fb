"""The streaming ingest and stream reports: batching and restarts must not
change the result, which must equal the batch ingest of the same records."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.plans import ingest
from roadpulse.sources import tables
from roadpulse.streaming.feed_stream import outputs_for, read_epoch, run_available, store_first_deliveries
from roadpulse.streaming.travel_times import travel_times, update_travel_times
from tests.compare import assert_same_rows

ALL = ["raw", "link_stats", "link_minute", "kept", "latest_state", "link_vehicles", "feed_monitor", "sessions"]


def land_in_parts(spark, root, landing, parts):
    """Write the topic as ``parts`` files in (timestamp, partition, offset) order."""
    records = spark.read.parquet(tables.table_path(root, "feed_records"))
    ordered = records.withColumn("_b", F.ntile(parts).over(Window.orderBy(*ingest.ORDER_COLS)))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{landing}/part={b:03d}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def streamed(request, spark, data_root):
    """Stream a topic in 6 files, one per trigger, stopping after the first
    three files and restarting from the checkpoint for the rest."""
    import tempfile

    root = f"{data_root}/{request.param}"
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged, landing, out = f"{base}/staged", f"{base}/landing", f"{base}/out"
    land_in_parts(spark, root, staged, 6)
    staged_df = spark.read.parquet(staged)
    for b in range(1, 4):
        staged_df.where(F.col("part") == b).drop("part").coalesce(1).write.parquet(f"{landing}/b{b}")
    run_available(spark, landing, out, outputs_for(ALL), max_files_per_trigger=1, options={"recursiveFileLookup": "true"})
    store_first_deliveries(spark, out)
    update_travel_times(spark, out)
    first_epoch = read_epoch(spark, out)
    for b in range(4, 7):
        staged_df.where(F.col("part") == b).drop("part").coalesce(1).write.parquet(f"{landing}/b{b}")
    run_available(spark, landing, out, outputs_for(ALL), max_files_per_trigger=1, options={"recursiveFileLookup": "true"})
    store_first_deliveries(spark, out)
    update_travel_times(spark, out)
    return root, out, first_epoch


def test_epoch_persisted_once(spark, streamed):
    root, out, first_epoch = streamed
    assert first_epoch is not None
    assert read_epoch(spark, out) == first_epoch
    assert ingest.feed_epoch(spark, root).first().epoch == first_epoch["time"]


def test_link_stats_partials_merge_to_batch(spark, streamed):
    root, out, _ = streamed
    parts = spark.read.parquet(f"{out}/link_stats")
    merged = parts.groupBy("link", "time").agg(
        F.sum("vcount").alias("vcount"), F.sum("speed_sum").alias("speed_sum"), F.sum("speed_n").alias("speed_n")
    )
    expected = ingest.feed_link_stats(spark, root).select("link", "time", "vcount", "speed_sum", "speed_n")
    assert_same_rows(merged.toPandas(), expected.toPandas())


def _kept(spark, root):
    return ingest.kept_messages(tables.feed_records(spark, root))


def test_first_deliveries_are_stored_once_after_restart(spark, streamed):
    _, out, _ = streamed
    stored = spark.read.parquet(f"{out}/first_delivery")
    assert stored.count() == stored.select("payload").distinct().count() > 0


def _travel_times(rows):
    """Passages by a plain walk over ``(name, time, sent order, link)``."""
    found, last = {}, {}
    seen = {}
    for name, time, _, link in sorted(rows):
        seen.setdefault((name, time), link)
    for (name, time), link in seen.items():
        before = last.get(name)
        if before is None or before[1] != link:
            if before:
                found.setdefault((before[1], time.floor("5min")), []).append(int((time - before[0]).total_seconds()))
            last[name] = (time, link)
    return {key: (len(s), sum(s) / len(s), max(s)) for key, s in found.items()}


def _stored_times(spark, out):
    rows = travel_times(spark, out).toPandas().itertuples(index=False)
    return {(r.link, r.exit_slot): (r.passages, pytest.approx(r.avg_seconds), r.max_seconds) for r in rows}


def test_travel_times_match_whole_stream(spark, streamed):
    root, out, _ = streamed
    kept = _kept(spark, root).where("name is not null and link is not null").toPandas()
    rows = zip(kept.name, kept.time, zip(kept.timestamp, kept.partition, kept.offset), kept.link)
    assert _travel_times(rows) == _stored_times(spark, out) != {}


def test_late_messages_correct_travel_times(spark, scratch):
    # Made-up observations: (name, time, link), in batches.
    batches = [
        [("1", "10:00:00", "a"), ("1", "10:04:00", "b"), ("2", "23:59:00", "a")],
        [("1", "10:01:00", "c"), ("1", "10:02:00", "a"), ("2", "23:59:00", "b")],
        [("1", "10:04:00", "c"), ("1", "10:09:00", "a"), ("1", "10:03:00", "b")],
    ]
    sent, rows = 0, []
    for n, batch in enumerate(batches):
        made = []
        for name, time, link in batch:
            sent += 1
            made.append((name, f"2025-03-03 {time}", sent, link))
        part = spark.createDataFrame(made, "name string, time string, offset long, link string")
        part = part.select(F.lit("2025-03-03").cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), "offset", F.lit("").alias("payload"), "name", F.col("time").cast("timestamp_ntz"), "link")
        part.write.parquet(f"{scratch}/kept/batch_id={n}")
        rows += [(r.name, r.time, r.offset, r.link) for r in part.toPandas().itertuples(index=False)]
        update_travel_times(spark, scratch)
        assert _stored_times(spark, scratch) == _travel_times(rows)
