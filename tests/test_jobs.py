"""Jobs that write: ingest, cleaning, merging, upserting, reporting, replay."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.messages import decode_payload
from roadpulse.plans import feed, ingest, questions, raw, stats
from roadpulse.sources import storage, tables
from tests.compare import assert_same_rows


def test_run_ingest_writes_epoch_first_and_is_idempotent(spark, data_root, scratch):
    root = f"{data_root}/odd"
    records = spark.read.schema(schemas.FEED_RECORDS).parquet(tables.table_path(root, "feed_records"))
    first = ingest.run_ingest(spark, records, scratch, batch_id=0)
    again = ingest.run_ingest(spark, records, scratch, batch_id=0)
    assert first == again
    assert first["first_marker"] == 1
    assert sum(first.values()) == records.count()
    stored = spark.read.parquet(f"{scratch}/raw").drop("batch_id", "run_day", "seq", "timestamp")
    assert_same_rows(stored.toPandas(), ingest.ingest_feed(spark, root).toPandas())
    rejects = spark.read.parquet(f"{scratch}/quarantine")
    assert rejects.count() == ingest.feed_rejects(spark, root).count()
    assert storage.read_latest(spark, f"{scratch}/epoch").first().time == ingest.feed_epoch(spark, root).first().epoch


def test_run_dedupe_publishes_a_version(spark, data_root, scratch):
    root = f"{data_root}/odd"
    counts = raw.run_dedupe(spark, tables.table_path(root, "raw_positions"), f"{scratch}/clean")
    clean = storage.read_latest(spark, f"{scratch}/clean")
    assert clean.count() == raw.dedupe_raw_positions(spark, root).count()
    total = tables.raw_positions(spark, root).count()
    assert clean.count() + sum(counts.values()) == total


def test_run_upsert_is_idempotent_per_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    table = f"{scratch}/stats"
    storage.publish(tables.link_stats(spark, root), table, version="000-base")
    source = ingest.feed_link_stats(spark, root)
    assert stats.run_upsert(spark, table, source, "001-batch") is not None
    once = storage.read_latest(spark, table).toPandas()
    assert stats.run_upsert(spark, table, source, "001-batch") is None
    assert_same_rows(storage.read_latest(spark, table).toPandas(), once)
    assert_same_rows(once, stats.upsert_link_stats(spark, root).toPandas())


def test_run_merge_and_report(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    stats.run_merge(spark, tables.table_path(root, "link_stats"), f"{scratch}/merged")
    assert_same_rows(storage.read_latest(spark, f"{scratch}/merged").toPandas(), stats.merged_link_stats(spark, root).toPandas())
    counts = questions.run_traffic_report(
        spark, tables.table_path(root, "link_stats"), tables.table_path(root, "raw_positions"), f"{scratch}/report"
    )
    assert counts["least_occupied"] >= 1 and counts["fastest"] >= 1 and counts["longest_route"] >= 1
    empty = questions.run_traffic_report(
        spark, tables.table_path(root, "link_stats"), tables.table_path(root, "raw_positions"), f"{scratch}/report2",
        lo_s=-10**9, hi_s=-10**9 + 1, lo_t="1990-01-01 00:00:00", hi_t="1990-01-01 00:00:01",
    )
    assert empty == {"least_occupied": 0, "fastest": 0, "longest_route": 0}


def test_prepare_feed_and_log_to_raw_jobs(spark, data_root, scratch):
    root = f"{data_root}/odd"
    dropped = feed.run_prepare_feed(spark, tables.table_path(root, "sim_log"), f"{scratch}/feed")
    log = tables.sim_log(spark, root)
    assert spark.read.text(f"{scratch}/feed").count() == 1 + log.count() - dropped["off_step"] - dropped["off_road"]
    feed.run_log_to_raw(spark, tables.table_path(root, "sim_log"), f"{scratch}/raw", f"{scratch}/stats")
    stats_df = spark.read.parquet(f"{scratch}/stats")
    steps = feed.log_to_raw(spark, root)
    assert stats_df.agg(F.sum("vcount")).first()[0] == steps.where(F.col("link").isNotNull()).count()


def test_replay_streams_marker_first(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    replay = ingest.replay_feed_by_tick(spark, root)
    ingest.write_replay(replay, f"{scratch}/replay")
    ingest.publish_replay(spark, f"{scratch}/replay", f"{scratch}/landing", [0, 1, 2, 3])
    groups = sorted(p.name for p in __import__("pathlib").Path(f"{scratch}/landing").iterdir() if p.name.startswith("group="))
    first = spark.read.parquet(f"{scratch}/landing/{groups[0]}").collect()
    assert len(first) == 1 and '"null"' in first[0].value
    times = [spark.read.parquet(f"{scratch}/landing/{g}").agg(F.max("time")).first()[0] for g in groups[1:]]
    assert times == sorted(times)


def test_day_partitions_prune_time_ranges(spark, data_root, scratch):
    """Raw rows written by the library are partitioned by day, and a time range
    only lists the days it covers."""
    from roadpulse.sources import sinks

    root = f"{data_root}/sf0.001"
    rows = tables.raw_positions(spark, root).where(F.col("time").isNotNull())
    sinks.write_raw(rows, f"{scratch}/raw_days")
    stored = spark.read.parquet(f"{scratch}/raw_days")
    day = questions.in_time_range(stored, "2025-03-04 00:00:00", "2025-03-04 23:59:59")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "run_day" in plan
    expected = rows.where(F.to_date("time") == F.lit("2025-03-04").cast("date")).count()
    assert day.count() == expected


def test_other_records_under_a_used_batch_id_are_stored(spark, data_root, scratch):
    records = spark.read.schema(schemas.FEED_RECORDS).parquet(tables.table_path(f"{data_root}/sf0.001", "feed_records"))
    stored = [ingest.run_ingest(spark, records.where(part), scratch)["stored"] for part in ("partition = 0", "partition > 0", "partition = 0")]
    raw_rows = spark.read.parquet(f"{scratch}/raw")
    assert min(stored) > 0 and stored[0] == stored[2]
    assert raw_rows.count() == raw_rows.select("seq").distinct().count() == stored[0] + stored[1]


def test_a_task_of_the_ingest_holds_few_messages(spark, data_root, scratch, monkeypatch):
    """However long the topic, rows are stored from partitions of bounded size."""
    records = spark.read.schema(schemas.FEED_RECORDS).parquet(tables.table_path(f"{data_root}/sf0.001", "feed_records"))
    size = records.agg(F.sum(F.octet_length("value"))).first()[0]
    monkeypatch.setattr(tables, "PART_BYTES", size // 20)
    stored = ingest.run_ingest(spark, records, scratch)["stored"]
    largest = spark.read.parquet(f"{scratch}/raw").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < stored / 8


def test_ingested_rows_answer_the_route_question(spark, data_root, scratch):
    records = spark.read.schema(schemas.FEED_RECORDS).parquet(tables.table_path(f"{data_root}/sf0.001", "feed_records"))
    ingest.run_ingest(spark, records, scratch)
    report = questions.run_traffic_report(spark, f"{scratch}/link_stats", f"{scratch}/raw", f"{scratch}/report")
    assert report["fastest"] >= 1 and report["longest_route"] >= 1
    stored = spark.read.schema(schemas.RAW_POSITIONS).parquet(f"{scratch}/raw")
    assert questions.longest(stored).where("route_distance is null").count() == 0


def test_upserts_count_in_the_order_they_came(spark, scratch):
    one = spark.range(1).selectExpr("'A' link", "1L time", "1L vcount", "2D vspeed", "2D speed_sum", "1L speed_n")
    for batch in ("8", "9", "10", "11", "9"):
        stats.run_upsert(spark, f"{scratch}/stats", one, batch)
    assert storage.read_latest(spark, f"{scratch}/stats").first().vcount == 4


def test_equal_means_tie_whatever_their_number_of_values(spark):
    rows = spark.range(1599).selectExpr("if(id = 0, 'A', 'B') link", "cast(13.37 as float) speed", "timestamp_ntz'2025-03-03 10:30:00' time")
    assert {r.link for r in questions.fastest(rows).collect()} == {"A", "B"}


def test_means_of_any_finite_speed(spark):
    """Huge, tiny and zero speeds count in full, and equal means tie."""
    speeds = {"A": [1e7, 3.0], "B": [1e-13], "C": [3e38, 1.0], "D": [0.0, None], "E": [None], "F": [-2.5, 5e-45, 13.37], "G": [3e38, 1.0] * 3}
    rows = [(k, v) for k, values in speeds.items() for v in values]
    table = spark.createDataFrame(rows, "link string, speed float").withColumn("time", F.lit("2025-03-03 10:30:00").cast("timestamp_ntz"))
    got = {r.link: r.avg_speed for r in questions.link_speeds(table).collect()}
    for link, values in speeds.items():
        known = [float(np.float32(v)) for v in values if v is not None]
        assert got[link] == (pytest.approx(math.fsum(known) / len(known), rel=1e-15) if known else None), link
    assert {r.link for r in questions.fastest(table).collect()} == {"C", "G"}


def test_objects_with_repeated_keys_are_stored_in_any_session(spark):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = [('{"name": "1", "name": "2", "time": "03/03/2025 10:30:05"}',)]
    decoded = decode_payload(plain.createDataFrame(rows, "value string").select(F.col("value").cast("binary"))).first()
    assert (decoded.name, decoded.kind) == ("2", "data")
