"""Batch ingest of the captured message topic, and reports on the topic itself.

Record rules shared by every job here:

* A record is *valid* when its value, read as UTF-8, is one JSON object whose
  ``time`` is a ``dd/MM/yyyy HH:mm:ss`` string naming a real instant.
* A valid record whose ``name`` is the string ``"null"`` is a start *marker*;
  other valid records are *data messages*.
* The records are ordered by ``(timestamp, partition, offset)``. The *epoch* is
  the time of the first marker in that order. Ingest keeps the data messages
  that come after that marker and whose time is not before the epoch.
  Redelivered copies stay separate rows; later markers never become rows and
  never move the epoch.

Finding the first marker is a global minimum over the (rare) marker records,
planned as a scalar subquery: it runs once and its one row is compared with every
record, so gating needs no join and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.messages import KIND_DATA, KIND_MARKER, decode_payload
from roadpulse.functions.timefmt import elapsed_seconds, shift_zone, wall_clock
from roadpulse.sources import tables

ORDER_COLS = ("timestamp", "partition", "offset")
RAW_COLUMNS = ("partition", "offset", "name", "origin", "destination", "time", "link", "position", "spacing", "speed")

# Reasons a record is not stored, in the order they are tested.
REASONS = ("no_value", "not_json", "bad_time", "extra_marker", "first_marker", "before_start")


def order_key(prefix: str | None = None) -> Column:
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in ORDER_COLS]
    return F.struct(*[c.alias(n) for c, n in zip(cols, ORDER_COLS)])


def decode_feed(records: DataFrame) -> DataFrame:
    """Records with their decoded message fields and kind (valid/marker/data)."""
    return decode_payload(records.select(*ORDER_COLS, "value"))


def _marker_candidates(records: DataFrame) -> DataFrame:
    # A marker's name is the JSON string "null"; records without it, quotes included
    # (or a JSON escape that could spell them) cannot be markers and are not
    # parsed when looking for the epoch.
    text = F.col("value").cast("string")
    maybe = text.contains('"null"') | text.contains("\\u")
    return decode_feed(records.where(maybe)).where(F.col("kind") == KIND_MARKER)


def marker_summary(records: DataFrame) -> DataFrame:
    """One row: the first marker (struct of order key and time), the number of
    markers and the number of distinct later marker times."""
    markers = _marker_candidates(records)
    first = F.min(F.struct(*[F.col(c) for c in ORDER_COLS], F.col("time")))
    # The epoch is itself one of the marker times, so the other distinct times
    # number one less than all distinct times.
    summary = markers.agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("markers"),
        (F.count_distinct("time") - 1).alias("later_times"),
    )
    return summary.select("first", "markers", F.col("later_times").cast("bigint").alias("later_times"))


def first_marker(records: DataFrame) -> Column:
    """Scalar subquery holding the first marker's order key and time (null when
    the topic has no marker)."""
    markers = _marker_candidates(records)
    first = F.min(F.struct(*[F.col(c) for c in ORDER_COLS], F.col("time")))
    return markers.agg(first.alias("first")).scalar()


def _after_marker(marker: Column) -> Column:
    marker_key = F.struct(*[marker.getField(c).alias(c) for c in ORDER_COLS])
    return (order_key() > marker_key) & (F.col("time") >= marker.getField("time"))


def classify(records: DataFrame, marker: Column | None = None) -> DataFrame:
    """Decoded records with ``reason``: why a record is not stored, or null for
    a stored data message. ``marker`` defaults to the topic's first marker."""
    marker = first_marker(records) if marker is None else marker
    decoded = decode_feed(records)
    is_first = order_key() == F.struct(*[marker.getField(c).alias(c) for c in ORDER_COLS])
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("no_value"))
        .when(~F.col("is_json"), F.lit("not_json"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when((F.col("kind") == KIND_MARKER) & F.coalesce(is_first, F.lit(False)), F.lit("first_marker"))
        .when(F.col("kind") == KIND_MARKER, F.lit("extra_marker"))
        .when(~F.coalesce(_after_marker(marker), F.lit(False)), F.lit("before_start"))
    )
    return decoded.withColumn("reason", reason)


def kept_messages(records: DataFrame, marker: Column | None = None) -> DataFrame:
    """The data messages ingest stores, with their source ``partition``/``offset``
    and ``timestamp``."""
    marker = first_marker(records) if marker is None else marker
    decoded = decode_feed(records)
    kept = decoded.where((F.col("kind") == KIND_DATA) & _after_marker(marker))
    return kept


def ingested_rows(records: DataFrame, marker: Column | None = None, zone: str | None = None) -> DataFrame:
    """Rows of the raw telemetry table written by ingest."""
    kept = kept_messages(records, marker)
    return kept.withColumn("time", shift_zone("time", zone)).select(*RAW_COLUMNS)


def link_stats_of(kept: DataFrame, epoch: Column) -> DataFrame:
    """Per-link, per-elapsed-second statistics of kept messages.

    ``vcount`` counts messages with a link (0 for the null-link group); the speed
    sum and count are kept beside the mean so partial rows of different batches
    merge exactly by summation.
    """
    stats = kept.withColumn("time", elapsed_seconds("time", epoch)).groupBy("link", "time").agg(
        F.count("link").alias("vcount"),
        F.sum(F.col("speed").cast("double")).alias("speed_sum"),
        F.count("speed").alias("speed_n"),
    )
    vspeed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n"))
    return stats.select(
        "link",
        F.col("time").cast("bigint").alias("time"),
        "vcount",
        vspeed.alias("vspeed"),
        F.when(F.col("speed_n") > 0, F.col("speed_sum")).alias("speed_sum"),
        "speed_n",
    )


# ---------------------------------------------------------------------------
# Registered reports over the topic


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest: one row per stored data message."""
    return ingested_rows(tables.feed_records(spark, root))


def feed_link_stats(spark: SparkSession, root: str) -> DataFrame:
    """Link statistics of the ingested feed, merged to one row per (link, time)."""
    records = tables.feed_records(spark, root)
    marker = first_marker(records)
    return link_stats_of(kept_messages(records, marker), marker.getField("time"))


def feed_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The run start the topic's markers carry: epoch, its record, marker counts."""
    summary = marker_summary(tables.feed_records(spark, root)).where(F.col("first").isNotNull())
    return summary.select(
        F.col("first.time").alias("epoch"),
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("markers").cast("bigint").alias("markers"),
        "later_times",
    )


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record ingest does not store, with the first reason that applies."""
    classified = classify(tables.feed_records(spark, root))
    return classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.length("value").cast("bigint").alias("bytes")
    )


def tap_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded without a schema and classified."""
    decoded = decode_feed(tables.feed_records(spark, root))
    return decoded.select("partition", "offset", "timestamp", "text", "is_json", "kind", "name", "time_text")


def feed_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offsets, gaps, empty values, markers and timestamp
    regressions (a record stamped earlier than its offset predecessor)."""
    from roadpulse.operators.ordering import with_predecessor

    decoded = decode_feed(tables.feed_records(spark, root))
    empty = F.coalesce(F.length("value"), F.lit(0)) == 0
    flags = decoded.select("partition", "offset", "timestamp", empty.alias("empty"), (F.col("kind") == KIND_MARKER).alias("marker"))
    with_prev = with_predecessor(flags, ["partition"], "offset", ["timestamp"])
    return with_prev.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"),
        F.count_if("empty").alias("null_values"),
        F.count_if("marker").alias("markers"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("regressions"),
    )


def feed_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records with byte-identical non-empty payloads (two or more).

    Grouping on the payload runs with map-side partial aggregation, so a payload
    repeated across a large share of the topic collapses before the shuffle;
    only the duplicate groups are decoded to classify them.
    """
    records = tables.feed_records(spark, root).where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = records.groupBy("value").agg(
        F.min(order_key()).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("last_timestamp"),
    ).where(F.col("copies") >= 2)
    classified = decode_payload(groups, "value")
    return classified.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "last_timestamp",
        "kind",
    )


def feed_arrival_lag(spark: SparkSession, root: str, late_seconds: int = 60) -> DataFrame:
    """Per data time: deliveries, first and last arrival, and messages arriving
    more than ``late_seconds`` after the first one (data messages before gating,
    copies included).

    The first arrival per time is a partial aggregate; it is joined back to the
    messages (a small table, one row per data time) to count the late ones, so
    a crowded tick never lands in one task.
    """
    decoded = decode_feed(tables.feed_records(spark, root)).where(F.col("kind") == KIND_DATA)
    msgs = decoded.select("time", "timestamp")
    firsts = msgs.groupBy("time").agg(F.min("timestamp").alias("first_arrival"))
    late = F.col("timestamp") > F.timestamp_add("SECOND", F.lit(late_seconds), F.col("first_arrival"))
    return (
        msgs.join(firsts, "time")
        .groupBy("time")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
            F.count_if(late).alias("late_messages"),
        )
    )


def replay_feed_by_tick(spark: SparkSession, root: str) -> DataFrame:
    """Valid records numbered into replay batches: the first marker alone in
    batch 0, then one batch per distinct record time in ascending order. Times are
    numbered within each day and moved on by the number of earlier ones."""
    from roadpulse.operators.sequences import with_running_count

    records = tables.feed_records(spark, root)
    marker = first_marker(records)
    decoded = decode_feed(records).where(F.col("valid"))
    is_first = F.coalesce(order_key() == F.struct(*[marker.getField(c).alias(c) for c in ORDER_COLS]), F.lit(False))
    decoded = decoded.withColumn("_first", is_first)
    times = decoded.where(~F.col("_first")).select("time").distinct()
    numbered = with_running_count(times.withColumn("_new", F.lit(True)), [], ["time"], F.to_date("time"), "_new", "_batch").drop("_new")
    out = decoded.join(numbered, "time", "left")
    batch = F.when(F.col("_first"), F.lit(0).cast("bigint")).otherwise(F.col("_batch"))
    return out.select("partition", "offset", batch.alias("batch"), "time", F.col("text").alias("value"))


# ---------------------------------------------------------------------------
# Jobs with side effects


def marker_literal(epoch: dict) -> Column:
    """A persisted epoch row as the marker struct the gating rules compare with."""
    return F.struct(
        F.lit(epoch["timestamp"]).cast("timestamp").alias("timestamp"),
        F.lit(epoch["partition"]).cast("int").alias("partition"),
        F.lit(epoch["offset"]).cast("bigint").alias("offset"),
        wall_clock(epoch["time"]).alias("time"),
    )


def persist_epoch(spark: SparkSession, records: DataFrame, out_dir: str) -> dict | None:
    """The run start for ``out_dir``: the persisted one, or the first marker of
    ``records`` written as a one-row table (before any other output)."""
    from roadpulse.sources import storage

    table = f"{out_dir.rstrip('/')}/epoch"
    stored = storage.read_latest(spark, table)
    if stored is not None:
        return stored.first().asDict()
    row = marker_summary(records).first()
    if row is None or row["first"] is None:
        return None
    epoch = row["first"].asDict()
    one = spark.createDataFrame([epoch], "timestamp timestamp, partition int, offset bigint, time timestamp_ntz")
    storage.publish(one.coalesce(1), table)
    return epoch


def run_ingest(
    spark: SparkSession, records: DataFrame, out_dir: str, batch_id: int = 0, zone: str | None = None
) -> dict[str, int]:
    """Batch ingest of one batch of records into ``out_dir``.

    Order of writes: the epoch table (only if none is stored yet), then the raw
    table, the link statistics and the quarantine of rejected records, each into
    ``<table>/batch_id=<id>-<digest>``. The digest is made from the positions of the
    records, so repeating a batch changes nothing, and other records are stored even
    if they come under a used id or beside the batches of a stream. Returns the
    number of records per outcome (``stored`` and each reject reason).
    """
    from roadpulse.sources import sinks
    from roadpulse.sources.tables import in_parts, message_bytes, spread

    records = spread(records)
    at = F.xxhash64("topic", "partition", "offset")
    digest, size = records.agg(F.format_string("%s-%x", F.count("*").cast("string"), F.bit_xor(at)), message_bytes()).first()
    batch = f"{batch_id}-{digest}"
    epoch = persist_epoch(spark, records, out_dir)
    marker = marker_literal(epoch) if epoch else F.lit(None).cast(
        "struct<timestamp:timestamp,partition:int,offset:bigint,time:timestamp_ntz>"
    )
    classified = classify(in_parts(records, size), marker).persist()
    try:
        base = out_dir.rstrip("/")
        kept = classified.where(F.col("reason").isNull())
        sinks.write_raw(kept, f"{base}/raw", zone=zone, batch_id=batch)
        if epoch:
            sinks.write_link_stats(link_stats_of(kept, marker.getField("time")), f"{base}/link_stats", batch_id=batch)
        rejected = classified.where(F.col("reason").isNotNull()).select(*ORDER_COLS, "reason", "value")
        sinks.write_table(rejected, f"{base}/quarantine", batch_id=batch, partition_by=("reason",))
        counts = classified.groupBy(F.coalesce("reason", F.lit("stored")).alias("outcome")).count().collect()
    finally:
        classified.unpersist()
    out = {r["outcome"]: int(r["count"]) for r in counts}
    return {k: out.get(k, 0) for k in ("stored", *REASONS)}


def write_replay(replay: DataFrame, folder: str) -> None:
    """Write replay batches as one folder per batch (``batch=<n>``), each batch's
    records in (partition, offset) order; batch 0 holds only the first marker."""
    ordered = replay.repartitionByRange("batch").sortWithinPartitions("batch", "partition", "offset")
    ordered.write.mode("errorifexists").partitionBy("batch").parquet(folder)


def publish_replay(spark: SparkSession, folder: str, landing: str, batches: list[int]) -> None:
    """Copy replay batches to ``landing`` one message group at a time, in
    ascending batch order, so a file stream reading one group per trigger sees
    the marker first and then the ticks in order."""
    for b in sorted(batches):
        group = spark.read.parquet(f"{folder.rstrip('/')}/batch={b}")
        group.coalesce(1).write.mode("errorifexists").parquet(f"{landing.rstrip('/')}/group={b:09d}")
