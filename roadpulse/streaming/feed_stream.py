"""Structured Streaming ingest of the message topic.

One checkpointed streaming query reads the topic and hands every micro-batch to
``foreachBatch``. Per batch it:

1. decodes the records (JVM-side JSON parsing, no Python per message);
2. finds the run start: the persisted epoch if there is one, else the first
   start marker of this batch in (timestamp, partition, offset) order, which is
   written as a one-row table *before* any output of the batch;
3. keeps the data messages after that marker whose time is not before the
   epoch (data of batches before any marker is dropped and counted);
4. lets every selected output write its rows for this batch into
   ``<out>/<output>/batch_id=<id>``, overwriting that folder, so a batch that
   is replayed after a failure replaces its own earlier attempt and nothing is
   written twice;
5. records the batch's counts of stored, rejected and pre-start records.

Outputs are partial results that merge exactly (sums, counts, minima, maxima,
interval unions), so the merged tables do not depend on how records fall into
micro-batches or on stopping and restarting at a batch boundary. The
checkpoint location keeps source progress; the persisted epoch keeps the only
cross-batch state the ingest itself needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse import schemas
from roadpulse.functions.messages import KIND_DATA, KIND_MARKER, decode_payload
from roadpulse.functions.timefmt import minute_of, wall_clock
from roadpulse.plans.ingest import ORDER_COLS, RAW_COLUMNS, link_stats_of, order_key
from roadpulse.sources import storage
from roadpulse.sources.sinks import with_seq
from roadpulse.sources.tables import in_parts, message_bytes

DEFAULT_TRIGGER = "2 seconds"

EPOCH = "epoch"
METRICS = "metrics"


def read_feed_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """The topic as a streaming DataFrame with the record columns.

    ``fmt='kafka'`` subscribes through the Kafka source (``options`` carry the
    bootstrap servers and topic); file formats read a landing folder of
    captured records, oldest files first.
    """
    if fmt == "kafka":
        stream = spark.readStream.format("kafka").options(**options).load()
        return stream.select(
            "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"), "key", "value"
        )
    reader = spark.readStream.schema(schemas.FEED_RECORDS).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _batch_folder(out_dir: str, name: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{name}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Idempotent per-batch write into the folder of this batch id.

    A batch whose folder is already committed (``_SUCCESS`` present) is left as
    it is; otherwise the folder is written, replacing what a failed attempt of
    the same batch may have left."""
    folder = _batch_folder(out_dir, name, batch_id)
    if storage.exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(folder)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    path = f"{out_dir.rstrip('/')}/{name}"
    if not storage.exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_epoch(spark: SparkSession, out_dir: str) -> dict | None:
    """The persisted run start of a stream, or None before the first marker."""
    df = storage.read_latest(spark, f"{out_dir.rstrip('/')}/{EPOCH}")
    if df is None:
        return None
    row = df.first()
    return row.asDict() if row is not None else None


Output = Callable[[DataFrame, int, dict, str], None]


class FeedIngest:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, out_dir: str, outputs: dict[str, Output]):
        self.out_dir = out_dir.rstrip("/")
        self.outputs = outputs

    def _epoch_for(self, spark: SparkSession, decoded: DataFrame) -> dict | None:
        epoch = read_epoch(spark, self.out_dir)
        if epoch is not None:
            return epoch
        first = decoded.where(F.col("kind") == KIND_MARKER).agg(
            F.min(F.struct(*[F.col(c) for c in ORDER_COLS], F.col("time"))).alias("m")
        ).first()["m"]
        if first is None:
            return None
        row = first.asDict()
        one = spark.createDataFrame([row], "timestamp timestamp, partition int, offset bigint, time timestamp_ntz")
        storage.publish(one.coalesce(1), f"{self.out_dir}/{EPOCH}")
        return row

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select(*ORDER_COLS, "value")
        decoded = decode_payload(in_parts(records, records.agg(message_bytes()).first()[0])).persist()
        try:
            epoch = self._epoch_for(spark, decoded)
            if epoch is None:
                kept = decoded.where(F.lit(False))
                gate = F.lit(False)
            else:
                marker_key = F.struct(
                    F.lit(epoch["timestamp"]).cast("timestamp").alias("timestamp"),
                    F.lit(epoch["partition"]).cast("int").alias("partition"),
                    F.lit(epoch["offset"]).cast("bigint").alias("offset"),
                )
                gate = (order_key() > marker_key) & (F.col("time") >= wall_clock(epoch["time"]))
                kept = decoded.where((F.col("kind") == KIND_DATA) & gate)
            for name, output in self.outputs.items():
                output(kept if name != "feed_monitor" else decoded, batch_id, epoch or {}, self.out_dir)
            counts = decoded.agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if((F.col("kind") == KIND_DATA) & gate).alias("stored"),
                F.count_if(F.col("kind") == "invalid").alias("rejected"),
                F.count_if((F.col("kind") == KIND_DATA) & ~F.coalesce(gate, F.lit(False))).alias("before_start"),
                F.count_if(F.col("kind") == KIND_MARKER).alias("markers"),
            ).withColumn("batch", F.lit(batch_id).cast("bigint"))
            write_batch(counts.coalesce(1), self.out_dir, METRICS, batch_id)
        finally:
            decoded.unpersist()


def start_ingest(
    stream: DataFrame,
    out_dir: str,
    outputs: dict[str, Output],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the checkpointed ingest query: processing-time trigger every
    ``trigger`` (2 seconds by default), or one pass over what is available."""
    writer = stream.writeStream.foreachBatch(FeedIngest(out_dir, outputs)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(
    spark: SparkSession,
    source: str,
    out_dir: str,
    outputs: dict[str, Output],
    checkpoint: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Process everything the source holds now, then stop (for batch-style
    runs and tests); restarting with the same ``out_dir`` resumes."""
    checkpoint = checkpoint or f"{out_dir.rstrip('/')}/_checkpoint"
    stream = read_feed_stream(spark, source, fmt, max_files_per_trigger, **(options or {}))
    query = start_ingest(stream, out_dir, outputs, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Outputs: what each micro-batch contributes


def raw_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    write_batch(with_seq(kept).select("seq", *RAW_COLUMNS), out_dir, "raw", batch_id)


def link_stats_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    if not epoch:
        return
    stats = link_stats_of(kept, wall_clock(epoch["time"]))
    write_batch(stats, out_dir, "link_stats", batch_id)


def link_minute_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    part = kept.groupBy("link", minute_of("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("speed").alias("speed_n"),
        F.sum(F.col("speed").cast("double")).alias("speed_sum"),
    )
    write_batch(part, out_dir, "link_minute", batch_id)


def kept_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    """Kept messages with a digest of their payload, as the input of keyed state."""
    rows = kept.select(*ORDER_COLS, F.sha2("value", 256).alias("payload"), "name", "time", "link")
    write_batch(rows, out_dir, "kept", batch_id)


KEPT_ROW = "timestamp timestamp, partition int, offset bigint, payload string, name string, time timestamp_ntz, link string"


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The stored batches of ``kept_output`` as a stream for queries with keyed state, or
    None before the first. All batches since the last run are read at once."""
    source = f"{out_dir.rstrip('/')}/kept"
    if not storage.exists(spark, source):
        return None
    # Keeps state on the executors' disks, with changes written to the checkpoint.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark.readStream.schema(KEPT_ROW).option("recursiveFileLookup", "true").parquet(source)


def store_first_deliveries(spark: SparkSession, out_dir: str) -> None:
    """Append the first delivery of every payload among the messages kept so far, then stop.

    A second checkpointed query reads the stored batches of ``kept_output``. Spark's state
    store holds the first record of each payload, so a batch costs what it holds, however
    many payloads came before, and a restart goes on with that state. A copy that arrives
    later but was sent earlier is appended too and wins when read. Run it after the
    ingest, or every now and then beside it."""
    kept = read_kept(spark, out_dir)
    if kept is None:
        return
    # The time of the micro-batch tells whether the first record is one of this batch.
    seen = kept.withColumn("seen", F.current_timestamp())
    first = seen.groupBy("payload").agg(F.min(F.struct(*ORDER_COLS, "seen", "name", "time", "link")).alias("first"), F.max("seen").alias("last_seen"))

    def append(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.where(F.col("first.seen") == F.col("last_seen")).select("payload", "first"), out_dir, "first_delivery", batch_id)

    query = first.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{out_dir.rstrip('/')}/_first_delivery_state")
    query.trigger(availableNow=True).start().awaitTermination()


def _latest_per_name(df: DataFrame) -> DataFrame:
    return df.groupBy("name").agg(F.max_by("state", "recency").alias("state"), F.max("recency").alias("recency"))


def latest_state_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    """Upsert the batch into the vehicle-state table, keyed by name.

    The table is versioned by batch id: the new version is the previous one plus
    this batch, reduced to each name's most recent message (by data time, then
    arrival order), so a late message never replaces a newer state. A replayed
    batch finds its version already committed and changes nothing."""
    table = f"{out_dir.rstrip('/')}/latest_state"
    version = f"{batch_id:012d}"
    spark = kept.sparkSession
    if storage.exists(spark, f"{table}/{storage.VERSIONS}/{version}/_SUCCESS"):
        return
    recency = F.struct("time", *ORDER_COLS)
    state = F.struct("time", "link", "position", "speed", "partition", "offset")
    batch = kept.where(F.col("name").isNotNull()).select("name", state.alias("state"), recency.alias("recency"))
    previous = storage.read_latest(spark, table)
    merged = batch if previous is None else previous.unionByName(batch)
    storage.publish(_latest_per_name(merged), table, version=version)


def link_vehicles_output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    part = kept.groupBy("link", "name").agg(F.count(F.lit(1)).alias("observations"))
    write_batch(part, out_dir, "link_vehicles", batch_id)


def feed_monitor_output(decoded: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
    part = decoded.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == KIND_DATA).alias("data_messages"),
        F.count_if(F.col("kind") == KIND_MARKER).alias("markers"),
        F.count_if(F.col("kind") == "invalid").alias("rejected"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    write_batch(part, out_dir, "feed_monitor", batch_id)


def session_output(gap_seconds: int) -> Output:
    from roadpulse.operators.sequences import with_sessions

    def output(kept: DataFrame, batch_id: int, epoch: dict, out_dir: str) -> None:
        rows = kept.select("name", "time", "link", "partition", "offset")
        sessions = with_sessions(rows, ["name"], "time", ["time", "partition", "offset"], gap_seconds, "_s")
        part = sessions.groupBy("name", "_s").agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count(F.lit(1)).alias("observations"),
            F.collect_set("link").alias("link_set"),
        )
        write_batch(part.drop("_s"), out_dir, "sessions", batch_id)

    return output


def outputs_for(names: Iterable[str], gap_seconds: int = 60) -> dict[str, Output]:
    table = {
        "raw": raw_output,
        "link_stats": link_stats_output,
        "link_minute": link_minute_output,
        "kept": kept_output,
        "latest_state": latest_state_output,
        "link_vehicles": link_vehicles_output,
        "feed_monitor": feed_monitor_output,
        "sessions": session_output(gap_seconds),
    }
    return {n: table[n] for n in names}
