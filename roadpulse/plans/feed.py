"""From the simulator's trajectory log to the JSON message feed, and back.

* ``prepare_feed``: the start marker, then one JSON message per on-road log row
  on a sampling step, stamped ``start + t``.
* ``log_to_raw``: the raw telemetry rows that decoding that feed would give.
* ``encode_positions``: stored telemetry rows back into feed messages.

Encoding runs in the JVM (``to_json``), and writing the feed orders it by tick
with a range partitioning, so the marker and the ticks land in ascending files
without a global sort on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.messages import encode_marker, encode_message
from roadpulse.functions.timefmt import absolute_time, wall_clock
from roadpulse.operators.observations import DEFAULT_STEP, OFF_ROAD_STATES, feed_log_rows
from roadpulse.sources import tables

# Default wall-clock start of a replayed run: the first stored run day.
DEFAULT_START = dt.datetime(2025, 3, 3, 10, 30, 0)

MARKER_TICK = -1


def normalized_log(log: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Feed rows with message column names and absolute times."""
    return log.select(
        "t",
        "name",
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        absolute_time(F.col("t"), wall_clock(start)).alias("time"),
        "link",
        F.col("x").alias("position"),
        F.col("s").alias("spacing"),
        F.col("v").alias("speed"),
    )


def feed_of(log: DataFrame, start=DEFAULT_START, step: int = DEFAULT_STEP) -> DataFrame:
    """``(tick, value)``: the marker with tick -1, then one message per kept log
    row (repeats stay repeated)."""
    rows = normalized_log(feed_log_rows(log, step), start)
    data = rows.select(F.col("t").cast("bigint").alias("tick"), encode_message().alias("value"))
    marker = log.sparkSession.range(1).select(
        F.lit(MARKER_TICK).cast("bigint").alias("tick"), encode_marker(wall_clock(start)).alias("value")
    )
    return marker.unionByName(data)


def prepare_feed(spark: SparkSession, root: str, start=DEFAULT_START, step: int = DEFAULT_STEP) -> DataFrame:
    return feed_of(tables.sim_log(spark, root), start, step)


def dropped_counts(log: DataFrame, step: int = DEFAULT_STEP) -> dict[str, int]:
    """Log rows the feed leaves out: off-step (t < 0 or not on a step) and
    off-road (on a step, but in an off-road state)."""
    off_step = (F.col("t") < 0) | (F.col("t") % step != 0)
    off_road = ~off_step & F.col("link").isin(*OFF_ROAD_STATES)
    row = log.agg(F.count_if(off_step).alias("off_step"), F.count_if(off_road).alias("off_road")).first()
    return {"off_step": int(row["off_step"]), "off_road": int(row["off_road"])}


def write_feed(feed: DataFrame, path: str, fmt: str = "text", partitions: int | None = None, **options) -> None:
    """Write the feed marker first, then ticks ascending.

    ``fmt='text'`` writes one JSON message per line into ordered part files;
    ``fmt='kafka'`` publishes to the topic named in ``options`` (unkeyed), and sends
    data only after the marker's write has finished. Ranges of ticks are then sent
    side by side.
    """
    n = partitions or max(1, feed.sparkSession.sparkContext.defaultParallelism)
    ordered = feed.repartitionByRange(n, "tick").sortWithinPartitions("tick")
    if fmt == "kafka":
        for part in (feed.where(F.col("tick") == MARKER_TICK), ordered.where(F.col("tick") != MARKER_TICK)):
            part.select(F.col("value").cast("binary").alias("value")).write.format(fmt).options(**options).save()
    elif fmt == "text":
        ordered.select("value").write.mode("errorifexists").text(path)
    else:
        ordered.write.mode("errorifexists").format(fmt).options(**options).save(path)


def run_prepare_feed(spark: SparkSession, log_path: str, out_path: str, start=DEFAULT_START, step: int = DEFAULT_STEP) -> dict[str, int]:
    """Read the log with its declared schema, write the feed and report the
    rows left out."""
    from roadpulse import schemas

    log = spark.read.schema(schemas.SIM_LOG).parquet(log_path)
    write_feed(feed_of(log, start, step), out_path)
    return dropped_counts(log, step)


def raw_of_log(log: DataFrame, start=DEFAULT_START, step: int = DEFAULT_STEP) -> DataFrame:
    """Raw telemetry rows the feed of ``log`` decodes to (numbers as floats)."""
    rows = normalized_log(feed_log_rows(log, step), start)
    return rows.select(
        "name",
        "origin",
        "destination",
        "time",
        "link",
        F.col("position").cast("float").alias("position"),
        F.col("spacing").cast("float").alias("spacing"),
        F.col("speed").cast("float").alias("speed"),
    )


def log_to_raw(spark: SparkSession, root: str, start=DEFAULT_START, step: int = DEFAULT_STEP) -> DataFrame:
    return raw_of_log(tables.sim_log(spark, root), start, step)


def run_log_to_raw(spark: SparkSession, log_path: str, raw_path: str, stats_path: str, start=DEFAULT_START, step: int = DEFAULT_STEP) -> None:
    """Batch end to end: write the raw table and the link statistics (elapsed
    time = t), as the streaming path would store them."""
    from roadpulse import schemas
    from roadpulse.plans.ingest import link_stats_of

    log = spark.read.schema(schemas.SIM_LOG).parquet(log_path)
    raw = raw_of_log(log, start, step)
    raw = raw.withColumn("seq", F.monotonically_increasing_id())
    raw.write.mode("errorifexists").parquet(raw_path)
    stored = spark.read.schema(raw.schema).parquet(raw_path)
    link_stats_of(stored, wall_clock(start)).write.mode("errorifexists").parquet(stats_path)


def encode_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored raw row (repeats included) as a feed message."""
    raw = tables.raw_positions(spark, root)
    return raw.select("seq", encode_message().alias("value"))
