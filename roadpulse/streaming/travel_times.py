"""Live travel times per link, from the moments at which vehicles enter links.

A checkpointed query keeps each vehicle's observations in Spark's state store. A
micro-batch adds the new ones and emits how the vehicle's passages change: a late
message may split, shorten or move passages that were counted before, and these are
taken back. The changes are added to a table with one folder per day of exits, so a
batch rewrites the days that it touches and no others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.sources import storage
from roadpulse.streaming.feed_stream import read_kept, write_batch

SLOT_SECONDS = 300
TABLE = "link_travel_times"

# Observations of one vehicle: data time, then the order of arrival, then the link.
_STATE = "seen array<struct<time: bigint, sent: bigint, partition: int, offset: bigint, link: string>>"
_CHANGE = "link string, exit_slot bigint, seconds bigint, passages bigint"
_TOTAL = "link string, exit_slot timestamp_ntz, seconds bigint, passages bigint"


def _start() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def passages(seen: Iterable[tuple]) -> Counter:
    """Passages of one vehicle as ``(link, exit slot, seconds)``, from observations in
    order of time. A passage lasts from the entry of a link to the entry of the next."""
    found, entered, link = Counter(), None, None
    for time, *_, here in seen:
        if here != link:
            if link is not None:
                found[link, time // SLOT_SECONDS * SLOT_SECONDS, time - entered] += 1
            entered, link = time, here
    return found


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = [tuple(row) for row in state.get[0]] if state.exists else []
    first = {row[0]: row for row in before}
    for batch in batches:
        for row in batch[["time", "sent", "partition", "offset", "link"]].itertuples(index=False, name=None):
            first[row[0]] = min(row, first.get(row[0], row))
    now = [first[time] for time in sorted(first)]
    state.update((now,))
    change = passages(now)
    change.subtract(passages(before))
    yield pd.DataFrame([(*passage, n) for passage, n in change.items() if n], columns=["link", "exit_slot", "seconds", "passages"])


def _add_to_days(changes: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add one batch to the table. A day that already has this batch is left as it is."""
    spark, version = changes.sparkSession, f"{batch_id:012d}"
    changes = changes.withColumn("day", F.to_date("exit_slot"))
    for (day,) in changes.select("day").distinct().collect():
        table = f"{out_dir}/{TABLE}/{day}"
        if storage.exists(spark, f"{table}/{storage.VERSIONS}/{version}/_SUCCESS"):
            continue
        rows = changes.where(F.col("day") == day).drop("day")
        before = storage.read_latest(spark, table, schema=_TOTAL)
        rows = rows if before is None else rows.unionByName(before)
        total = rows.groupBy("link", "exit_slot", "seconds").agg(F.sum("passages").alias("passages"))
        storage.publish(total.where("passages != 0").coalesce(1), table, version=version)


def update_travel_times(spark: SparkSession, out_dir: str) -> None:
    """Bring the table up to date with the messages that the ingest has kept so far, then
    stop. Run it after the ingest, or every now and then beside it; it goes on where it
    stopped. Of messages with the same vehicle and time, the first one sent counts."""
    out_dir = out_dir.rstrip("/")
    kept = read_kept(spark, out_dir)
    if kept is None:
        return
    seconds = F.timestamp_diff("SECOND", _start(), "time").alias("time")
    rows = kept.where("name is not null and link is not null").select("name", seconds, F.unix_micros("timestamp").alias("sent"), "partition", "offset", "link")
    changes = rows.groupBy("name").applyInPandasWithState(_update, _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout)

    def store(changed: DataFrame, batch_id: int) -> None:
        slot = F.timestamp_add("SECOND", F.col("exit_slot"), _start()).alias("exit_slot")
        combined = changed.groupBy("link", slot, "seconds").agg(F.sum("passages").alias("passages"))
        write_batch(combined, out_dir, "passage_changes", batch_id)
        _add_to_days(spark.read.schema(_TOTAL).parquet(f"{out_dir}/passage_changes/batch_id={batch_id}"), out_dir, batch_id)

    query = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out_dir}/_travel_time_state")
    query.trigger(availableNow=True).start().awaitTermination()


def travel_times(spark: SparkSession, out_dir: str) -> DataFrame:
    """Passages, mean and largest travel time per link and five minutes, as stored now."""
    table = f"{out_dir.rstrip('/')}/{TABLE}"
    days = [storage.latest_version(spark, f"{table}/{day}") for day in storage.list_dirs(spark, table)]
    days = [day for day in days if day]
    stored = spark.read.schema(_TOTAL).parquet(*days) if days else spark.createDataFrame([], _TOTAL)
    n = F.sum("passages")
    return stored.groupBy("link", "exit_slot").agg(
        n.alias("passages"), (F.sum(F.col("seconds") * F.col("passages")) / n).alias("avg_seconds"), F.max("seconds").alias("max_seconds")
    )
