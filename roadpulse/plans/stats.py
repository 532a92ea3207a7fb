"""Maintenance and reports of the stored per-link statistics.

The statistics table is appended per micro-batch, so one ``(link, time)`` key can
have several partial rows. Readers merge them; the merge weights each partial
mean by its count, and the upsert adds new batches' exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans import ingest
from roadpulse.sources import storage, tables

KEY = ("link", "time")


def _weighted(stats: DataFrame) -> DataFrame:
    """Partial rows as summable parts: count, and count-weighted speed where the
    mean is known."""
    has = F.col("vspeed").isNotNull()
    return stats.select(
        *KEY,
        F.coalesce(F.col("vcount"), F.lit(0)).cast("bigint").alias("vcount"),
        F.when(has, F.col("vcount") * F.col("vspeed")).alias("w_sum"),
        F.when(has, F.col("vcount")).alias("w_n"),
    )


def merge_stats(stats: DataFrame) -> DataFrame:
    """One row per (link, time): summed counts, count-weighted mean speed and the
    number of partial rows merged."""
    parts = _weighted(stats)
    merged = parts.groupBy(*KEY).agg(
        F.sum("vcount").cast("bigint").alias("vcount"),
        F.sum("w_sum").alias("_ws"),
        F.sum("w_n").alias("_wn"),
        F.count(F.lit(1)).alias("partials"),
    )
    vspeed = F.when(F.col("_wn") > 0, F.col("_ws") / F.col("_wn"))
    return merged.select(*KEY, "vcount", vspeed.alias("vspeed"), "partials")


def merged_link_stats(spark: SparkSession, root: str) -> DataFrame:
    return merge_stats(tables.link_stats(spark, root))


def run_merge(spark: SparkSession, stats_path: str, table: str) -> str:
    """Write the merged statistics as a new version of ``table``; the partial
    table stays untouched, and the merged one becomes visible only on success."""
    from roadpulse import schemas

    stats = spark.read.schema(schemas.LINK_STATS).parquet(stats_path)
    return storage.publish(merge_stats(stats), table)


def upsert_stats(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge new statistics (with exact ``speed_sum``/``speed_n``) into stored
    partial statistics; one row per key present in either."""
    old = _weighted(target).select(*KEY, "vcount", "w_sum", "w_n")
    new = source.select(
        *KEY,
        F.col("vcount").cast("bigint").alias("vcount"),
        F.col("speed_sum").alias("w_sum"),
        F.col("speed_n").cast("double").alias("w_n"),
    )
    both = old.unionByName(new.withColumn("w_n", F.col("w_n").cast(old.schema["w_n"].dataType)))
    merged = both.groupBy(*KEY).agg(
        F.sum("vcount").cast("bigint").alias("vcount"),
        F.sum("w_sum").alias("_ws"),
        F.sum("w_n").alias("_wn"),
    )
    vspeed = F.when(F.col("_wn") > 0, F.col("_ws") / F.col("_wn"))
    return merged.select(*KEY, "vcount", vspeed.alias("vspeed"))


def upsert_link_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored statistics with the statistics of the captured feed merged in."""
    source = ingest.feed_link_stats(spark, root)
    return upsert_stats(tables.link_stats(spark, root), source)


def run_upsert(spark: SparkSession, table: str, source: DataFrame, batch_id: str) -> str | None:
    """Apply one source batch to the statistics ``table`` (a versioned table).

    Versions are ordered by the time they were made, and each name ends in the id
    of the batch it added, so re-applying a batch that is already in the table
    changes nothing. The previous version stays readable until the new one commits."""
    from roadpulse import schemas

    versions = f"{table.rstrip('/')}/{storage.VERSIONS}"
    done = [v for v in storage.list_dirs(spark, versions) if v.partition(".")[2] == batch_id]
    if any(storage.exists(spark, f"{versions}/{v}/_SUCCESS") for v in done):
        return None
    current = storage.read_latest(spark, table, schemas.LINK_STATS)
    if current is None:
        current = spark.createDataFrame([], schemas.LINK_STATS)
    return storage.publish(upsert_stats(current, source), table, version=f"{storage.new_version_id()}.{batch_id}")


def link_stats_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide load per elapsed second: total count, active links, rows."""
    stats = tables.link_stats(spark, root)
    return stats.groupBy("time").agg(
        F.coalesce(F.sum("vcount"), F.lit(0)).cast("bigint").alias("total_vcount"),
        F.count_distinct("link").alias("links"),
        F.count(F.lit(1)).alias("partial_rows"),
    )
