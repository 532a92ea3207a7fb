"""Readers of the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files) or,
for tables this library writes, at ``<root>/<name>`` as a Parquet folder. Every
reader declares its schema, so Spark prunes columns and pushes filters into the
Parquet scan without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas

# Message bytes in one partition of records that are kept in memory. Decoded, they take
# about twice as much.
PART_BYTES = 32_000_000


def table_path(root: str, name: str) -> str:
    """Path of a stored table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan one of the stored tables.

    ``fmt`` selects the storage format; Parquet is the default. Other formats
    (for example a document-store connector) take their location in ``options``.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    return reader.format(fmt).options(**options).load()


def road_links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_links")


def sim_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sim_log")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-record work at least one partition per core.

    A captured topic with fewer input splits than the cluster has cores (one
    Parquet row group, one small file) would decode on a handful of tasks; such
    an input is redistributed round-robin. Large inputs already have more splits
    than cores and are returned as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def message_bytes() -> Column:
    """Aggregate: the bytes of all message values."""
    return F.coalesce(F.sum(F.octet_length("value")), F.lit(0))


def in_parts(records: DataFrame, size: int) -> DataFrame:
    """Records with ``size`` bytes of messages in partitions of bounded size, so that a
    task that reads decoded records from memory reads no more when the topic grows.

    Partitions are ranges of arrival, so most hold one day and few files are written."""
    parts = -(-size // PART_BYTES)
    if parts <= records.sparkSession.sparkContext.defaultParallelism:
        return spread(records)
    return records.repartitionByRange(parts, "timestamp", "partition", "offset")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """The captured topic, spread over the cores for decoding."""
    return spread(read_table(spark, root, "feed_records"))


def raw_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_positions")


def link_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_stats")
