"""Spark session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Times are wall-clock values without a zone, so the
# session zone is pinned to UTC; AQE coalesces small shuffles and splits skewed
# partitions (one entry link carries a large share of all observations).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "roadpulse",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a few
    hundred MB at the target scale; leave it unset on a cluster to keep the
    cluster's value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). Jobs
    that cut lineage or keep streaming state write below it; a machine-local
    folder would not survive the loss of an executor. When neither is set, the
    catalog's warehouse folder (shared storage on a cluster) holds a
    ``_roadpulse`` sub-folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_roadpulse"
    return str(root).rstrip("/")
