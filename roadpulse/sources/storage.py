"""Table publishing on a shared file system.

Tables that must be replaced atomically are written as versions:
``<table>/_versions/<id>/``. A version becomes visible when Spark's job commit
writes its ``_SUCCESS`` marker; readers take the newest visible version. A failed
or half-written job therefore never replaces the previous table, and nothing is
deleted (old versions can be expired by the storage's retention policy).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_id() -> str:
    """Sortable, unique version id: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table: str, version: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of ``table`` and return the version path."""
    version = version or new_version_id()
    path = f"{table.rstrip('/')}/{VERSIONS}/{version}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of ``table``, or None."""
    base = f"{table.rstrip('/')}/{VERSIONS}"
    for name in reversed(list_dirs(spark, base)):
        if exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def read_latest(spark: SparkSession, table: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the session's checkpoint root for one job run."""
    from roadpulse.session import checkpoint_root

    return f"{checkpoint_root(spark)}/{purpose}/{new_version_id()}"


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` (Parquet) and read it back: one job that cuts
    the lineage, on storage that outlives any executor."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
