"""Writers of the two stored tables, and a preview of any frame.

The raw telemetry table and the link statistics are append-only. A writer takes
a format name and options, so the same job writes Parquet folders or a
connector's store (for example a document store, given its connection options).
Batch-keyed writes go to ``<table>/batch_id=<id>`` and replace that batch's
earlier attempt, which makes a retried batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import shift_zone
from roadpulse.sources import storage

RAW_COLUMNS = ("seq", "name", "origin", "destination", "time", "link", "position", "spacing", "speed")
STATS_COLUMNS = ("link", "time", "vcount", "vspeed", "speed_sum", "speed_n")


def with_seq(rows: DataFrame) -> DataFrame:
    """Add ``seq``, a unique number per message in offset order, unless the rows
    have one: the offset above 20 bits of partition number."""
    if "seq" in rows.columns:
        return rows
    return rows.withColumn("seq", F.col("offset") * (1 << 20) + F.col("partition"))


def write_table(
    df: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    batch_id: int | str | None = None,
    partition_by: tuple[str, ...] = (),
    **options,
) -> None:
    """Append ``df`` to a stored table, or write one batch's rows when
    ``batch_id`` is given (file formats only): a committed batch folder is kept
    as it is, a partial one from a failed attempt is replaced."""
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if batch_id is not None:
        folder = f"{path.rstrip('/')}/batch_id={batch_id}"
        if storage.exists(df.sparkSession, f"{folder}/_SUCCESS"):
            return
        writer.mode("overwrite").save(folder)
    elif path is None:
        writer.mode("append").save()
    else:
        writer.mode("append").save(path)


def write_raw(
    rows: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    zone: str | None = None,
    batch_id: int | str | None = None,
    by_day: bool = True,
    **options,
) -> None:
    """Store decoded telemetry rows; ``zone`` re-expresses times in a fixed zone
    (no shift by default). Source ``timestamp``/``partition``/``offset`` are kept when present.

    With ``by_day`` (file formats) rows are partitioned by ``run_day``, the date
    of ``time``, so time-range readers prune whole days at the file listing."""
    keep = [c for c in ("timestamp", "partition", "offset") if c in rows.columns] + list(RAW_COLUMNS)
    out = with_seq(rows).withColumn("time", shift_zone("time", zone)).select(*keep)
    parts: tuple[str, ...] = ()
    if by_day and path is not None:
        out, parts = out.withColumn("run_day", F.to_date("time")), ("run_day",)
    write_table(out, path, fmt, batch_id, parts, **options)


def write_link_stats(stats: DataFrame, path: str | None, fmt: str = "parquet", batch_id: int | str | None = None, **options) -> None:
    """Store per-link statistics with their exact sums beside the means."""
    write_table(stats.select(*STATS_COLUMNS), path, fmt, batch_id, **options)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch frame (a stream previews through
    ``writeStream.format('console')``)."""
    df.show(n, truncate=False)
