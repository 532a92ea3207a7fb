"""Per-key ordered operators that stay balanced when one key is very large.

A window partitioned by vehicle would put all rows of one vehicle into one
task. Here every ordered step runs on ``(key, bucket)`` partitions, where the
bucket is a coarse, order-preserving cut of the order (for example the minute of
the observation time):

* **neighbours**: ``lag``/``lead`` inside a bucket; the first (last) row of a
  bucket takes the last (first) row of the nearest earlier (later) non-empty
  bucket, from a per-bucket summary that is far smaller than the data;
* **running counts** (run and session numbering): a running sum inside the
  bucket plus the total of all earlier buckets, again from the summary.

A key with a third of all rows is then spread over as many tasks as it has
buckets, and the only per-key windows run over bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def minute_bucket(time_col: str) -> Column:
    """Whole minutes since 1970 of a ``timestamp_ntz`` (no zone involved)."""
    return F.timestamp_diff("MINUTE", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.col(time_col))


def step_bucket(t_col: str, width: int = 60) -> Column:
    """Fixed-width buckets of an integer time column."""
    return F.floor(F.col(t_col) / width)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` (null equals null, a null key is a group of its own)
    and ``extra`` columns, adding ``take`` from the right side."""
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    cond += [F.col(f"l.{c}") == F.col(f"r.{c}") for c in extra]
    return left.alias("l").join(right.alias("r"), cond, "left").select("l.*", *[F.col(f"r.{c}") for c in take])


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
) -> DataFrame:
    """Add the previous (or next) row's ``carry`` columns within each key, in
    ``order``, as ``<prefix><column>``; ``<prefix>exists`` tells whether there is
    such a row. ``bucket`` must not decrease along ``order``."""
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    keys = list(keys)
    carry = [*carry, "_exists"]
    ordering = [F.col(c).asc() for c in order] if direction == "previous" else [F.col(c).desc() for c in order]
    b = df.withColumns({"_bucket": bucket, "_exists": F.lit(True)})
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*ordering)
    b = b.withColumn("_edge", F.row_number().over(inner) == 1)
    b = b.withColumns({f"_nb_{c}": F.lag(c).over(inner) for c in carry})

    row = F.struct(*[F.col(c) for c in carry])
    key = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(row, key) if direction == "previous" else F.min_by(row, key)
    summary = b.groupBy(*keys, "_bucket").agg(pick.alias("_end"))
    across = Window.partitionBy(*keys).orderBy("_bucket" if direction == "previous" else F.col("_bucket").desc())
    summary = summary.select(*keys, "_bucket", F.lag("_end").over(across).alias("_adjacent"))

    joined = _join_on_keys(b, summary, keys, ["_bucket"], ["_adjacent"])
    cols = {
        f"{prefix}{c.lstrip('_')}": F.when(F.col("_edge"), F.col(f"_adjacent.{c}")).otherwise(F.col(f"_nb_{c}"))
        for c in carry
    }
    out = joined.withColumns(cols)
    out = out.withColumn(f"{prefix}exists", F.coalesce(F.col(f"{prefix}exists"), F.lit(False)))
    return out.drop("_bucket", "_edge", "_adjacent", "_exists", *[f"_nb_{c}" for c in carry])


def with_running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, flag: str, out_col: str
) -> DataFrame:
    """``out_col`` = number of rows up to and including this one (in ``order``,
    within each key) whose ``flag`` is true."""
    keys = list(keys)
    b = df.withColumns({"_bucket": bucket, "_f": F.coalesce(F.col(flag).cast("long"), F.lit(0))})
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.sum("_f").over(inner))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum("_f").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = _join_on_keys(b, totals, keys, ["_bucket"], ["_offset"])
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")).drop("_bucket", "_f", "_local", "_offset")


def with_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, run_col: str = "run"
) -> DataFrame:
    """Number maximal runs of consecutive rows with equal ``value`` (1, 2, ...):
    a run starts at a key's first row and wherever ``value`` differs from the
    previous row's.

    One pass: inside each (key, bucket) the changes after the bucket's first row
    are counted with a window; whether the first row starts a run depends only on
    the previous bucket's last value, so one summary per bucket (first value,
    last value, inner changes) and one small window over buckets give every
    bucket's offset.
    """
    keys = list(keys)
    v = F.col(value)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    prev = F.lag(value).over(inner)
    first_in_bucket = F.row_number().over(inner) == 1
    b = b.withColumns({"_edge": first_in_bucket, "_chg": (~first_in_bucket & ~prev.eqNullSafe(v)).cast("long")})
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local", F.sum("_chg").over(running))

    okey = F.struct(*[F.col(c) for c in order])
    summary = b.groupBy(*keys, "_bucket").agg(
        F.min_by(F.struct(v.alias("x")), okey).alias("_first"),
        F.max_by(F.struct(v.alias("x")), okey).alias("_last"),
        F.sum("_chg").alias("_inner"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    head = (prev_last.isNull() | ~prev_last.getField("x").eqNullSafe(F.col("_first.x"))).cast("long")
    summary = summary.withColumn("_head", head).withColumn("_total", F.col("_head") + F.col("_inner"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, "_bucket", "_head", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = _join_on_keys(b, summary, keys, ["_bucket"], ["_head", "_offset"])
    run = F.col("_offset") + F.col("_head") + F.col("_local")
    return joined.withColumn(run_col, run).drop("_bucket", "_edge", "_chg", "_local", "_head", "_offset")


def change_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, prefix: str = "prev_"
) -> DataFrame:
    """Rows whose ``value`` differs from the previous row's in the same key, with
    that previous value as ``<prefix><value>``: the moves from one run to the next."""
    with_prev = with_neighbor(df, keys, order, bucket, [value], "previous", prefix)
    moved = F.col(f"{prefix}exists") & ~F.col(f"{prefix}{value}").eqNullSafe(F.col(value))
    return with_prev.where(moved).drop(f"{prefix}exists")


def run_heads(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str) -> DataFrame:
    """The first row of every run of equal ``value`` (a key's first row and every
    change point)."""
    with_prev = with_neighbor(df, keys, order, bucket, [value], "previous", "_h_")
    head = ~F.col("_h_exists") | ~F.col(f"_h_{value}").eqNullSafe(F.col(value))
    return with_prev.where(head).drop("_h_exists", f"_h_{value}")


def next_run(runs: DataFrame, keys: Sequence[str], run_col: str, cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Join each run to the run numbered one higher of the same key (an equi-join
    on ``run + 1``, balanced by key and run), adding its ``cols``."""
    nxt = runs.select(*keys, (F.col(run_col) - 1).alias(run_col), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return _join_on_keys(runs, nxt, keys, [run_col], [f"{prefix}{c}" for c in cols])


def with_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], gap_seconds: int, session_col: str = "session"
) -> DataFrame:
    """Number sessions (1, 2, ...): a new one starts at a key's first row and
    wherever the time exceeds the previous row's time by more than
    ``gap_seconds``."""
    bucket = minute_bucket(time_col)
    with_prev = with_neighbor(df, keys, order, bucket, [time_col], "previous", "_sp_")
    gap = F.timestamp_diff("SECOND", F.col(f"_sp_{time_col}"), F.col(time_col))
    flagged = with_prev.withColumn("_new", ~F.col("_sp_exists") | (gap > gap_seconds))
    flagged = flagged.drop("_sp_exists", f"_sp_{time_col}")
    return with_running_count(flagged, keys, order, bucket, "_new", session_col).drop("_new")
