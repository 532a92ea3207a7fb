"""Predecessor lookup over very long ordered sequences.

A plain ``lag`` over a window partitioned by a topic partition would sort the
whole topic partition in one task. Here the order column is cut into fixed-size
buckets: ``lag`` runs inside each bucket, and the first row of a bucket takes the
last row of the nearest earlier non-empty bucket, found from a per-bucket summary
that is ``bucket_size`` times smaller than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def with_predecessor(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    bucket_size: int = DEFAULT_BUCKET,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the row with the
    next smaller ``order_col`` within ``part_cols`` (null for the first row).
    ``order_col`` must be an integer column unique within ``part_cols``."""
    parts = list(part_cols)
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket_size))
    inner = Window.partitionBy(*parts, "_bucket").orderBy(order_col)
    b = b.withColumn("_first_in_bucket", F.row_number().over(inner) == 1)
    b = b.withColumns({f"_lag_{c}": F.lag(c).over(inner) for c in carry})

    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order_col))
    summary = b.groupBy(*parts, "_bucket").agg(last.alias("_last"))
    between = Window.partitionBy(*parts).orderBy("_bucket")
    summary = summary.select(*parts, "_bucket", F.lag("_last").over(between).alias("_prev_bucket_last"))

    joined = b.join(summary, [*parts, "_bucket"], "left")
    prev = {
        f"{prefix}{c}": F.when(F.col("_first_in_bucket"), F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in carry
    }
    return joined.withColumns(prev).drop("_bucket", "_first_in_bucket", "_prev_bucket_last", *[f"_lag_{c}" for c in carry])
