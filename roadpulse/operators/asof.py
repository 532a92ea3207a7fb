"""As-of join: each row with the last one of another table before it in time.

Both tables are laid into one sequence per key, cut into buckets of time. Inside a
bucket the last known row is carried forward by a window; a bucket that begins without
one takes the last row of the nearest earlier bucket that has any, from a summary with
one row per bucket. A key with very many rows is therefore spread over its buckets, and
a state counts however long ago it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_last_before(
    rows: DataFrame, states: DataFrame, keys: Sequence[str], time: str, bucket: Column, carry: Sequence[str], out: str
) -> DataFrame:
    """``rows`` with the struct ``out`` of the ``carry`` columns of the last state with the
    same ``keys`` and a strictly earlier ``time``; null if there is none.

    Both tables have the columns ``keys`` and ``time``, and ``bucket`` must not decrease
    with time. Of states with the same keys and time, the one with the greatest carried
    values counts. Null keys are equal; rows or states without a time meet nothing."""
    keys = list(keys)
    state = F.struct(*[F.col(c) for c in carry])
    asked = rows.select(*keys, time, F.struct("*").alias("_row"), F.lit(None).cast(states.select(state).schema[0].dataType).alias("_state"))
    known = states.where(F.col(time).isNotNull()).select(*keys, time, F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), state.alias("_state"))
    both = asked.unionByName(known).withColumn("_bucket", bucket)
    # A row stands before the states of its own time.
    within = Window.partitionBy(*keys, "_bucket").orderBy(time, F.col("_state").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("_last", F.last("_state", ignorenulls=True).over(within)).where("_row is not null")

    ends = known.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(F.max(F.struct(time, "_state")).alias("_end"))
    buckets = met.where("_last is null").select(*keys, "_bucket").distinct().withColumn("_end", F.lit(None).cast(ends.schema["_end"].dataType))
    earlier = Window.partitionBy(*keys).orderBy("_bucket", F.col("_end").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    before = buckets.unionByName(ends).withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).where("_end is null")
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"b.{k}")) for k in (*keys, "_bucket")]
    joined = met.alias("m").join(before.alias("b"), same, "left")
    found = F.when(F.col(f"m.{time}").isNotNull(), F.coalesce("m._last", "b._before._state"))
    return joined.select("m._row.*", found.alias(out))
