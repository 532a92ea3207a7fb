"""Join of intervals that overlap.

An interval belongs to the level of its length, at which bins are wider than it is, so it
lies in one or two of them. A pair is looked for at the level of its longer interval,
where the shorter one is listed as well. So nothing is expanded into many bins, however
long an interval lasts, and short intervals only meet longer ones that are near.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(at: Column, level: Column) -> Column:
    return F.call_function("shiftright", at, level)


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """All pairs of rows with the same ``keys`` whose intervals have a point in common,
    once each.

    A span names the columns of the first and last point, whole numbers with both ends
    included. Null keys are equal; an interval with a null end, or whose end lies before
    its start, meets nothing. Returns the keys and all other columns of both tables,
    which must differ in name."""
    keys = list(keys)

    def listed(rows: DataFrame, span: tuple[str, str], prefix: str) -> DataFrame:
        lo, hi = (F.col(c).cast("long") for c in span)
        # Digits of the length in binary: bins of that level are wider than the interval.
        return rows.where(hi >= lo).select(F.struct("*").alias(prefix), lo.alias(f"{prefix}_lo"), hi.alias(f"{prefix}_hi"), F.length(F.bin(hi - lo)).alias(f"{prefix}_level"))

    a, b = listed(left, left_span, "a"), listed(right, right_span, "b")
    # At most 64 levels.
    levels = F.array(*[F.lit(r[0]) for r in a.select("a_level").union(b.select("b_level")).distinct().collect()] or [F.lit(0)])

    def binned(rows: DataFrame, prefix: str, others: Column | None) -> DataFrame:
        own = F.col(f"{prefix}_level")
        at = rows.withColumn("level", F.explode(F.filter(levels, lambda x: others(x, own))) if others else own)
        ends = F.array_distinct(F.array(_bin(F.col(f"{prefix}_lo"), F.col("level")), _bin(F.col(f"{prefix}_hi"), F.col("level"))))
        return at.withColumn("bin", F.explode(ends))

    def pairs(x: DataFrame, y: DataFrame) -> DataFrame:
        same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        met = x.join(y.withColumnsRenamed({"level": "level_", "bin": "bin_"}), [F.col("level") == F.col("level_"), F.col("bin") == F.col("bin_"), *same])
        first = F.greatest("a_lo", "b_lo")
        # The first common point lies in one bin only.
        return met.where((first <= F.least("a_hi", "b_hi")) & (_bin(first, F.col("level")) == F.col("bin"))).select("a", "b")

    longer_left = pairs(binned(a, "a", None), binned(b, "b", lambda x, own: x >= own))
    longer_right = pairs(binned(a, "a", lambda x, own: x > own), binned(b, "b", None))
    columns = [F.col(f"b.{c}") for c in right.columns if c not in keys]
    return longer_left.unionByName(longer_right).select("a.*", *columns)
