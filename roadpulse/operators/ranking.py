"""Extremes with all ties, and top-k with ties at the cut.

An extreme is found first, by partial aggregation, and the rows are filtered by it
where they are: even if all of them tie, they stay spread over the tasks. Top-k uses
``rank()`` over a global ordering, which Spark plans as a ``WindowGroupLimit`` on each
map partition, so only each partition's leading rows travel.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(col: str, kind: str) -> Column:
    if kind == "max":
        return F.col(col).desc_nulls_last()
    if kind == "min":
        return F.col(col).asc_nulls_last()
    raise ValueError(f"kind must be 'max' or 'min', not {kind!r}")


def top_with_ties(df: DataFrame, col: str, kind: str = "max") -> DataFrame:
    """All rows whose ``col`` equals its maximum (or minimum).

    Nulls never beat a value; when every value is null all rows tie, as when
    null is compared equal to null. Empty input gives empty output. ``col`` must have
    the same values whenever it is computed, as whole numbers and ``exact_mean`` do;
    for sums of floats take ``top_k_with_ties``.
    """
    if kind not in ("max", "min"):
        raise ValueError(f"kind must be 'max' or 'min', not {kind!r}")
    extreme = df.agg((F.max if kind == "max" else F.min)(col)).scalar()
    return df.where(F.col(col).eqNullSafe(extreme))


def top_k_with_ties(df: DataFrame, col: str, k: int, kind: str = "max", rank_col: str = "rank") -> DataFrame:
    """Rows ranked within the first ``k`` by ``col``; rank is 1 + the number of
    rows strictly better, so every row tied at the cut is kept. Null values are
    left to the caller to exclude."""
    rank = F.rank().over(Window.orderBy(_order(col, kind)))
    return df.withColumn(rank_col, rank.cast("bigint")).where(F.col(rank_col) <= k)


def dense_rank_all(df: DataFrame, col: str, kind: str = "max", rank_col: str = "rank") -> DataFrame:
    """Rank every row by ``col`` (1 + number of strictly better rows); null
    values share the rank after all others."""
    rank = F.rank().over(Window.orderBy(_order(col, kind)))
    return df.withColumn(rank_col, rank.cast("bigint"))


# Exponents of 32-bit floats, cut into bands from these on. Most speeds lie in one of them.
_BANDS = range(-173, 128, 39)


def exact_mean(col: str | Column) -> Column:
    """Mean of a 32-bit float column, the same for equal means.

    Within a band of 39 exponents, a value times a power of two is a whole number of at
    most 63 bits, so each band is summed exactly, whatever the order of the rows, and its
    share of the mean is rounded once. Groups with the same mean within one band
    therefore tie, however many values each has."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    n, size = F.count(c), F.abs(c)
    finite = ~F.isnan(c) & (size < float("inf"))
    # Values that are not finite decide the mean alone.
    mean = F.when(n > 0, F.coalesce(F.sum(F.when(~finite, c)), F.lit(0.0)))
    for low in _BANDS:
        whole = F.when((size >= 2.0**low) & (size < 2.0 ** (low + 39)), (c * 2.0 ** (23 - low)).try_cast("bigint"))
        share = F.try_divide(F.sum(whole.cast("decimal(38,0)")), n).cast("double") * 2.0 ** (low - 23)
        mean = mean + F.coalesce(share, F.lit(0.0))
    return mean


# Offset that maps any 64-bit seq into 0 .. 2^64 - 1, below 10^20.
_SEQ_SHIFT = Decimal(1 << 63)
_TIME_SCALE = Decimal(10**20)


def time_seq_key(time_col: str = "time", seq_col: str = "seq") -> Column:
    """One number ordered like ``(time, seq)``: microseconds since 1970 times
    10^20 plus the shifted seq, as ``decimal(38,0)``.

    ``min_by``/``max_by`` with this key keep fixed-width buffers, so Spark
    aggregates them by hash (partial aggregation, no sort); a struct key would
    force a sort-based aggregation of every input row."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col))
    seq = F.col(seq_col).cast("decimal(20,0)") + F.lit(_SEQ_SHIFT).cast("decimal(20,0)")
    return (micros.cast("decimal(38,0)") * F.lit(_TIME_SCALE).cast("decimal(38,0)") + seq).cast("decimal(38,0)")
