"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one job over ``df``; use it for dimension-like inputs such as
    the road network, which does not grow with the telemetry. Larger inputs are
    returned unmarked and joined by shuffle.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
