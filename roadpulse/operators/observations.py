"""Row selections shared by many reports.

* ``observations``: the usable rows of the stored raw table.
* ``step_rows``: the on-road rows of the trajectory log on sampling steps.
* ``feed_log_rows``: the log rows that become feed messages.

Copies are removed by their identity key (``seq`` or ``(name, t)``). That is one
shuffle hashed on a near-unique key, so it stays balanced even when one link or
one vehicle carries a large share of the rows; later groupings on skewed keys
then run with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.messages import MARKER_NAME

# Log states that are not positions on a road link.
OFF_ROAD_STATES = ("waiting_at_origin_node", "trip_end")

# Sampling step of the published feed, in simulated seconds.
DEFAULT_STEP = 5


def on_road(link="link") -> Column:
    """True unless the link is an off-road state; a null link passes."""
    c = F.col(link) if isinstance(link, str) else link
    return c.isNull() | ~c.isin(*OFF_ROAD_STATES)


def on_step(t="t", step: int = DEFAULT_STEP) -> Column:
    """True on exact sampling steps t = 0, step, 2*step, ...."""
    c = F.col(t) if isinstance(t, str) else t
    return (c >= 0) & (c % step == 0)


def observations(raw: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Usable raw rows: time, name and link present, not a stored start marker,
    one row per ``seq`` (retried writes repeat identical rows).

    With ``columns`` only ``seq`` and those columns are kept. Since copies are
    identical, one row per ``seq`` is then a plain ``distinct`` over the kept
    columns: a hash aggregation that shuffles only what the report reads,
    instead of the sort-based ``first()`` aggregation of ``dropDuplicates``.
    """
    usable = (
        F.col("time").isNotNull()
        & F.col("name").isNotNull()
        & F.col("link").isNotNull()
        & (F.col("name") != MARKER_NAME)
    )
    kept = raw.where(usable)
    if columns is None:
        return kept.dropDuplicates(["seq"])
    return kept.select("seq", *[c for c in dict.fromkeys(columns) if c != "seq"]).distinct()


def with_run_day(df: DataFrame) -> DataFrame:
    """Add ``run_day``, the calendar date of ``time``; names restart every run,
    so a vehicle is identified by ``(run_day, name)``."""
    return df.withColumn("run_day", F.to_date("time"))


def is_step_row(step: int = DEFAULT_STEP) -> Column:
    """True for log rows on sampling steps whose link is known and not an off-road state."""
    return (F.col("t") % step == 0) & F.col("link").isNotNull() & ~F.col("link").isin(*OFF_ROAD_STATES)


def step_rows(log: DataFrame, step: int = DEFAULT_STEP, keys: tuple[str, ...] = ("name", "t")) -> DataFrame:
    """On-road log rows on sampling steps, one per ``keys``.

    Rows whose t is a multiple of ``step`` and whose link is known and not an
    off-road state; rows that repeat the keys are copies and count once.
    """
    return log.where(is_step_row(step)).dropDuplicates(list(keys))


def feed_log_rows(log: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Log rows the feed publishes: t >= 0 on a step and on road (null link
    passes); repeats stay."""
    return log.where(on_step("t", step) & on_road("link"))
