"""The three standard questions and the full rankings behind them.

* Least-occupied links: fewest observations in an elapsed-second range of the
  stored link statistics.
* Fastest links: highest mean raw speed in a time range of the raw table.
* Longest routes: vehicles that travelled furthest in a time range, by the
  link-count route formula.

Every question returns all tied rows, and an empty range gives no rows. Groups
are reduced with partial aggregation before any shuffle, and the first and last
positions of a vehicle come from ``min_by``/``max_by`` on ``(time, seq)``, which
keep constant state per group instead of collecting position lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.routes import DEFAULT_LINK_LENGTH, route_distance
from roadpulse.functions.timefmt import wall_clock
from roadpulse.operators.ranking import dense_rank_all, exact_mean, time_seq_key, top_k_with_ties, top_with_ties
from roadpulse.plans.ingest import ORDER_COLS, run_ingest
from roadpulse.sources import storage, tables

# Elapsed-second range of the least-occupied question, both ends inclusive.
DEFAULT_LO_S = 200
DEFAULT_HI_S = 500

# Default time range of the raw-table questions: open at both ends.
DEFAULT_LO_T = None
DEFAULT_HI_T = None


def in_elapsed_range(stats: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Rows with lo <= time <= hi; a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("time") >= lo)
    if hi is not None:
        cond = cond & (F.col("time") <= hi)
    return stats.where(cond & F.col("time").isNotNull()) if (lo is not None or hi is not None) else stats


def in_time_range(raw: DataFrame, lo, hi) -> DataFrame:
    """Rows with lo <= time <= hi, compared on the bare column so the bounds
    reach the Parquet scan. A missing bound is open; rows without a time are left
    out. A table partitioned by ``run_day`` also gets the matching day range, which
    prunes whole partitions."""
    rows = raw.where(F.col("time").isNotNull())
    days = "run_day" in raw.columns
    if lo is not None:
        rows = rows.where(F.col("time") >= wall_clock(lo))
        rows = rows.where(F.col("run_day") >= F.to_date(wall_clock(lo))) if days else rows
    if hi is not None:
        rows = rows.where(F.col("time") <= wall_clock(hi))
        rows = rows.where(F.col("run_day") <= F.to_date(wall_clock(hi))) if days else rows
    return rows


# ---------------------------------------------------------------------------
# Least-occupied links and the totals behind them


def link_totals_of(stats: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Total observations per link, with the number of partial rows and of
    distinct elapsed seconds. Partial rows are summed as stored."""
    rows = in_elapsed_range(stats, lo, hi)
    return rows.groupBy("link").agg(
        F.coalesce(F.sum("vcount"), F.lit(0)).cast("bigint").alias("sum_count"),
        F.count(F.lit(1)).alias("partial_rows"),
        F.count_distinct("time").alias("ticks"),
    )


def least_occupied(stats: DataFrame, lo: int = DEFAULT_LO_S, hi: int = DEFAULT_HI_S) -> DataFrame:
    """Links whose summed ``vcount`` in [lo, hi] is the minimum; all ties."""
    totals = in_elapsed_range(stats, lo, hi).groupBy("link").agg(
        F.coalesce(F.sum("vcount"), F.lit(0)).cast("bigint").alias("sum_count")
    )
    return top_with_ties(totals, "sum_count", "min")


def least_occupied_links(spark: SparkSession, root: str, lo: int = DEFAULT_LO_S, hi: int = DEFAULT_HI_S) -> DataFrame:
    return least_occupied(tables.link_stats(spark, root), lo, hi)


def link_totals(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return link_totals_of(tables.link_stats(spark, root), lo, hi)


# ---------------------------------------------------------------------------
# Fastest links and the ranking behind them


def link_speeds(raw: DataFrame, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    """Mean raw speed per link in the range, every stored row counted.

    The mean is summed exactly, so equal speed multisets tie bit for bit."""
    rows = in_time_range(raw, lo, hi)
    return rows.groupBy("link").agg(
        exact_mean("speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("observations"),
        F.count("speed").alias("speed_n"),
    )


def fastest(raw: DataFrame, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    return top_with_ties(link_speeds(raw, lo, hi).select("link", "avg_speed"), "avg_speed", "max")


def fastest_links(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    return fastest(tables.raw_positions(spark, root), lo, hi)


def link_mean_speeds(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    """Every link's mean speed in the range, ranked (null means last)."""
    speeds = link_speeds(tables.raw_positions(spark, root), lo, hi)
    return dense_rank_all(speeds, "avg_speed", "max").select("link", "avg_speed", "observations", "speed_n", "rank")


# ---------------------------------------------------------------------------
# Longest routes and their relatives


def route_table(raw: DataFrame, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T, link_length: float = DEFAULT_LINK_LENGTH, order: F.Column | None = None) -> DataFrame:
    """Per name (null name is one group): distinct links (a null link counts as
    one value), observations, first and last position in (time, seq) order, or in
    that of ``order``, and the route distance."""
    rows = in_time_range(raw, lo, hi).withColumn("_order", time_seq_key() if order is None else order)
    order = F.col("_order")
    grouped = rows.groupBy("name").agg(
        (F.count_distinct("link") + F.max(F.col("link").isNull().cast("int"))).alias("links"),
        F.count(F.lit(1)).alias("observations"),
        F.min_by("position", order).alias("first_position"),
        F.max_by("position", order).alias("last_position"),
    )
    dist = route_distance("links", "observations", "first_position", "last_position", link_length)
    return grouped.withColumn("route_distance", dist).select(
        "name",
        F.col("links").cast("bigint").alias("links"),
        "observations",
        "first_position",
        "last_position",
        "route_distance",
    )


def longest(raw: DataFrame, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T, link_length: float = DEFAULT_LINK_LENGTH, order: F.Column | None = None) -> DataFrame:
    routes = route_table(raw, lo, hi, link_length, order).select("name", "route_distance")
    return top_with_ties(routes, "route_distance", "max")


def longest_routes(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T, link_length: float = DEFAULT_LINK_LENGTH) -> DataFrame:
    return longest(tables.raw_positions(spark, root), lo, hi, link_length)


def route_distances(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T, link_length: float = DEFAULT_LINK_LENGTH) -> DataFrame:
    return route_table(tables.raw_positions(spark, root), lo, hi, link_length)


def top_longest_routes(
    spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T, link_length: float = DEFAULT_LINK_LENGTH, k: int = 10
) -> DataFrame:
    """The ``k`` longest routes with ties at the cut; null distances left out."""
    routes = route_table(tables.raw_positions(spark, root), lo, hi, link_length)
    routes = routes.where(F.col("route_distance").isNotNull()).select("name", "route_distance")
    return top_k_with_ties(routes, "route_distance", k, "max")


# ---------------------------------------------------------------------------
# One report for all three questions


def traffic_report_of(
    stats: DataFrame,
    raw: DataFrame,
    lo_s: int = DEFAULT_LO_S,
    hi_s: int = DEFAULT_HI_S,
    lo_t=DEFAULT_LO_T,
    hi_t=DEFAULT_HI_T,
    link_length: float = DEFAULT_LINK_LENGTH,
    order: F.Column | None = None,
) -> DataFrame:
    """The three answers as ``(question, subject, value)`` rows."""
    q1 = least_occupied(stats, lo_s, hi_s).select(
        F.lit("least_occupied").alias("question"), F.col("link").alias("subject"), F.col("sum_count").cast("double").alias("value")
    )
    q2 = fastest(raw, lo_t, hi_t).select(
        F.lit("fastest").alias("question"), F.col("link").alias("subject"), F.col("avg_speed").alias("value")
    )
    q3 = longest(raw, lo_t, hi_t, link_length, order).select(
        F.lit("longest_route").alias("question"), F.col("name").alias("subject"), F.col("route_distance").alias("value")
    )
    return q1.unionByName(q2).unionByName(q3)


def traffic_report(spark: SparkSession, root: str, **params) -> DataFrame:
    return traffic_report_of(tables.link_stats(spark, root), tables.raw_positions(spark, root), **params)


def stored_traffic_report(spark: SparkSession, store: str, **params) -> DataFrame:
    """The three answers from the tables that ingest keeps in the folder ``store``.
    Positions of equal time count in the order in which their messages arrived."""
    raw = spark.read.schema(schemas.STORED_RAW).parquet(f"{store}/raw")
    # Without a start marker nothing is counted, and there are no statistics yet.
    has_stats = storage.exists(spark, f"{store}/link_stats")
    stats = spark.read.schema(schemas.LINK_STATS).parquet(f"{store}/link_stats") if has_stats else spark.createDataFrame([], schemas.LINK_STATS)
    return traffic_report_of(stats, raw, order=F.struct("time", *ORDER_COLS), **params)


def feed_traffic_report(spark: SparkSession, root: str, **params) -> DataFrame:
    """Ingest the captured topic into new tables and answer the three questions
    from them."""
    store = storage.scratch_dir(spark, "feed_report")
    run_ingest(spark, tables.feed_records(spark, root), store)
    return stored_traffic_report(spark, store, **params)


def run_traffic_report(
    spark: SparkSession,
    stats_path: str,
    raw_path: str,
    out_path: str,
    lo_s: int = DEFAULT_LO_S,
    hi_s: int = DEFAULT_HI_S,
    lo_t=DEFAULT_LO_T,
    hi_t=DEFAULT_HI_T,
) -> dict[str, int]:
    """Entry point: read the two stored tables, write the report table and
    return the number of rows per question (0 means no rows in range)."""
    stats = spark.read.schema(schemas.LINK_STATS).parquet(stats_path)
    raw = spark.read.schema(schemas.RAW_POSITIONS).parquet(raw_path)
    report = traffic_report_of(stats, raw, lo_s, hi_s, lo_t, hi_t)
    report.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    counts = {r["question"]: r["n"] for r in written.groupBy("question").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {q: int(counts.get(q, 0)) for q in ("least_occupied", "fastest", "longest_route")}
