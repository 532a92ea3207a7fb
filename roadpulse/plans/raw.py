"""Reports over the stored raw telemetry table.

Most reports start from ``observations``: rows with a time, a vehicle name and a
link, no stored start markers, one row per ``seq``. Removing the copies is one
shuffle on the near-unique ``seq``; every grouping after it aggregates partially
on the map side, so a link that carries a large share of all rows still reaches
the reducers as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.messages import MARKER_NAME
from roadpulse.functions.timefmt import minute_of
from roadpulse.operators.observations import observations, with_run_day
from roadpulse.plans.questions import DEFAULT_HI_T, DEFAULT_LO_T, in_time_range
from roadpulse.sources import storage, tables

# Relative standard deviation of the distinct-count sketches (1%).
SKETCH_RSD = 0.01
# Rank accuracy of approximate percentiles: rank error at most 1/ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _obs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return observations(tables.raw_positions(spark, root), columns)


def mean_of(col: str) -> F.Column:
    return F.avg(F.col(col).cast("double"))


# ---------------------------------------------------------------------------
# Cleaning


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per seq among rows with a time and a name, stored start markers
    removed; values are copied unchanged."""
    keep = F.col("time").isNotNull() & F.col("name").isNotNull() & (F.col("name") != MARKER_NAME)
    return raw.where(keep).dropDuplicates(["seq"])


def dedupe_raw_positions(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(tables.raw_positions(spark, root))


def removal_counts(raw: DataFrame) -> DataFrame:
    """Rows the cleaning removes, per reason: ``marker`` (stored start marker),
    ``undecodable`` (no time or no name) and ``repeat`` (extra copies of a kept
    seq)."""
    is_marker = F.col("name") == MARKER_NAME
    undecodable = F.col("time").isNull() | F.col("name").isNull()
    kept = raw.where(~undecodable & ~is_marker)
    per_seq = kept.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    repeats = per_seq.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n")).select(F.lit("repeat").alias("reason"), "n")
    other = raw.where(undecodable | is_marker).select(
        F.when(undecodable, F.lit("undecodable")).otherwise(F.lit("marker")).alias("reason")
    ).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return repeats.unionByName(other)


def run_dedupe(spark: SparkSession, raw_path: str, table: str) -> dict[str, int]:
    """Clean the raw table at ``raw_path`` into a new version of ``table``.

    The cleaned rows become visible only when the write commits; the return
    value counts the removed rows per reason."""
    from roadpulse import schemas

    raw = spark.read.schema(schemas.RAW_POSITIONS).parquet(raw_path)
    storage.publish(dedupe(raw), table)
    counts = {r["reason"]: int(r["n"]) for r in removal_counts(raw).collect()}
    return {k: counts.get(k, 0) for k in ("repeat", "marker", "undecodable")}


# ---------------------------------------------------------------------------
# Occupancy and speed summaries


def link_occupancy_by_minute(spark: SparkSession, root: str) -> DataFrame:
    obs = _obs(spark, root, "link", "time", "name").withColumn("minute", minute_of("time"))
    return obs.groupBy("link", "minute").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("name").alias("vehicles"),
    )


def daily_link_summary(spark: SparkSession, root: str) -> DataFrame:
    obs = with_run_day(_obs(spark, root, "link", "time", "name", "speed"))
    return obs.groupBy("run_day", "link").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("name").alias("vehicles"),
        mean_of("speed").alias("avg_speed"),
    )


def link_spacing_stats(spark: SparkSession, root: str) -> DataFrame:
    obs = _obs(spark, root, "link", "spacing")
    leader = F.col("spacing") >= 0
    return obs.groupBy("link").agg(
        F.count_if(leader).alias("leader_n"),
        F.min(F.when(leader, F.col("spacing"))).alias("min_spacing"),
        F.avg(F.when(leader, F.col("spacing").cast("double"))).alias("avg_spacing"),
        F.count_if(F.col("spacing") < 0).alias("no_leader"),
    )


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``: the value at
    1-based position ceil(p * n) of the ascending order, with p given in whole
    percent so the position is computed in integer arithmetic.

    Values are first counted per ``(key, value)``, so the ordered window runs
    over distinct values only (bounded by the value resolution, not by the
    number of rows), and a key holding a large share of rows stays cheap.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    counts = counts.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)})

    def position(pct: int) -> F.Column:
        return F.floor((F.col("_n") * pct + 99) / 100)

    picks = {
        name: F.min(F.when(F.col("_cum") >= position(pct), F.col(value))).alias(name) for name, pct in percents.items()
    }
    return counts.groupBy(key).agg(*picks.values())


def link_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    obs = _obs(spark, root, "link", "speed")
    counts = obs.groupBy("link").agg(F.count("speed").alias("speed_n"))
    pct = nearest_rank_percentiles(obs, "link", "speed", {"p50": 50, "p85": 85})
    return counts.join(pct, "link", "left").select("link", "speed_n", "p50", "p85")


def approx_link_speed_quantiles(spark: SparkSession, root: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 85th percentile per link from a mergeable quantile summary
    with rank error at most 1/accuracy; one pass, partial aggregation."""
    obs = _obs(spark, root, "link", "speed")
    q = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    out = obs.groupBy("link").agg(F.count("speed").alias("speed_n"), q.alias("_q"))
    return out.select(
        "link",
        "speed_n",
        F.when(F.col("speed_n") > 0, F.col("_q")[0]).cast("float").alias("p50"),
        F.when(F.col("speed_n") > 0, F.col("_q")[1]).cast("float").alias("p85"),
    )


def approx_vehicles_per_link(spark: SparkSession, root: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Exact observations and a HyperLogLog estimate of distinct vehicles
    ``(run_day, name)`` per link."""
    obs = with_run_day(_obs(spark, root, "link", "time", "name"))
    return obs.groupBy("link").agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct(F.struct("run_day", "name"), rsd).cast("double").alias("vehicles_estimate"),
    )


# ---------------------------------------------------------------------------
# Reports that use the road network


def unknown_links(spark: SparkSession, root: str) -> DataFrame:
    """Link values of the telemetry that name no network link."""
    obs = _obs(spark, root, "link", "time")
    network = tables.road_links(spark, root).select(F.col("link_id").alias("link"))
    return obs.join(network, "link", "left_anti").groupBy("link").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def links_never_observed(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    """Network links without any observation in [lo, hi]."""
    raw = in_time_range(tables.raw_positions(spark, root), lo, hi)
    seen = raw.where(F.col("name").isNotNull() & F.col("link").isNotNull() & (F.col("name") != MARKER_NAME))
    seen = seen.select(F.col("link").alias("link_id")).distinct()
    network = tables.road_links(spark, root)
    return network.join(seen, "link_id", "left_anti").select("link_id", "from_node", "to_node", "signal_group")


def _network_obs(spark: SparkSession, root: str, obs: DataFrame | None = None) -> DataFrame:
    obs = _obs(spark, root, "link", "time", "speed") if obs is None else obs
    network = tables.road_links(spark, root).select(
        F.col("link_id").alias("link"), "free_flow_speed", "signal_group", "length"
    )
    return obs.join(network, "link")


def link_congestion_index(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    obs = observations(in_time_range(tables.raw_positions(spark, root), lo, hi), ["link", "time", "speed"])
    joined = _network_obs(spark, root, obs)
    out = joined.groupBy("link").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of("speed").alias("avg_speed"),
        F.first("free_flow_speed").alias("free_flow_speed"),
    )
    return out.withColumn("speed_ratio", F.col("avg_speed") / F.col("free_flow_speed"))


def congested_link_minutes(spark: SparkSession, root: str, ratio: float = 0.5, min_samples: int = 3) -> DataFrame:
    joined = _network_obs(spark, root).withColumn("minute", minute_of("time"))
    out = joined.groupBy("link", "minute").agg(
        mean_of("speed").alias("avg_speed"),
        F.count("speed").alias("speed_n"),
        F.first("free_flow_speed").alias("free_flow_speed"),
    )
    return out.where((F.col("speed_n") >= min_samples) & (F.col("avg_speed") < F.lit(ratio) * F.col("free_flow_speed")))


def network_load_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Observations and mean speed per (signal group, link), per signal group and
    network-wide, computed in one rollup."""
    joined = _network_obs(spark, root)
    out = joined.rollup("signal_group", "link").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of("speed").alias("avg_speed"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "link").when(F.col("_g") == 1, "group").otherwise("total")
    return out.select(level.alias("level"), "signal_group", "link", "observations", "avg_speed")


def signal_group_speed_by_minute(spark: SparkSession, root: str) -> DataFrame:
    joined = _network_obs(spark, root).withColumn("minute", minute_of("time"))
    return joined.groupBy("signal_group", "minute").agg(
        F.count(F.lit(1)).alias("observations"),
        mean_of("speed").alias("avg_speed"),
    )
