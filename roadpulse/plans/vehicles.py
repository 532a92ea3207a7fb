"""Per-vehicle reports over the stored raw telemetry.

Vehicle ids restart every run, so a vehicle is ``(run_day, name)``; its
observations are ordered by ``(time, seq)``. Summaries that need only first and
last values use ``min_by``/``max_by`` (constant state, partial aggregation);
reports about consecutive observations use the bucketed sequence operators,
which split a vehicle's rows by minute so no vehicle is confined to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.observations import observations, with_run_day
from roadpulse.operators.ranking import time_seq_key, top_k_with_ties
from roadpulse.operators.sequences import minute_bucket, run_heads, with_neighbor, with_runs
from roadpulse.plans.questions import DEFAULT_HI_T, DEFAULT_LO_T, in_time_range
from roadpulse.sources import tables

VEHICLE = ("run_day", "name")
ORDER = ("time", "seq")

# Sampling interval of the per-vehicle state timeline, in seconds.
STATE_STEP_SECONDS = 5


def vehicle_obs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Observations with ``run_day``; ``columns`` limits what is read and shuffled."""
    return with_run_day(observations(tables.raw_positions(spark, root), ["name", "time", *columns]))


def _order() -> F.Column:
    return F.struct(*ORDER)


def trips_of(obs: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("origin", "destination"), _order())
    return obs.groupBy(*VEHICLE).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("link").alias("links"),
        first.alias("_first"),
    ).select(
        *VEHICLE,
        "first_time",
        "last_time",
        F.timestamp_diff("SECOND", F.col("first_time"), F.col("last_time")).cast("bigint").alias("duration_seconds"),
        "observations",
        "links",
        F.col("_first.origin").alias("origin"),
        F.col("_first.destination").alias("destination"),
    )


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips_of(vehicle_obs(spark, root, "link", "origin", "destination"))


def od_matrix(spark: SparkSession, root: str) -> DataFrame:
    trips = trips_of(vehicle_obs(spark, root, "link", "origin", "destination"))
    return trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration"),
    )


def vehicle_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    obs = vehicle_obs(spark, root, "link", "speed")
    return obs.groupBy(*VEHICLE).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("speed").alias("speed_n"),
        F.avg(F.col("speed").cast("double")).alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.count_if(F.col("speed") == 0).alias("stopped"),
        F.count_distinct("link").alias("links"),
    )


def accelerations_of(obs: DataFrame) -> DataFrame:
    """Each observation with a predecessor: seconds since it and the speed
    change per second (null when a speed is missing or no time passed)."""
    prev = with_neighbor(obs, VEHICLE, ORDER, minute_bucket("time"), ["time", "speed"], "previous", "_p_")
    dt = F.timestamp_diff("SECOND", F.col("_p_time"), F.col("time"))
    accel = F.when(
        F.col("speed").isNotNull() & F.col("_p_speed").isNotNull() & (dt != 0),
        (F.col("speed").cast("double") - F.col("_p_speed").cast("double")) / dt,
    )
    return prev.where(F.col("_p_exists")).select(
        "seq", *VEHICLE, "time", "link", dt.cast("bigint").alias("dt"), accel.alias("accel")
    )


def vehicle_accelerations(spark: SparkSession, root: str) -> DataFrame:
    return accelerations_of(vehicle_obs(spark, root, "link", "speed")).drop("link")


def harsh_braking_events(spark: SparkSession, root: str, threshold: float = -3.0) -> DataFrame:
    acc = accelerations_of(vehicle_obs(spark, root, "link", "speed"))
    return acc.where(F.col("accel") <= threshold).select("seq", *VEHICLE, "time", "link", "accel")


def traversals_of(obs: DataFrame) -> DataFrame:
    """Visits: maximal runs of a vehicle's consecutive observations on one link."""
    runs = with_runs(obs, VEHICLE, ORDER, minute_bucket("time"), "link", "_visit")
    visits = runs.groupBy(*VEHICLE, "_visit").agg(
        F.min_by("seq", time_seq_key()).alias("first_seq"),
        F.first("link").alias("link"),
        F.min("time").alias("entry_time"),
        F.max("time").alias("exit_time"),
        F.count(F.lit(1)).alias("observations"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("entry_time"), F.col("exit_time")).cast("bigint")
    return visits.select(*VEHICLE, "first_seq", "link", "entry_time", "exit_time", "observations", seconds.alias("seconds"))


def link_traversals(spark: SparkSession, root: str) -> DataFrame:
    return traversals_of(vehicle_obs(spark, root, "link"))


def link_mean_travel_time(spark: SparkSession, root: str) -> DataFrame:
    visits = traversals_of(vehicle_obs(spark, root, "link")).where(F.col("observations") >= 2)
    return visits.groupBy("link").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("seconds").cast("double")).alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def junction_delays(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay per junction and signal group, to find signals whose green times
    need changing.

    A vehicle crosses a junction when its next visit is to a link that begins where
    the last one ends. The delay is the time from entry to entry beyond the first
    link's free-flow time. Only the first observation of each visit is compared."""
    bucket = minute_bucket("time")
    entries = run_heads(vehicle_obs(spark, root, "link"), VEHICLE, ORDER, bucket, "link")
    moves = with_neighbor(entries, VEHICLE, ORDER, bucket, ["link", "time"], "previous", "from_").where("from_exists")
    links = tables.road_links(spark, root)
    left = links.select(F.col("link_id").alias("from_link"), F.col("to_node").alias("junction"), "signal_group", (F.col("length") / F.col("free_flow_speed")).alias("free"))
    entered = links.select(F.col("link_id").alias("link"), F.col("from_node").alias("junction"))
    crossings = moves.join(broadcast_if_small(left), "from_link").join(broadcast_if_small(entered), ["link", "junction"])
    delay = F.timestamp_diff("SECOND", F.col("from_time"), F.col("time")) - F.col("free")
    return crossings.groupBy("junction", "signal_group").agg(
        F.count(F.lit(1)).alias("crossings"), F.sum(delay).alias("total_delay"), F.avg(delay).alias("avg_delay")
    )


def vehicle_state_at_ticks(spark: SparkSession, root: str, step: int = STATE_STEP_SECONDS) -> DataFrame:
    """Carry-forward state of each vehicle every ``step`` seconds from its first
    to its last observation.

    Each observation owns the instants from its own time up to (not including)
    the next observation's time, so the timeline comes from one window and one
    explode, without joining instants to observations.
    """
    obs = vehicle_obs(spark, root, "link", "position", "speed").select(*VEHICLE, "time", "seq", "link", "position", "speed")
    starts = obs.groupBy(*VEHICLE).agg(F.min("time").alias("_t0"))
    spans = with_neighbor(obs, VEHICLE, ORDER, minute_bucket("time"), ["time"], "next", "_n_")
    spans = spans.withColumnRenamed("_n_time", "_next").drop("_n_exists").join(starts, list(VEHICLE))
    # Instant k is t0 + k * step; this observation owns time <= instant < next.
    since = F.timestamp_diff("SECOND", F.col("_t0"), F.col("time"))
    first_k = F.ceil(since / step)
    last_k = F.when(F.col("_next").isNull(), F.floor(since / step)).otherwise(
        F.ceil(F.timestamp_diff("SECOND", F.col("_t0"), F.col("_next")) / step) - 1
    )
    ks = F.when(last_k >= first_k, F.sequence(first_k.cast("bigint"), last_k.cast("bigint")))
    exploded = spans.withColumn("_k", F.explode(ks))
    at_time = F.timestamp_add("SECOND", F.col("_k") * step, F.col("_t0"))
    out = exploded.withColumn("at_time", at_time)
    return out.select(
        *VEHICLE,
        "at_time",
        "link",
        "position",
        "speed",
        "seq",
        F.timestamp_diff("SECOND", F.col("time"), F.col("at_time")).cast("bigint").alias("age_seconds"),
    )


def longest_routes_by_length(spark: SparkSession, root: str, lo=DEFAULT_LO_T, hi=DEFAULT_HI_T) -> DataFrame:
    """Vehicles that travelled furthest in [lo, hi] using each link's real length.

    With one distinct link the distance is last - first position; otherwise it
    is the rest of the first link, the full length of every distinct link other
    than the first and the last, and the position on the last link. Null when a
    needed position or length is missing; only non-null distances compete.
    """
    raw = in_time_range(tables.raw_positions(spark, root), lo, hi)
    obs = with_run_day(observations(raw, ["name", "time", "link", "position"]))
    lengths = tables.road_links(spark, root).select(F.col("link_id").alias("link"), "length")
    ends = obs.groupBy(*VEHICLE).agg(
        F.min_by(F.struct("link", "position"), _order()).alias("_f"),
        F.max_by(F.struct("link", "position"), _order()).alias("_e"),
        F.count_distinct("link").alias("_k"),
    )
    inner = (
        obs.select(*VEHICLE, "link")
        .distinct()
        .join(ends.select(*VEHICLE, F.col("_f.link").alias("_fl"), F.col("_e.link").alias("_el")), list(VEHICLE))
        .where((F.col("link") != F.col("_fl")) & (F.col("link") != F.col("_el")))
        .join(lengths, "link", "left")
        .groupBy(*VEHICLE)
        .agg(F.sum("length").alias("_middle"), F.count_if(F.col("length").isNull()).alias("_unknown"))
    )
    v = ends.join(inner, list(VEHICLE), "left")
    v = v.join(lengths.withColumnsRenamed({"link": "_fl", "length": "_flen"}), F.col("_f.link") == F.col("_fl"), "left")
    first_pos = F.col("_f.position").cast("double")
    last_pos = F.col("_e.position").cast("double")
    middle = F.when(F.coalesce(F.col("_unknown"), F.lit(0)) == 0, F.coalesce(F.col("_middle"), F.lit(0.0)))
    distance = F.when(F.col("_k") == 1, last_pos - first_pos).otherwise((F.col("_flen") - first_pos) + middle + last_pos)
    routes = v.select(*VEHICLE, distance.alias("distance")).where(F.col("distance").isNotNull())
    return top_k_with_ties(routes, "distance", 1).drop("rank")
