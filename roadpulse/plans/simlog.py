"""Reports over the simulator's trajectory log.

The log has one row per vehicle platoon per simulation step. Step rows are the
on-road rows on 5-second steps, one per ``(name, t)``; copies are removed with
one shuffle on that near-unique key, and the per-link reports that follow
aggregate partially on the map side (the queued entry link alone carries about
a tenth of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.observations import DEFAULT_STEP, OFF_ROAD_STATES, is_step_row, step_rows
from roadpulse.operators.ranking import top_k_with_ties
from roadpulse.operators.sequences import change_points, run_heads, step_bucket, with_neighbor, with_running_count
from roadpulse.sources import tables

# Speed below which a vehicle on a link counts as queued, in m/s.
QUEUE_SPEED = 2.0
# Seconds of a vehicle's log that are put in order together.
PART_SECONDS = 600


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return step_rows(tables.sim_log(spark, root))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: rows, repeats, off-step rows, off-road rows and nulls."""
    log = tables.sim_log(spark, root)
    return log.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("t")).alias("repeated_rows"),
        F.count_if((F.col("t") < 0) | (F.col("t") % DEFAULT_STEP != 0)).alias("off_step_rows"),
        F.count_if(F.col("link").isin(*OFF_ROAD_STATES)).alias("off_road_rows"),
        F.count_if(F.col("link").isNull()).alias("null_link_rows"),
        F.count_if(F.col("v").isNull()).alias("null_speed_rows"),
        F.count_if(F.col("x").isNull()).alias("null_position_rows"),
    )


def trip_completion(spark: SparkSession, root: str) -> DataFrame:
    """Departure, arrival and status of every vehicle, all rows considered."""
    log = tables.sim_log(spark, root)
    road = F.col("link").isNotNull() & ~F.col("link").isin(*OFF_ROAD_STATES)
    out = log.groupBy("name").agg(
        F.min(F.when(road, F.col("t"))).alias("departed_t"),
        F.min(F.when(F.col("link") == "trip_end", F.col("t"))).alias("arrived_t"),
        F.count_distinct(F.when(F.col("link") == "waiting_at_origin_node", F.col("t"))).alias("waiting_rows"),
    )
    status = (
        F.when(F.col("arrived_t").isNotNull(), "completed")
        .when(F.col("departed_t").isNotNull(), "en_route")
        .otherwise("not_departed")
    )
    return out.withColumn("status", status)


def link_density_flow(spark: SparkSession, root: str) -> DataFrame:
    """Fundamental-diagram points per (link, t): vehicles per km, mean speed and
    flow in vehicles per hour."""
    steps = _steps(spark, root)
    network = tables.road_links(spark, root).select(F.col("link_id").alias("link"), "length")
    per = steps.groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("v").alias("mean_speed"),
    )
    per = per.join(network, "link")
    density = F.col("vehicles") * 1000.0 / F.col("length")
    return per.select(
        "link",
        "t",
        "vehicles",
        density.alias("density"),
        "mean_speed",
        (density * F.col("mean_speed") * 3.6).alias("flow"),
    )


def queue_length_by_tick(spark: SparkSession, root: str, threshold: float = QUEUE_SPEED) -> DataFrame:
    steps = _steps(spark, root)
    return steps.groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("v") < threshold).alias("queued"),
    )


def platoon_weighted_occupancy(spark: SparkSession, root: str) -> DataFrame:
    steps = _steps(spark, root)
    return steps.groupBy("link", "t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("dn").cast("bigint").alias("vehicles"),
    )


def link_entry_flow(spark: SparkSession, root: str, window: int = 300) -> DataFrame:
    """Vehicles entering each link per window: a vehicle enters a link at its
    first step row on that link."""
    log = tables.sim_log(spark, root)
    keep = (F.col("t") % DEFAULT_STEP == 0) & F.col("link").isNotNull() & ~F.col("link").isin(*OFF_ROAD_STATES)
    entries = log.where(keep).groupBy("name", "link").agg(F.min("t").alias("entry_t"))
    start = (F.floor(F.col("entry_t") / window) * window).cast("bigint")
    return entries.withColumn("window_start", start).groupBy("link", "window_start").agg(
        F.count_distinct("name").alias("entering")
    )


def top_links_by_observations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    per = _steps(spark, root).groupBy("link").agg(F.count(F.lit(1)).alias("observations"))
    return top_k_with_ties(per, "observations", k, "max")


def approx_top_links(spark: SparkSession, root: str, min_share: float = 0.02) -> DataFrame:
    """Links carrying at least ``min_share`` of all step rows, with their share.

    Counts are reduced per link with map-side partial aggregation after the
    copies are removed, and the total is a scalar subquery over the same
    per-link counts, so the report is a single scan of the log."""
    per = _steps(spark, root).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()
    share = F.col("n") / total
    return per.select("link", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)


def turning_movements(spark: SparkSession, root: str) -> DataFrame:
    """Link-to-link movements: every step row whose link differs from the
    vehicle's previous step row is one movement from that link to this one."""
    moves = change_points(_steps(spark, root), ["name"], ["t"], step_bucket("t"), "link", "from_")
    return moves.groupBy(F.col("from_link"), F.col("link").alias("to_link")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_distinct("name").alias("vehicles"),
    )


def vehicle_link_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's links in time order, consecutive repeats collapsed."""
    heads = run_heads(_steps(spark, root).select("name", "t", "link"), ["name"], ["t"], step_bucket("t"), "link")
    links = F.transform(F.array_sort(F.collect_list(F.struct("t", "link"))), lambda s: s["link"])
    out = heads.groupBy("name").agg(links.alias("links"))
    return out.withColumn("changes", (F.size("links") - 1).cast("int"))


def stretches_of(log: DataFrame, vehicle: list[str]) -> DataFrame:
    """Step rows summed up: a row for each time in which a vehicle stays on one link and
    moves, or stands still at consecutive steps with speed exactly 0, cut every
    ``PART_SECONDS``.

    The log is shuffled once, and what follows works on far fewer rows. Each
    ``(vehicle, part)`` is ordered by itself, so no vehicle fills a task."""
    still = F.coalesce(F.col("v") == 0, F.lit(False))
    rows = log.where(is_step_row()).select(*vehicle, "t", "link", still.alias("still"), step_bucket("t", PART_SECONDS).alias("part"))
    w = Window.partitionBy(*vehicle, "part").orderBy("t")
    # Rows of equal time are copies.
    rows = rows.withColumn("gap", F.col("t") - F.lag("t").over(w)).where("gap is null or gap > 0")
    goes_on = (F.lag("link").over(w) == F.col("link")) & (F.lag("still").over(w) == F.col("still")) & (~F.col("still") | (F.col("gap") == DEFAULT_STEP))
    rows = rows.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("stretch", F.sum("begins").over(w))
    return rows.groupBy(*vehicle, "part", "stretch", "link", "still").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count(F.lit(1)).alias("steps")
    ).drop("stretch")


def stops_of(stretches: DataFrame, vehicle: list[str], last: str | None = None) -> DataFrame:
    """Periods of standing still: maximal runs of consecutive steps (each 5 s
    after the previous step row) with speed exactly 0. ``last`` names a column whose
    value at the end of the stop is added as ``last_<column>``."""
    order, part = ["start_t"], F.col("part")
    prev = with_neighbor(stretches, vehicle, order, part, ["end_t", "still"], "previous", "_p_")
    continues = F.coalesce(F.col("_p_still") & (F.col("start_t") - F.col("_p_end_t") == DEFAULT_STEP), F.lit(False))
    numbered = with_running_count(prev.withColumn("_starts", F.col("still") & ~continues), vehicle, order, part, "_starts", "_stop")
    return (
        numbered.where("still")
        .groupBy(*vehicle, "_stop")
        .agg(
            F.min("start_t").alias("start_t"),
            F.max("end_t").alias("end_t"),
            F.sum("steps").alias("steps"),
            F.min_by("link", "start_t").alias("link"),
            *([F.max_by(last, "start_t").alias(f"last_{last}")] if last else []),
        )
        .drop("_stop")
    )


def stopped_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's stops in the trajectory log."""
    return stops_of(stretches_of(tables.sim_log(spark, root), ["name"]), ["name"])


def all_runs(spark: SparkSession, root: str) -> DataFrame:
    """The single log (``run`` is null) and the logs of all runs."""
    single = tables.sim_log(spark, root).withColumn("run", F.lit(None).cast("bigint"))
    return single.unionByName(tables.run_log(spark, root))


def full_links(spark: SparkSession, root: str) -> DataFrame:
    """Steps at which a link's queue fills the link, with its vehicles and room."""
    logs = all_runs(spark, root).where(F.col("t") % DEFAULT_STEP == 0)
    steps = logs.select("run", "name", "t", "link", "dn", "v").distinct().where(F.col("v") < QUEUE_SPEED)
    queues = steps.groupBy("run", "link", "t").agg(F.sum("dn").alias("queued"))
    room = F.round(F.col("length") * F.col("jam_density") * F.col("lanes"), 6)
    network = tables.road_links(spark, root).select(F.col("link_id").alias("link"), "from_node", room.alias("room"))
    return queues.join(broadcast_if_small(network), "link").where((F.col("queued") > 0) & (F.col("queued") >= F.col("room")))


def link_queue_spillback(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a link's queue fills the link and blocks the junction before
    it, in the single log (``run`` is null) and in every run of the run logs."""
    return full_links(spark, root).groupBy("run", "link", F.floor(F.col("t") / 60).alias("minute"), "from_node", "room").agg(
        F.count(F.lit(1)).alias("full_steps"), F.max("queued").alias("max_queued")
    ).select("run", "link", "minute", "from_node", "full_steps", "max_queued", "room")


def run_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles, completed trips, mean trip time and mean delay of every run, to
    compare runs. Delay is trip time, waiting included, beyond the free-flow time of
    the links a vehicle was seen on."""
    seen = tables.run_log(spark, root).groupBy("run", "name", "link").agg(F.min("t").alias("t"))
    free = tables.road_links(spark, root).select(F.col("link_id").alias("link"), (F.col("length") / F.col("free_flow_speed")).alias("free"))
    trips = seen.join(broadcast_if_small(free), "link", "left").groupBy("run", "name").agg(
        (F.min(F.when(F.col("link") == "trip_end", F.col("t"))) - F.min("t")).alias("seconds"),
        F.coalesce(F.sum("free"), F.lit(0.0)).alias("free"),
    )
    return trips.groupBy("run").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count("seconds").alias("completed"),
        F.avg("seconds").alias("avg_seconds"),
        F.avg(F.col("seconds") - F.col("free")).alias("avg_delay"),
    )
