"""Reports that relate events to the traffic around them, in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.asof import join_last_before
from roadpulse.operators.chains import chain_ends
from roadpulse.operators.components import connected_components
from roadpulse.operators.intervals import overlap_join
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.observations import DEFAULT_STEP, observations, step_rows
from roadpulse.operators.ranking import exact_mean
from roadpulse.operators.sequences import minute_bucket, next_run, step_bucket, with_neighbor, with_running_count, with_runs
from roadpulse.plans.raw import congested_link_minutes
from roadpulse.plans.simlog import QUEUE_SPEED, all_runs, full_links, stops_of, stretches_of
from roadpulse.plans.vehicles import accelerations_of, vehicle_obs
from roadpulse.sources import tables
from roadpulse.sources.storage import materialize, scratch_dir


def jams_of(minutes: DataFrame, links: DataFrame) -> DataFrame:
    """Traffic jams made of congested link-minutes (``link``, ``minute``).

    Two of them touch if their minutes are equal or adjacent and their links are the same
    or follow one another. Each looks only at the few links behind its own and the minute
    before and after, so a jam never pairs up all its members. A link-minute is named by
    its minute and link; the smallest name in a jam is the jam's start."""
    folder = scratch_dir(minutes.sparkSession, "traffic_jams")
    place = F.struct("minute", "link").alias("place")
    network = links.select(F.col("link_id").alias("link"), "from_node", "to_node", "length")
    found = materialize(minutes.join(broadcast_if_small(network.select("link", "length")), "link").select(place, "length"), f"{folder}/places")

    ahead = network.select("link", F.col("to_node").alias("node")).join(network.select(F.col("link").alias("next_link"), F.col("from_node").alias("node")), "node")
    steps = F.explode(F.array(*[F.expr(f"interval {m} minute") for m in (-1, 0, 1)])).alias("step")
    near = ahead.select("link", "next_link", steps).unionByName(network.select("link", F.col("link").alias("next_link"), F.expr("interval 1 minute").alias("step")))
    near = near.withColumnRenamed("link", "of_link")
    beside = found.join(broadcast_if_small(near), F.col("place.link") == F.col("of_link"))
    beside = beside.select("place", F.struct((F.col("place.minute") + F.col("step")).alias("minute"), F.col("next_link").alias("link")).alias("other"))
    touching = beside.join(found.select(F.col("place").alias("other")), "other").select("place", "other")

    jams = connected_components(touching).withColumnRenamed("id", "place")
    members = found.join(jams, "place", "left").select(F.coalesce("component", "place").alias("jam"), "place", "length")
    each = members.groupBy("jam", "place.minute").agg(F.sum("length").alias("length")).groupBy("jam").agg(F.max("length").alias("max_length"))
    whole = members.groupBy("jam").agg(
        F.max("place.minute").alias("end_minute"), F.count_distinct("place.link").alias("links"), F.count(F.lit(1)).alias("link_minutes")
    )
    return whole.join(each, "jam").select(
        F.col("jam.minute").alias("start_minute"), F.col("jam.link").alias("start_link"), "end_minute", "links", "link_minutes", "max_length"
    )


def traffic_jams(spark: SparkSession, root: str, ratio: float = 0.5, min_samples: int = 3) -> DataFrame:
    """Start, end and extent of every traffic jam in the stored telemetry."""
    return jams_of(congested_link_minutes(spark, root, ratio, min_samples), tables.road_links(spark, root))


def blocked_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops of vehicles whose next link was full for some of the time, with the period
    for which it was full. The single log has a null run."""
    vehicle, folder = ["run", "name"], scratch_dir(spark, "blocked_stops")
    stretches = materialize(stretches_of(all_runs(spark, root), vehicle), f"{folder}/stretches")
    stretches = with_runs(stretches, vehicle, ["start_t"], F.col("part"), "link", "visit")
    stretches = materialize(stretches, f"{folder}/visits")
    visits = stretches.groupBy(*vehicle, "visit").agg(F.max("end_t").alias("left_t"), F.first("link").alias("at_link"))
    visits = next_run(visits, vehicle, "visit", ["at_link"], "next_")
    visits = next_run(visits, vehicle, "visit", ["next_at_link"], "then_").withColumnRenamed("then_next_at_link", "then_link")

    stops = stops_of(stretches, vehicle, last="visit")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in vehicle] + [F.col("s.last_visit") == F.col("w.visit")]
    stops = stops.alias("s").join(visits.alias("w"), same).select("s.*", "at_link", "left_t", "next_at_link", "then_link")
    # A vehicle may have stood still on a second link already, and may return to the first.
    other = lambda c: F.when(F.col(c) != F.col("link"), F.col(c))
    next_link = F.coalesce(F.when(F.col("left_t") > F.col("end_t"), other("at_link")), other("next_at_link"), other("then_link"))
    stops = stops.select(*vehicle, "start_t", "end_t", "link", next_link.alias("next_link")).where("next_link is not null")
    stops = materialize(stops, f"{folder}/stops")

    place = ["run", "next_link"]
    full = materialize(full_links(spark, root).select("run", F.col("link").alias("next_link"), "t"), f"{folder}/full")
    before = with_neighbor(full, place, ["t"], step_bucket("t"), ["t"], "previous", "p_")
    begins = F.coalesce(F.col("t") - F.col("p_t") != DEFAULT_STEP, F.lit(True))
    blockages = with_running_count(before.withColumn("begins", begins), place, ["t"], step_bucket("t"), "begins", "blockage")
    blockages = blockages.groupBy(*place, "blockage").agg(F.min("t").alias("blocked_from"), F.max("t").alias("blocked_to"))
    blockages = materialize(blockages, f"{folder}/blockages")
    met = overlap_join(stops, blockages, place, ("start_t", "end_t"), ("blocked_from", "blocked_to"))
    common = F.least("end_t", "blocked_to") - F.greatest("start_t", "blocked_from") + DEFAULT_STEP
    return met.select("run", "name", "start_t", "end_t", "link", "next_link", "blocked_from", "blocked_to", common.alias("shared_seconds"))


def braking_situations(spark: SparkSession, root: str, threshold: float = -3.0) -> DataFrame:
    """For every harsh braking event, the other vehicles last seen on the link before it.

    Traffic is summed up per link and time. The state before an event is the last such
    row, or, if only the braking vehicle itself was seen then, the last one before that
    vehicle was alone. Its own part is taken off the sums."""
    place = ["run_day", "link"]
    obs = vehicle_obs(spark, root, "link", "speed")
    speed = F.col("speed").cast("double")
    own = obs.groupBy(*place, "time", "name").agg(F.sum(speed).alias("speeds"), F.count("speed").alias("n"))
    own = materialize(own, scratch_dir(spark, "braking_situations"))
    states = own.groupBy(*place, "time").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("speeds").alias("speeds"), F.sum("n").alias("n"), F.when(F.count(F.lit(1)) == 1, F.min("name")).alias("alone")
    )
    bucket = minute_bucket("time")
    before = with_neighbor(states, place, ["time"], bucket, ["time", "alone"], "previous", "p_")
    heads = before.where(~F.col("p_exists") | ~F.col("p_alone").eqNullSafe(F.col("alone")))

    acc = accelerations_of(obs).where(F.col("accel") <= threshold).select("seq", *place, "time", "name")
    met = join_last_before(acc, states, place, "time", bucket, ["time", "alone"], "last")
    met = join_last_before(met, heads, place, "time", bucket, ["time", "p_time"], "head")
    only_itself = F.coalesce(F.col("last.alone") == F.col("name"), F.lit(False))
    met = met.withColumn("state_time", F.when(only_itself, F.col("head.p_time")).otherwise(F.col("last.time")))

    state = states.select(*place, F.col("time").alias("state_time"), "vehicles", "speeds", "n")
    itself = own.select(*place, "name", F.col("time").alias("state_time"), F.col("speeds").alias("own_speeds"), F.col("n").alias("own_n"))
    full = met.join(state, [*place, "state_time"], "left").join(itself, [*place, "name", "state_time"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    n = zero("n") - zero("own_n")
    mean = F.when(n > 0, (F.col("speeds") - zero("own_speeds")) / n)
    return full.select("seq", "link", "time", "state_time", (zero("vehicles") - F.col("own_n").isNotNull().cast("long")).alias("vehicles"), mean.alias("avg_speed"))


def queue_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Waiting caused by each bottleneck, in the single log (``run`` is null) and in
    every run: queues are followed through the full links ahead of them.

    A queue is passed on if its foremost vehicle's next link is full at that time. Each
    link points to one other link per time, so a queue is followed by doubling steps."""
    folder = scratch_dir(spark, "queue_bottlenecks")
    network = tables.road_links(spark, root).select(F.col("link_id").alias("link"))
    steps = all_runs(spark, root).join(broadcast_if_small(network), "link", "left_semi")
    steps = step_rows(steps, keys=("run", "name", "t")).select("run", "name", "t", "link", "dn", "x", "v")
    steps = materialize(with_runs(steps, ["run", "name"], ["t"], step_bucket("t"), "link", "visit"), f"{folder}/steps")
    visits = next_run(steps.select("run", "name", "visit", "link").distinct(), ["run", "name"], "visit", ["link"])

    front = F.min(F.when(F.col("x").isNotNull(), F.struct((-F.col("x")).alias("x"), "name", "visit")))
    queued = F.sum(F.when(F.col("v") < QUEUE_SPEED, F.col("dn")))
    queues = steps.groupBy("run", "t", "link").agg(queued.alias("queued"), front.alias("front")).where("queued > 0").alias("q")
    leads = [F.col("q.run").eqNullSafe(F.col("v.run")), F.col("q.front.name") == F.col("v.name"), F.col("q.front.visit") == F.col("v.visit")]
    # A struct equals another if both have the null run.
    place = lambda link: F.struct("q.run", "q.t", F.col(link).alias("link"))
    queues = queues.join(visits.alias("v"), leads, "left").select(place("q.link").alias("id"), place("next_link").alias("next"), "queued")
    queues = materialize(queues, f"{folder}/queues")

    full = full_links(spark, root).select(F.struct("run", "t", "link").alias("next"))
    passed = queues.select("id", "next").join(full, "next", "left_semi")
    ends = chain_ends(passed, network.count())
    traced = queues.join(ends, "id", "left").select("id", "queued", F.coalesce("end", "id").alias("end"))
    seconds = F.col("queued") * DEFAULT_STEP
    return traced.groupBy(F.col("end.run").alias("run"), F.col("end.link").alias("bottleneck")).agg(
        F.sum(seconds).alias("wait_seconds"),
        F.sum(F.when(F.col("id") == F.col("end"), seconds).otherwise(0)).alias("own_seconds"),
        F.count_distinct("id.link").alias("links"),
    )


def link_incidents(spark: SparkSession, root: str, ratio: float = 0.5, min_samples: int = 3, min_days: int = 3) -> DataFrame:
    """Mean speed of every link in every five minutes next to the median of its speeds at
    that time of day on all other dates; an incident is slower than ``ratio`` of it.

    Speeds are averaged first, so that a link and time of day has one value per date.
    These few values are sorted once, and each date reads its median past itself."""
    obs = observations(tables.raw_positions(spark, root), ["time", "name", "link", "speed"])
    minute = F.date_trunc("minute", "time").cast("timestamp_ntz")
    slot = minute - F.make_dt_interval(mins=F.minute("time") % 5)
    speeds = obs.groupBy("link", slot.alias("slot")).agg(F.count("speed").alias("n"), exact_mean("speed").alias("speed")).where(F.col("n") >= min_samples)
    clock = F.date_format("slot", "HH:mm")
    days = speeds.groupBy("link", clock.alias("clock")).agg(F.array_sort(F.collect_list(F.struct("speed", "slot"))).alias("dates"))
    others = F.size("dates") - 1

    def median_without(day: Column, at: Column) -> Column:
        nth = lambda k: F.get("dates", F.when(k < at, k).otherwise(k + 1).cast("int"))["speed"]
        usual = (nth(F.floor((others - 1) / 2)) + nth(F.floor(others / 2))) / 2
        return F.struct(day["slot"].alias("slot"), day["speed"].alias("avg_speed"), usual.alias("usual_speed"))

    rows = days.where(others >= min_days).select("link", others.cast("long").alias("days"), F.inline(F.transform("dates", median_without)))
    return rows.select("link", "slot", "avg_speed", "usual_speed", "days", (F.col("avg_speed") < ratio * F.col("usual_speed")).alias("incident"))
