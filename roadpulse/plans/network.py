"""Road-network reports: shortest travel times, connectivity, gap filling.

All of them run the iterative shortest-path search of
``roadpulse.operators.graph`` on the road links (a fixed-size network). Observed
speeds come from the telemetry by partial aggregation per (run day, link).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.graph import all_pairs, shortest_paths
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.observations import observations, step_rows, with_run_day
from roadpulse.operators.sequences import change_points, minute_bucket
from roadpulse.sources import tables
from roadpulse.sources.storage import materialize, scratch_dir


def free_flow_shortest_times(spark: SparkSession, root: str) -> DataFrame:
    """Shortest free-flow travel time (length / free-flow speed) between every
    ordered pair of distinct nodes with a path."""
    links = tables.road_links(spark, root)
    edges = links.select(
        F.col("from_node").alias("src"), F.col("to_node").alias("dst"), (F.col("length") / F.col("free_flow_speed")).alias("w")
    )
    best = all_pairs(edges)
    return best.select(F.col("origin").alias("from_node"), F.col("node").alias("to_node"), F.col("dist").alias("seconds"))


def network_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected components: two nodes share one when each reaches the
    other. A component is named by its smallest node."""
    links = tables.road_links(spark, root)
    edges = links.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"), F.lit(1.0).alias("w"))
    reach = shortest_paths(edges).select("origin", "node")
    mutual = reach.alias("a").join(
        reach.alias("b"), (F.col("a.origin") == F.col("b.node")) & (F.col("a.node") == F.col("b.origin"))
    ).select(F.col("a.origin").alias("node"), F.col("a.node").alias("other"))
    nodes = links.select(F.col("from_node").alias("node")).union(links.select(F.col("to_node").alias("node"))).distinct()
    members = nodes.select("node", F.col("node").alias("other")).unionByName(mutual).distinct()
    return members.groupBy("node").agg(
        F.min("other").alias("component"),
        F.count(F.lit(1)).alias("size"),
    )


def observed_shortest_times(spark: SparkSession, root: str) -> DataFrame:
    """Per run day, shortest travel times between boundary nodes (nodes with one
    outgoing link), weighting each link by length over that day's mean observed
    speed when positive, else over its free-flow speed."""
    obs = with_run_day(observations(tables.raw_positions(spark, root), ["link", "time", "speed"]))
    links = tables.road_links(spark, root)
    speeds = obs.groupBy("run_day", "link").agg(F.avg(F.col("speed").cast("double")).alias("obs_speed"))
    # The run days, one per daily run, as a scalar array; every day gets its own
    # copy of the network by exploding that array against the links.
    run_days = obs.agg(F.array_sort(F.collect_set("run_day"))).scalar()
    day_links = links.withColumn("run_day", F.explode(run_days))
    weighted = day_links.join(speeds.withColumnRenamed("link", "link_id"), ["run_day", "link_id"], "left")
    speed = F.when(F.col("obs_speed") > 0, F.col("obs_speed")).otherwise(F.col("free_flow_speed"))
    edges = weighted.select(
        "run_day", F.col("from_node").alias("src"), F.col("to_node").alias("dst"), (F.col("length") / speed).alias("w")
    )
    out_deg = links.groupBy("from_node").agg(F.count(F.lit(1)).alias("deg"))
    boundary = out_deg.where(F.col("deg") == 1).select(F.col("from_node").alias("origin"))
    day_origins = boundary.withColumn("run_day", F.explode(run_days))
    best = all_pairs(edges, ["run_day"], day_origins)
    best = best.join(boundary.withColumnRenamed("origin", "node"), "node", "left_semi")
    return best.select("run_day", F.col("origin").alias("from_node"), F.col("node").alias("to_node"), F.col("dist").alias("seconds"))


def gap_fill_of(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Per vehicle ``(run_day, name)``: consecutive distinct observed links that
    are not adjacent in the network (unknown links ignored), their number and
    the summed length of the shortest directed path between them. Paths are searched
    only from nodes at which a gap begins."""
    moves = change_points(obs, ["run_day", "name"], ["time", "seq"], minute_bucket("time"), "link", "from_")
    pairs = moves.select("run_day", "name", F.col("from_link").alias("link"), F.col("link").alias("next_link"))
    ends = links.select(F.col("link_id").alias("link"), F.col("to_node").alias("a_to"))
    starts = links.select(F.col("link_id").alias("next_link"), F.col("from_node").alias("b_from"))
    gaps = pairs.join(ends, "link").join(starts, "next_link").where(F.col("a_to") != F.col("b_from"))
    edges = links.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"), F.col("length").alias("w"))
    gaps = materialize(gaps.select("run_day", "name", "a_to", "b_from"), scratch_dir(obs.sparkSession, "route_gaps"))
    dist = all_pairs(edges, origins=gaps.select(F.col("a_to").alias("origin"))).select(F.col("origin").alias("a_to"), F.col("node").alias("b_from"), F.col("dist"))
    filled = gaps.join(dist, ["a_to", "b_from"], "left")
    return filled.groupBy("run_day", "name").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.when(F.count_if(F.col("dist").isNull()) == 0, F.sum("dist")).alias("filled_length"),
    )


def route_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Length of the links each vehicle must have crossed unobserved between
    consecutive observed links, by shortest network path."""
    obs = with_run_day(observations(tables.raw_positions(spark, root), ["name", "time", "link"]))
    return gap_fill_of(obs, tables.road_links(spark, root))


def arrival_forecast(spark: SparkSession, root: str, every: int = 300) -> DataFrame:
    """Expected and actual arrival of every vehicle on the road, every ``every`` seconds.

    At each of these marks the network is weighted with the speeds since the one before,
    and searched backwards from the destinations in use. Nothing after a mark enters its
    forecast."""
    links = tables.road_links(spark, root)
    network = broadcast_if_small(links.select(F.col("link_id").alias("link"), "from_node", "to_node", "length", "free_flow_speed"))
    log = tables.sim_log(spark, root)
    steps = step_rows(log.select("name", "t", "link", "dest", "x", "v")).withColumn("mark", (F.ceil(F.col("t") / every) * every).cast("long"))
    steps = materialize(steps.where("t > 0").join(network.select("link"), "link", "left_semi"), scratch_dir(spark, "arrival_steps"))
    asked = steps.where(F.col("t") == F.col("mark")).drop("t", "v")

    observed = steps.groupBy("mark", "link").agg(F.avg("v").alias("v"))
    # One mark per ``every`` seconds of the run.
    marks = F.explode(asked.agg(F.array_sort(F.collect_set("mark"))).scalar()).alias("mark")
    speed = F.when(F.col("v") > 0, F.col("v")).otherwise(F.col("free_flow_speed"))
    snapshot = network.select("*", marks).join(observed, ["mark", "link"], "left").withColumn("speed", speed)
    snapshot = materialize(snapshot, scratch_dir(spark, "arrival_speeds"))
    backwards = snapshot.select("mark", F.col("to_node").alias("src"), F.col("from_node").alias("dst"), (F.col("length") / F.col("speed")).alias("w"))
    ways = shortest_paths(backwards, ["mark"], asked.select("mark", F.col("dest").alias("origin")).distinct())
    ways = ways.select("mark", F.col("origin").alias("dest"), F.col("node").alias("to_node"), F.col("dist"))

    # The next arrival after each mark, from the first one within each interval.
    ends = log.where(F.col("link") == "trip_end").withColumn("mark", ((F.ceil(F.col("t") / every) - 1) * every).cast("long"))
    ends = ends.groupBy("name", "mark").agg(F.min("t").alias("end_t")).withColumn("asked", F.lit(None).cast(asked.select(F.struct("*")).schema[0].dataType))
    both = asked.select("name", "mark", F.lit(None).cast("long").alias("end_t"), F.struct("*").alias("asked")).unionByName(ends)
    later = Window.partitionBy("name").orderBy(F.desc("mark")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = both.withColumn("end_t", F.min("end_t").over(later)).where("asked is not null").select("asked.*", "end_t")

    rows = rows.join(broadcast_if_small(snapshot.select("mark", "link", "to_node", "length", "speed")), ["mark", "link"]).join(ways, ["mark", "dest", "to_node"], "left")
    rest = F.when(F.col("dest") == F.col("to_node"), F.lit(0.0)).otherwise(F.col("dist"))
    on_link = F.when(F.col("x").isNotNull(), F.greatest(F.col("length") - F.col("x"), F.lit(0.0))) / F.col("speed")
    return rows.select("mark", "name", "link", (on_link + rest).alias("eta_seconds"), (F.col("end_t") - F.col("mark")).alias("actual_seconds"))
