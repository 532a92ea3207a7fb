"""Reports that turn observed traffic into input for the next simulation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.simlog import all_runs
from roadpulse.sources import tables

# Seconds in one window of the simulator's demand table.
DEMAND_WINDOW = 30
# Green seconds that a signal's cycle has for each of its groups.
GREEN_PER_GROUP = 20.0


def _earliest(col: str) -> Column:
    """The value of ``col`` in the earliest row that has one."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct("t", col)))[col]


def simulator_demand(spark: SparkSession, root: str, window: int = DEMAND_WINDOW) -> DataFrame:
    """Vehicles a second that set out from each origin to each destination, per window
    of ``window`` seconds: the simulator's demand table, rebuilt from the single log
    (``run`` is null) and the logs of all runs.

    A vehicle departs at its first row, waiting included, with the platoon size it has
    there. Its origin and destination come from the first rows that name them."""
    vehicles = all_runs(spark, root).groupBy("run", "name").agg(
        F.min("t").alias("departure"), F.min(F.struct("t", "dn"))["dn"].alias("size"), _earliest("orig").alias("orig"), _earliest("dest").alias("dest")
    )
    start = (F.floor(F.col("departure") / window) * window).alias("start_t")
    demand = vehicles.groupBy("run", "orig", "dest", start).agg(F.sum("size").alias("vehicles"))
    return demand.select("run", "orig", "dest", "start_t", (F.col("start_t") + window).alias("end_t"), "vehicles", (F.col("vehicles") / window).alias("demand"))


def signal_plan(spark: SparkSession, root: str, green: float = GREEN_PER_GROUP) -> DataFrame:
    """Green seconds for every group of every signal, in proportion to the busiest lane
    that each group serves. A signal is a node into which links of several groups lead;
    its cycle, ``green`` seconds for each group, stays as it is."""
    seen = tables.sim_log(spark, root).where("link is not null").groupBy("link").agg(F.count_distinct("name").alias("vehicles"))
    links = tables.road_links(spark, root).select(F.col("link_id").alias("link"), F.col("to_node").alias("junction"), "signal_group", "lanes")
    used = links.join(seen, "link", "left").fillna(0, ["vehicles"])
    groups = used.groupBy("junction", "signal_group").agg(F.sum("vehicles").alias("vehicles"), F.max(F.col("vehicles") / F.col("lanes")).alias("load"))
    signals = groups.groupBy("junction").agg(F.count(F.lit(1)).alias("groups"), F.sum("load").alias("loads")).where("groups > 1")
    share = F.when(F.col("loads") > 0, F.col("load") / F.col("loads")).otherwise(1 / F.col("groups"))
    return groups.join(signals, "junction").select("junction", "signal_group", "vehicles", "load", (green * F.col("groups") * share).alias("green_seconds"))
