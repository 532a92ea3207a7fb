"""Stored daily summaries of link speeds, and percentiles over ranges of days.

A summary is a quantile sketch of one link's speeds on one day. Sketches merge, so any
range of days is answered from one small row per link and day, and a new day is added
from its own raw rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.observations import observations, with_run_day
from roadpulse.sources import tables
from roadpulse.sources.storage import scratch_dir

# Size of a sketch: with 2,048 the rank error stays near 0.1 %, merged or not.
SKETCH_SIZE = 2048


def store_speed_summaries(raw: DataFrame, table: str) -> None:
    """Write one summary per link and day for the days in ``raw``, which must hold all
    rows of these days. Days stored before are replaced, all others are left alone."""
    obs = with_run_day(observations(raw, ["link", "time", "speed"]))
    found = obs.groupBy("run_day", "link").agg(F.count("speed").alias("speed_n"), F.kll_sketch_agg_float("speed", SKETCH_SIZE).alias("speeds"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(table)


def speed_percentiles(summaries: DataFrame, days: int = 3) -> DataFrame:
    """Median and 85th-percentile speed per link over the last ``days`` days, for every
    day with a summary of that link. Each is a speed that was observed."""
    spread = summaries.select("link", "speed_n", "speeds", "run_day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    ranges = spread.groupBy("link", F.date_add("run_day", F.col("later")).alias("run_day")).agg(
        F.sum("speed_n").alias("speed_n"),
        F.kll_merge_agg_float(F.when(F.col("speed_n") > 0, F.col("speeds")), SKETCH_SIZE).alias("speeds"),
        F.bool_or(F.col("later") == 0).alias("observed"),
    )
    at = lambda p: F.when(F.col("speed_n") > 0, F.kll_sketch_get_quantile_float("speeds", F.lit(p)))
    return ranges.where("observed").select("link", "run_day", "speed_n", at(0.5).alias("p50"), at(0.85).alias("p85"))


def rolling_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries of the raw telemetry, then answer from them."""
    table = f"{scratch_dir(spark, 'speed_summaries')}/table"
    store_speed_summaries(tables.raw_positions(spark, root), table)
    return speed_percentiles(spark.read.parquet(table))
