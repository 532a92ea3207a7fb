"""Learned traffic models, trained and applied with Spark ML.

* ``link_speed_forecast``: predicts a link's mean speed over the next minutes
  from its recent minute speeds, the time of day and network attributes.
* ``travel_time_model``: predicts how long a vehicle takes to traverse a link
  from the link's length, free-flow speed, lanes, the time of day and the
  queue it meets there.

Features are built with DataFrame operations (windows over a link's minute
series, joins with the network); gradient-boosted trees train distributed. The
last run day is held out, and the reports return held-out predictions beside
the observed values, so their accuracy can be checked directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import minute_of
from roadpulse.operators.observations import observations, with_run_day
from roadpulse.plans.simlog import QUEUE_SPEED
from roadpulse.plans.vehicles import traversals_of
from roadpulse.sources import tables
from roadpulse.sources.storage import materialize, scratch_dir

FORECAST_LAGS = 3
FORECAST_HORIZONS = (1, 2, 3, 4, 5)
GBT_ITERATIONS = 30
GBT_DEPTH = 5
SEED = 7


def _regressor(features: list[str], label: str) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol=label, featuresCol="features", maxIter=GBT_ITERATIONS, maxDepth=GBT_DEPTH, seed=SEED)
    return Pipeline(stages=[assembler, gbt])


def _held_out(examples: DataFrame, features: list[str], label: str) -> DataFrame:
    """The rows of the last run day with a ``prediction`` of ``label``, learned from
    the earlier days; 0 if these have no example. Examples are written once below the
    session's checkpoint folder, as the trainer makes one pass per tree."""
    examples = materialize(examples, scratch_dir(examples.sparkSession, "model_examples"))
    last = examples.agg(F.max("run_day")).first()[0]
    test = examples.where(F.col("run_day") == F.lit(last))
    train = examples.where((F.col("run_day") < F.lit(last)) & F.col(label).isNotNull())
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(0.0))
    return _regressor(features, label).fit(train).transform(test)


def minute_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Mean observed speed per (run day, link, minute) with network attributes."""
    obs = with_run_day(observations(tables.raw_positions(spark, root), ["link", "time", "speed"]))
    per = obs.groupBy("run_day", "link", minute_of("time").alias("minute")).agg(
        F.avg(F.col("speed").cast("double")).alias("speed"),
        F.count(F.lit(1)).alias("samples"),
    ).where(F.col("speed").isNotNull())
    network = tables.road_links(spark, root).select(
        F.col("link_id").alias("link"), "length", "free_flow_speed", "lanes", "signal_group"
    )
    return per.join(network, "link")


def forecast_features(speeds: DataFrame, horizons=FORECAST_HORIZONS, lags: int = FORECAST_LAGS) -> DataFrame:
    """Lagged speeds of the link's previous observed minutes, and the change of speed
    until each of the minutes ahead (null where nothing was observed then)."""
    w = Window.partitionBy("run_day", "link").orderBy("minute")
    # A minute without enough history repeats the latest known speed.
    cols = {f"lag_{i}": F.coalesce(F.lag("speed", i).over(w), F.col("speed")) for i in range(1, lags + 1)}
    ahead = F.explode(F.array(*[F.lit(h) for h in horizons]))
    feats = speeds.withColumns(cols).withColumns({"minute_of_day": F.hour("minute") * 60 + F.minute("minute"), "horizon_minutes": ahead})
    feats = feats.withColumn("target_minute", F.timestamp_add("MINUTE", F.col("horizon_minutes"), F.col("minute")))
    future = speeds.select("run_day", "link", F.col("minute").alias("target_minute"), F.col("speed").alias("target_speed"))
    return feats.join(future, ["run_day", "link", "target_minute"], "left").withColumn("change", F.col("target_speed") - F.col("speed"))


def link_speed_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed of every link 1 to 5 minutes ahead, as forecast in each minute of the
    last run day; ``observed_speed`` is null for minutes without observations, such as
    those after the last one. Without an earlier day to learn from, the last speed is
    repeated."""
    features = [f"lag_{i}" for i in range(1, FORECAST_LAGS + 1)] + [
        "speed",
        "samples",
        "minute_of_day",
        "horizon_minutes",
        "length",
        "free_flow_speed",
        "lanes",
        "signal_group",
    ]
    pred = _held_out(forecast_features(minute_speeds(spark, root)), features, "change")
    return pred.select(
        "run_day",
        "link",
        F.col("minute").alias("as_of_minute"),
        "horizon_minutes",
        "target_minute",
        F.greatest(F.col("speed") + F.col("prediction"), F.lit(0.0)).alias("predicted_speed"),
        F.col("target_speed").alias("observed_speed"),
        F.col("speed").alias("last_speed"),
    )


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of ``link_speed_forecast`` per horizon and link, beside that of
    repeating the last speed. The model's error is null if there is one run day only."""
    days = observations(tables.raw_positions(spark, root), ["name", "time", "link"]).join(
        tables.road_links(spark, root).select(F.col("link_id").alias("link")), "link", "left_semi"
    )
    first, last = days.agg(F.min(F.to_date("time")), F.max(F.to_date("time"))).first()
    cases = link_speed_forecast(spark, root).where(F.col("observed_speed").isNotNull() & (F.col("run_day") == F.lit(last)))
    error = F.avg(F.abs(F.col("predicted_speed") - F.col("observed_speed")))
    return cases.groupBy(F.col("horizon_minutes").alias("horizon"), "link").agg(
        F.count(F.lit(1)).alias("forecasts"),
        (error if first != last else F.lit(None).cast("double")).alias("model_error"),
        F.avg(F.abs(F.col("last_speed") - F.col("observed_speed"))).alias("baseline_error"),
    )


def traversal_examples(spark: SparkSession, root: str) -> DataFrame:
    """Observed link traversals (visits with two or more observations) with link
    attributes, hour of day and the queue at entry: how many vehicles were seen on the
    link in the minute before, and which share of them queued. The link's queued share
    over the whole simulator log stands for what is usual there."""
    obs = with_run_day(observations(tables.raw_positions(spark, root), ["name", "time", "link", "speed"]))
    visits = traversals_of(obs).where(F.col("observations") >= 2)
    network = tables.road_links(spark, root).select(
        F.col("link_id").alias("link"), "length", "free_flow_speed", "lanes", "signal_group"
    )
    queued = lambda speed: F.avg((F.col(speed) < QUEUE_SPEED).cast("double"))
    usual = tables.sim_log(spark, root).where(F.col("t") % 5 == 0).groupBy("link").agg(queued("v").alias("usual_share"))
    after = F.timestamp_add("MINUTE", F.lit(1), minute_of("time")).alias("entry_minute")
    queue = obs.groupBy("run_day", "link", after).agg(queued("speed").alias("queued_share"), F.count(F.lit(1)).alias("seen"))
    return (
        visits.join(network, "link")
        .join(usual, "link", "left")
        .withColumn("entry_minute", minute_of("entry_time"))
        .join(queue, ["run_day", "link", "entry_minute"], "left")
        .fillna(0, ["usual_share", "queued_share", "seen"])
        .withColumn("hour", F.hour("entry_time") + F.minute("entry_time") / 60.0)
        .withColumn("free_flow_seconds", F.col("length") / F.col("free_flow_speed"))
        .withColumn("delay", F.col("seconds") - F.col("free_flow_seconds"))
    )


def travel_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted and observed traversal seconds per visit of the last run day. Without
    an earlier day to learn from, the free-flow time is predicted."""
    features = ["length", "free_flow_speed", "lanes", "signal_group", "hour", "queued_share", "seen", "usual_share"]
    pred = _held_out(traversal_examples(spark, root), features, "delay")
    return pred.select(
        "run_day",
        "name",
        "first_seq",
        "link",
        "entry_time",
        F.greatest(F.col("free_flow_seconds") + F.col("prediction"), F.lit(0.0)).alias("predicted_seconds"),
        F.col("seconds").cast("double").alias("observed_seconds"),
        "free_flow_seconds",
    )
