"""Held-out accuracy of the learned models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.plans import models


@pytest.fixture
def one_day(spark, data_root, scratch):
    """A copy of the tables that holds the first run day only."""
    for name in ("raw_positions", "road_links", "sim_log"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "raw_positions":
            table = table.where(F.to_date("time") == "2025-03-03")
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_speed_forecast_beats_last_value_and_looks_ahead(spark, data_root):
    pred = models.link_speed_forecast(spark, f"{data_root}/sf0.01").toPandas()
    assert np.isfinite(pred.predicted_speed).all()
    assert pred.target_minute.max() > pred.as_of_minute.max()
    known = pred.dropna(subset=["observed_speed"])
    error = (known.predicted_speed - known.observed_speed).abs().mean()
    assert error < 0.95 * (known.last_speed - known.observed_speed).abs().mean()


def test_travel_times_beat_a_constant(spark, data_root):
    pred = models.travel_time_model(spark, f"{data_root}/sf0.01").toPandas()
    assert np.isfinite(pred.predicted_seconds).all()
    error = (pred.predicted_seconds - pred.observed_seconds).abs().mean()
    assert error < 0.6 * (pred.observed_seconds.median() - pred.observed_seconds).abs().mean()


def test_one_day_repeats_what_is_known(spark, one_day):
    pred = models.link_speed_forecast(spark, one_day).toPandas()
    assert len(pred) and (pred.predicted_speed == pred.last_speed).all()
    accuracy = models.forecast_accuracy(spark, one_day).toPandas()
    assert len(accuracy) and accuracy.model_error.isna().all() and accuracy.baseline_error.notna().all()
    times = models.travel_time_model(spark, one_day).toPandas()
    assert len(times) and (times.predicted_seconds == times.free_flow_seconds).all()
