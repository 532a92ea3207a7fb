"""Approximate reports against their exact counterparts."""

from pyspark.sql import functions as F

from roadpulse.operators.observations import observations, with_run_day
from roadpulse.plans import raw, simlog
from roadpulse.sources import tables


def test_vehicles_per_link_within_5_percent(spark, data_root):
    root = f"{data_root}/odd"
    exact = with_run_day(observations(tables.raw_positions(spark, root))).groupBy("link").agg(
        F.count_distinct("run_day", "name").alias("exact")
    )
    got = raw.approx_vehicles_per_link(spark, root).join(exact, "link").collect()
    assert got and all(abs(r.vehicles_estimate - r.exact) <= 0.05 * r.exact for r in got)


def test_speed_quantiles_rank_error(spark, data_root):
    root = f"{data_root}/odd"
    obs = observations(tables.raw_positions(spark, root)).select("link", "speed").toPandas()
    got = raw.approx_link_speed_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        speeds = obs[(obs.link == r.link) & obs.speed.notna()].speed.to_numpy()
        assert r.speed_n == len(speeds)
        for p, v in ((0.5, r.p50), (0.85, r.p85)):
            if len(speeds) == 0:
                assert v is None or v != v
                continue
            assert (speeds <= v).sum() >= (p - 0.01) * len(speeds)
            assert (speeds < v).sum() <= (p + 0.01) * len(speeds)


def test_top_links_shares(spark, data_root):
    root = f"{data_root}/odd"
    got = {r.link: r.share_estimate for r in simlog.approx_top_links(spark, root).collect()}
    steps = simlog._steps(spark, root).groupBy("link").count().toPandas()
    share = dict(zip(steps.link, steps["count"] / steps["count"].sum()))
    assert {k for k, s in share.items() if s >= 0.02} <= set(got)
    assert all(share[k] >= 0.015 and abs(share[k] - v) <= 0.002 for k, v in got.items())
