"""Catalog of the reports this library builds, by name.

Every entry is a function ``(spark, data_folder) -> DataFrame`` reading the
stored tables below ``data_folder`` (``<name>.parquet`` per table). The command
line runs any of them::

    python -m roadpulse <report> <data_folder> [--out <folder>] [--show N]
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans import feed, ingest, models, network, planning, questions, raw, simlog, situations, stats, summaries, vehicles
from roadpulse.streaming import jobs as stream_jobs

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "traffic_report": questions.traffic_report,
    "least_occupied_links": questions.least_occupied_links,
    "fastest_links": questions.fastest_links,
    "longest_routes": questions.longest_routes,
    "link_totals": questions.link_totals,
    "link_mean_speeds": questions.link_mean_speeds,
    "route_distances": questions.route_distances,
    "top_longest_routes": questions.top_longest_routes,
    "prepare_feed": feed.prepare_feed,
    "log_to_raw": feed.log_to_raw,
    "encode_positions": feed.encode_positions,
    "ingest_feed": ingest.ingest_feed,
    "feed_link_stats": ingest.feed_link_stats,
    "feed_epoch": ingest.feed_epoch,
    "feed_rejects": ingest.feed_rejects,
    "tap_feed": ingest.tap_feed,
    "feed_offset_audit": ingest.feed_offset_audit,
    "feed_duplicate_report": ingest.feed_duplicate_report,
    "feed_arrival_lag": ingest.feed_arrival_lag,
    "replay_feed_by_tick": ingest.replay_feed_by_tick,
    "merged_link_stats": stats.merged_link_stats,
    "upsert_link_stats": stats.upsert_link_stats,
    "link_stats_time_profile": stats.link_stats_time_profile,
    "dedupe_raw_positions": raw.dedupe_raw_positions,
    "link_occupancy_by_minute": raw.link_occupancy_by_minute,
    "daily_link_summary": raw.daily_link_summary,
    "link_spacing_stats": raw.link_spacing_stats,
    "link_speed_percentiles": raw.link_speed_percentiles,
    "approx_link_speed_quantiles": raw.approx_link_speed_quantiles,
    "approx_vehicles_per_link": raw.approx_vehicles_per_link,
    "unknown_links": raw.unknown_links,
    "links_never_observed": raw.links_never_observed,
    "link_congestion_index": raw.link_congestion_index,
    "congested_link_minutes": raw.congested_link_minutes,
    "network_load_rollup": raw.network_load_rollup,
    "signal_group_speed_by_minute": raw.signal_group_speed_by_minute,
    "vehicle_trips": vehicles.vehicle_trips,
    "od_matrix": vehicles.od_matrix,
    "vehicle_speed_summary": vehicles.vehicle_speed_summary,
    "vehicle_accelerations": vehicles.vehicle_accelerations,
    "harsh_braking_events": vehicles.harsh_braking_events,
    "link_traversals": vehicles.link_traversals,
    "link_mean_travel_time": vehicles.link_mean_travel_time,
    "vehicle_state_at_ticks": vehicles.vehicle_state_at_ticks,
    "longest_routes_by_length": vehicles.longest_routes_by_length,
    "log_quality_report": simlog.log_quality_report,
    "trip_completion": simlog.trip_completion,
    "link_density_flow": simlog.link_density_flow,
    "queue_length_by_tick": simlog.queue_length_by_tick,
    "platoon_weighted_occupancy": simlog.platoon_weighted_occupancy,
    "link_entry_flow": simlog.link_entry_flow,
    "top_links_by_observations": simlog.top_links_by_observations,
    "approx_top_links": simlog.approx_top_links,
    "turning_movements": simlog.turning_movements,
    "vehicle_link_sequence": simlog.vehicle_link_sequence,
    "stopped_intervals": simlog.stopped_intervals,
    "free_flow_shortest_times": network.free_flow_shortest_times,
    "network_components": network.network_components,
    "observed_shortest_times": network.observed_shortest_times,
    "route_gap_fill": network.route_gap_fill,
    "approx_vehicles_per_minute": stream_jobs.approx_vehicles_per_minute,
    "ingest_feed_stream": stream_jobs.ingest_feed_stream,
    "stream_link_minute_stats": stream_jobs.stream_link_minute_stats,
    "stream_dedup_feed": stream_jobs.stream_dedup_feed,
    "stream_vehicle_sessions": stream_jobs.stream_vehicle_sessions,
    "stream_latest_vehicle_state": stream_jobs.stream_latest_vehicle_state,
    "stream_running_link_totals": stream_jobs.stream_running_link_totals,
    "stream_slow_link_alerts": stream_jobs.stream_slow_link_alerts,
    "stream_feed_monitor": stream_jobs.stream_feed_monitor,
    "link_speed_forecast": models.link_speed_forecast,
    "travel_time_model": models.travel_time_model,
    "feed_traffic_report": questions.feed_traffic_report,
    "junction_delays": vehicles.junction_delays,
    "link_queue_spillback": simlog.link_queue_spillback,
    "run_scorecard": simlog.run_scorecard,
    "ingest_batch_metrics": stream_jobs.ingest_batch_metrics,
    "stream_link_travel_times": stream_jobs.stream_link_travel_times,
    "forecast_accuracy": models.forecast_accuracy,
    "traffic_jams": situations.traffic_jams,
    "blocked_stops": situations.blocked_stops,
    "braking_situations": situations.braking_situations,
    "arrival_forecast": network.arrival_forecast,
    "rolling_speed_percentiles": summaries.rolling_speed_percentiles,
    "queue_bottlenecks": situations.queue_bottlenecks,
    "link_incidents": situations.link_incidents,
    "simulator_demand": planning.simulator_demand,
    "signal_plan": planning.signal_plan,
}
