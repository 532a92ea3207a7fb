"""roadpulse: vehicle-telemetry analytics on Apache Spark.

The library turns a traffic simulator's trajectory log into a JSON message feed,
ingests that feed (batch or Structured Streaming) into a raw telemetry table and
per-link statistics, and answers analytical questions over those tables: the
least-occupied links, the fastest links, the longest routes and many related
traffic, vehicle, network and feed-quality reports.

Layout:

* ``functions``  -- column expressions (wire time, JSON messages, route formula).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``sources``    -- table readers, feed sources and sinks, storage helpers.
* ``plans``      -- the batch jobs, one function per report.
* ``streaming``  -- Structured Streaming jobs over the message feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
