"""Explicit schemas of the stored tables and the wire message.

Reading with a declared schema avoids inference passes over large folders and
fixes the column types every job expects.
"""

from pyspark.sql import types as T

# Directed road links of the network.
ROAD_LINKS = T.StructType(
    [
        T.StructField("link_id", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

# Simulator trajectory log: one row per vehicle platoon per simulation step.
SIM_LOG = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# Trajectory logs of many simulator runs.
RUN_LOG = T.StructType([T.StructField("run", T.LongType()), *SIM_LOG.fields])

# Captured message topic, as a stream source delivers it.
FEED_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Stored decoded messages.
RAW_POSITIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("spacing", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)

# Raw rows stored by ingest also know how their message arrived.
STORED_RAW = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *RAW_POSITIONS.fields,
    ]
)

# Stored per-batch link statistics.
LINK_STATS = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
    ]
)

# The eight fields of a feed message, in wire order.
MESSAGE_STRING_FIELDS = ("name", "origin", "destination", "time", "link")
MESSAGE_NUMBER_FIELDS = ("position", "spacing", "speed")
MESSAGE_FIELDS = MESSAGE_STRING_FIELDS + MESSAGE_NUMBER_FIELDS

# Columns of an ingested telemetry row (the raw table written by ingest).
INGESTED_ROW = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("spacing", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)

TABLE_SCHEMAS = {
    "road_links": ROAD_LINKS,
    "sim_log": SIM_LOG,
    "run_log": RUN_LOG,
    "feed_records": FEED_RECORDS,
    "raw_positions": RAW_POSITIONS,
    "link_stats": LINK_STATS,
}
