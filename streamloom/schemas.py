"""The record shapes every source produces."""

from pyspark.sql import types as T

# A record of a message topic, in the shape of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# An event landed by a log agent.  ``endpoint`` and ``ingest_ts`` keep origin
# and arrival time so that a replay gives the same answer as the live run.
EVENT_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# An event as it sits in a landing folder, with the file that carried it.
LANDED_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("spool_file", T.StringType()),
])

# One row of a landing folder's file manifest.
SPOOL_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

# One observed write to a followed log file.
LOG_APPEND_SCHEMA = T.StructType([
    T.StructField("append_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("written_at", T.TimestampType()),
])

# One position commit of a consumer group.
GROUP_COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

TOPIC_REGISTRY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("value_format", T.StringType()),
    T.StructField("key_format", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("retention_hours", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

ENDPOINT_REGISTRY_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("interval_s", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

TABLE_SCHEMAS = {
    "topic_log": TOPIC_SCHEMA,
    "agent_events": LANDED_EVENT_SCHEMA,
    "spool_files": SPOOL_FILE_SCHEMA,
    "log_appends": LOG_APPEND_SCHEMA,
    "group_commits": GROUP_COMMIT_SCHEMA,
    "topic_registry": TOPIC_REGISTRY_SCHEMA,
    "endpoint_registry": ENDPOINT_REGISTRY_SCHEMA,
}
