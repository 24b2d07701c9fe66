"""Fixed schemas of the tables and streams; nothing is inferred."""

from pyspark.sql import types as T

REQUESTS_DDL = ("request_id BIGINT, received_ms BIGINT, api_key_sha256 STRING, "
                "forwarded_for STRING, user_agent STRING, body STRING")
EVENT_DDL = "tsclient BIGINT, tsserver BIGINT, sessid STRING, event STRING, value STRING"
TOPIC_DDL = "topic_partition INT, topic_offset BIGINT, broker_ms BIGINT, message STRING"
INVALID_LOG_DDL = "tsserver BIGINT, gateway_ip STRING, uadev STRING, error_reason STRING, raw_payload STRING"

MEASURES = [
    ("attempts", "BIGINT"), ("plays", "BIGINT"), ("active_plays", "BIGINT"), ("ended_plays", "BIGINT"),
    ("concurrent_plays", "INT"), ("unique_devices", "BIGINT"), ("total_minutes", "DOUBLE"),
    ("minutes_ended_play", "DOUBLE"), ("video_startup_time_avg_ms", "INT"),
    ("video_restart_time_avg_ms", "INT"), ("video_start_failures", "BIGINT"),
    ("video_playback_failures", "BIGINT"), ("exit_before_video_start", "BIGINT"),
    ("average_bitrate_kbps", "DOUBLE"), ("rebuffering_ratio", "FLOAT"),
    ("connection_induced_rebuffering_ratio", "FLOAT"), ("average_frame_rate", "FLOAT"),
]
MEASURE_NAMES = [name for name, _ in MEASURES]
MART_DDL = ("metric_hour TIMESTAMP, video_id STRING, video_name STRING, "
            + ", ".join(f"{n} {t}" for n, t in MEASURES))
SKETCH_DDL = "metric_hour TIMESTAMP, video_id STRING, video_name STRING, devices BINARY"
DAILY_MART_DDL = MART_DDL.replace("metric_hour TIMESTAMP", "metric_day DATE")

EVENT_COLUMNS = ["tsclient", "tsserver", "sessid", "event", "value"]
INVALID_LOG_COLUMNS = ["tsserver", "gateway_ip", "uadev", "error_reason", "raw_payload"]
REQUEST_COLUMNS = ["request_id", "received_ms", "api_key_sha256", "forwarded_for", "user_agent", "body"]
TOPIC_COLUMNS = ["topic_partition", "topic_offset", "broker_ms", "message"]
MART_COLUMNS = ["metric_hour", "video_id", "video_name"] + MEASURE_NAMES


def struct_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


TABLE_DDL = {
    "requests": REQUESTS_DDL,
    "event_log": EVENT_DDL,
    "raw_messages": TOPIC_DDL,
    "dlq_messages": TOPIC_DDL,
    "invalid_event_log": INVALID_LOG_DDL,
    "hourly_video_metrics": MART_DDL,
}
