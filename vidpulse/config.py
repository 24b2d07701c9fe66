"""Session settings and shared constants."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# SHA-256 (lower-case hex) of the gateway's live API key; only requests presenting it are admitted.
LIVE_KEY_DIGEST = "296cda6bbbb41f03e9a0ce5d55228da5244d2026786a31a223b9a55f96fecf04"

# Event names and their roles in the session model.
TITLE_EVENT = "video_name"
DEVICE_EVENT = "uadev"
CLIENT_IP_EVENT = "geoip"
PLAYING_EVENT = "playing"
BUFFERING_EVENT = "buffering"
SEEK_EVENT = "seek"
PAUSE_EVENT = "pause"
ENDED_EVENT = "ended"
ERROR_EVENT = "error"
BITRATE_EVENT = "bitrate"
FRAMERATE_EVENT = "framerate"
TERMINAL_EVENTS = (ENDED_EVENT, ERROR_EVENT)
# Events that set the playback state of the interval they open.
STATE_EVENTS = (TITLE_EVENT, PLAYING_EVENT, BUFFERING_EVENT, SEEK_EVENT, PAUSE_EVENT, ENDED_EVENT, ERROR_EVENT)

# Dead-letter envelope written by the gateway for a rejected request.
MALFORMED_SESSID = "MALFORMED_JSON_ERROR"
MALFORMED_EVENT = "MALFORMED"
GATEWAY_IP_PLACEHOLDER = "API_INTERNAL_GATEWAY"
UADEV_PLACEHOLDER = "DLQ_ERROR_AGENT"

# Validation reasons, in the order they are checked.
REASON_MALFORMED_JSON = "MALFORMED_JSON"
REASON_EMPTY_BATCH = "EMPTY_BATCH"
REASON_INVALID_TSCLIENT = "INVALID_TSCLIENT"
REASON_MISSING_SESSID = "MISSING_SESSID"
REASON_MISSING_EVENT = "MISSING_EVENT"
REASON_MISSING_VALUE = "MISSING_VALUE"

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Longest interval one event may open in a session timeline.
MAX_INTERVAL_MS = 1_800_000
# Events whose client clock is further than this from the server clock stay out of sessions.
MAX_CLOCK_SKEW_MS = 7 * DAY_MS
# Client times beyond this magnitude cannot be represented as timestamps and are ignored by
# the session model (they are always far from any real server time anyway).
MAX_ABS_TS_MS = 9_000_000_000_000_000

EVENT_LOG_RETENTION_DAYS = 7
INVALID_LOG_RETENTION_DAYS = 3

# Settings every session of this package needs; set at run time on an existing session.
REQUIRED_CONF = {
    # JSON objects with a repeated key keep the last value, as the gateway's decoder does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the transforms rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "vidpulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Keyed streaming state (the session registry) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session without one gets
    a fresh folder of its own; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="vidpulse-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    token = f"{name}-{os.getpid()}-{next(_RUN_COUNTER)}-{os.urandom(4).hex()}"
    return f"{base}/runs/{token}"


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_RUN_COUNTER = _counter()
