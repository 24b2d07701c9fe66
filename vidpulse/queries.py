"""Named queries over a folder of landed tables; each takes ``(spark, folder)``.

``folder`` holds one Parquet file per table (``requests.parquet``, ``event_log.parquet``,
...). Jobs that store tables write them in a fresh run folder under the session's
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.operators import decode, ingest, reach, reports, viewing
from vidpulse.operators import metrics as M
from vidpulse.operators import sessions as S
from vidpulse.operators.sessions import SessionModel
from vidpulse.plans import jobs, storage, upkeep
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS, REQUEST_COLUMNS
from vidpulse.sources.tables import read_table, stream_table
from vidpulse.sources.topics import distinct_records
from vidpulse.streaming import audience, common, visits
from vidpulse.streaming import jobs as SJ

NOW_MS = 1_779_062_400_000  # 2026-05-18 00:00 UTC, end of the landed period
RANGE_FROM_MS = 1_778_457_600_000  # 2026-05-11 00:00 UTC
RANGE_TO_MS = 1_778_544_000_000  # 2026-05-12 00:00 UTC
ERASED_ADDRESSES = ("198.51.100.77", "203.0.113.10", "192.0.2.25")
# A deployment with a second API key and two players that name their events differently.
DEPLOYMENT_KEYS = (C.LIVE_KEY_DIGEST, "d05687a989ab82a0efc8c05d4ddf760f8240a9a58dbbc6017cbd40fa93747820")
DEPLOYMENT_ROLES = {name: name for name in (*C.STATE_EVENTS, C.DEVICE_EVENT, C.BITRATE_EVENT, C.FRAMERATE_EVENT)} | {
    "Playing": C.PLAYING_EVENT, "PAUSE": C.PAUSE_EVENT}


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    C.prepare_session(spark)
    return read_table(spark, folder, name)


def _hour(col: str = "period_ms"):
    return TP.ts_of(F.col(col)).alias("metric_hour")


# ---------------------------------------------------------------- requests

def request_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed requests with the declared schema, unchanged."""
    return _t(spark, folder, "requests").select(*REQUEST_COLUMNS)


def admit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests presenting the live key."""
    return ingest.admitted(_t(spark, folder, "requests")).select(*REQUEST_COLUMNS)


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing reason per admitted request."""
    return ingest.request_validation(_t(spark, folder, "requests"))


def parse_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every syntactically acceptable body."""
    return ingest.parse_request_bodies(_t(spark, folder, "requests"))


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ingestion job; writes both logs and returns the accepted events."""
    rs = jobs.run_space(spark, "ingest")
    ev, inv = rs.table("event_log"), rs.table("invalid_event_log")
    storage.create_event_log(spark, ev)
    storage.create_invalid_log(spark, inv)
    return jobs.ingest_job(_t(spark, folder, "requests"), ev, inv, rs.path("validated"))


def ingest_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion as a checkpointed stream over the landed request files."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "ingest_stream")
    tables = SJ.create_ingest_tables(spark, rs.database)
    src = stream_table(spark, folder, "requests")
    common.run_until_idle(SJ.start_ingest(src, tables, rs.path("checkpoint")))
    return common.read_output(spark, tables.accepted)


def route_requests_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and dead-letter topic messages of admitted requests, published per topic."""
    rs = jobs.run_space(spark, "route")
    return jobs.route_job(_t(spark, folder, "requests"), rs.path("outbox"), rs.path("topics"), rs.table("published"))


def dead_letters_from_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnostic dead letters of rejected requests, appended to a dead-letter log."""
    rs = jobs.run_space(spark, "dead_letters")
    inv = storage.create_invalid_log(spark, rs.table("invalid_event_log"))
    return jobs.dead_letter_job(_t(spark, folder, "requests"), inv, rs.path("letters"))


def request_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The gateway's answer per request: 401 for a bad key, else 202 with its event count."""
    return ingest.request_receipts(_t(spark, folder, "requests"))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every request accounted for: unauthorized, accepted with its events, or rejected."""
    return ingest.ingest_reconciliation(_t(spark, folder, "requests"))


def client_ip_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted and rejected requests per client IP, with first and last arrival."""
    return ingest.client_ip_volume(_t(spark, folder, "requests"))


def gateway_load_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, admissions, rejections, events and body bytes per minute of arrival."""
    return ingest.gateway_load_per_minute(_t(spark, folder, "requests"))


def daily_api_key_usage(spark: SparkSession, folder: str, keys: tuple[str, ...] = DEPLOYMENT_KEYS) -> DataFrame:
    """Per day and presented API key, its accepted, rejected or refused traffic and the clients that use it."""
    return ingest.daily_api_key_usage(_t(spark, folder, "requests"), keys)


def session_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest arrival and event count per session over accepted requests."""
    return ingest.session_last_seen(_t(spark, folder, "requests"))


def request_session_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest arrival and request count per first-item session of accepted requests."""
    return ingest.request_session_last_seen(_t(spark, folder, "requests"))


def stream_session_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Session registry kept by a stateful stream over the landed request files."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "registry")
    table = rs.table("session_registry")
    src = stream_table(spark, folder, "requests")
    common.run_until_idle(SJ.start_session_registry(src, table, rs.path("checkpoint")))
    return SJ.current_registry(spark, table)


def stream_session_visits(spark: SparkSession, folder: str, idle_ms: int = visits.IDLE_MS) -> DataFrame:
    """Finished visits of each session, kept by a stream over the landed request files whose state holds open visits only."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "visits")
    tables = visits.create_visit_tables(spark, rs.database)
    common.run_until_idle(visits.start_visits(stream_table(spark, folder, "requests"), tables, rs.path("checkpoint"), rs.path("parts"), idle_ms))
    return visits.closed_visits(spark.table(tables.closed))


def active_sessions(spark: SparkSession, folder: str, now_ms: int = NOW_MS, window_ms: int = 300_000) -> DataFrame:
    """Sessions last seen within ``window_ms`` before ``now_ms``."""
    return ingest.active_sessions(_t(spark, folder, "requests"), now_ms, window_ms)


# ---------------------------------------------------------------- mart

def build_hourly_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly mart from the event log and store it partitioned by date."""
    rs = jobs.run_space(spark, "mart")
    table = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.build_mart_job(_t(spark, folder, "event_log"), table, rs.path("model"))
    return storage.read_mart(spark, table)


def refresh_hourly_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the mart and upsert it into a copy of the stored mart."""
    rs = jobs.run_space(spark, "refresh")
    table = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.seed_mart(_t(spark, folder, "hourly_video_metrics"), table)
    jobs.refresh_mart_job(spark, _t(spark, folder, "event_log"), table, rs.path("refresh"))
    return storage.read_mart(spark, table)


def stream_hourly_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mart kept current by a stream over the event-log files, seeded from the stored mart."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "mart_stream")
    tables = SJ.create_mart_tables(spark, rs.database, _t(spark, folder, "hourly_video_metrics"), rs.path("seed"))
    src = stream_table(spark, folder, "event_log")
    common.run_until_idle(SJ.start_mart_refresh(src, tables, rs.path("checkpoint"), rs.path("merges")))
    return storage.read_mart(spark, tables.mart)


def requests_to_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Requests -> validation -> both logs -> hourly mart."""
    rs = jobs.run_space(spark, "requests_mart")
    ev, inv = rs.table("event_log"), rs.table("invalid_event_log")
    storage.create_event_log(spark, ev)
    storage.create_invalid_log(spark, inv)
    jobs.ingest_job(_t(spark, folder, "requests"), ev, inv, rs.path("validated"))
    table = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.build_mart_job(spark.table(ev).select(*EVENT_COLUMNS), table, rs.path("model"))
    return storage.read_mart(spark, table)


def deployment_hourly_metrics(spark: SparkSession, folder: str, keys: tuple[str, ...] = DEPLOYMENT_KEYS,
                              roles: dict[str, str] = DEPLOYMENT_ROLES) -> DataFrame:
    """Requests to the hourly mart for a deployment with its own API keys and event names."""
    rs = jobs.run_space(spark, "deployment")
    ev, inv = storage.create_event_log(spark, rs.table("event_log")), storage.create_invalid_log(spark, rs.table("invalid_event_log"))
    jobs.ingest_job(_t(spark, folder, "requests"), ev, inv, rs.path("validated"), keys=keys)
    table = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.build_mart_job(jobs.with_roles(spark.table(ev).select(*EVENT_COLUMNS), roles), table, rs.path("model"))
    return storage.read_mart(spark, table)


def nightly_mart_and_expiry(spark: SparkSession, folder: str, now_ms: int = NOW_MS) -> DataFrame:
    """The nightly job: refresh the stored mart, then expire both logs without losing mart history."""
    rs = jobs.run_space(spark, "nightly")
    ev, inv = rs.table("event_log"), rs.table("invalid_event_log")
    jobs.load_log(spark, _t(spark, folder, "event_log"), ev, "events")
    jobs.load_log(spark, _t(spark, folder, "invalid_event_log"), inv, "dead_letters")
    mart = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.seed_mart(_t(spark, folder, "hourly_video_metrics"), mart)
    jobs.nightly_job(spark, ev, inv, mart, now_ms, rs.path("nightly"))
    return storage.read_mart(spark, mart)


def raw_messages_to_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records -> decoding -> event log -> hourly mart."""
    rs = jobs.run_space(spark, "raw_mart")
    ev = storage.create_event_log(spark, rs.table("event_log"))
    jobs.decode_job(_t(spark, folder, "raw_messages"), "raw", ev, rs.path("decode"))
    table = storage.create_mart(spark, rs.table("hourly_video_metrics"))
    jobs.build_mart_job(spark.table(ev).select(*EVENT_COLUMNS), table, rs.path("model"))
    return storage.read_mart(spark, table)


def daily_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's measures per UTC day, recomputed from sessions and day slices."""
    rs = jobs.run_space(spark, "daily_mart")
    return jobs.daily_mart(_t(spark, folder, "event_log"), rs.path("model"))


def video_trend(spark: SparkSession, folder: str, video_id: str | None = None,
                now: dt.datetime = dt.datetime(2026, 5, 18), days: int = 30) -> DataFrame:
    """One video's mart rows over the ``days`` before ``now`` (default: the video with most rows)."""
    mart = _t(spark, folder, "hourly_video_metrics")
    target = video_id if video_id is not None else reports.busiest_key(mart, "video_id")
    return reports.video_trend(mart, target, now, days)


def latest_hours(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` newest mart rows."""
    return reports.latest_hours(_t(spark, folder, "hourly_video_metrics"), n)


def top_videos_by_watch_time(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` videos with the most stored minutes."""
    return reports.top_videos_by_watch_time(_t(spark, folder, "hourly_video_metrics"), k)


def mart_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart rows with the rules they break."""
    return reports.mart_consistency_check(_t(spark, folder, "hourly_video_metrics"))


def _model(spark: SparkSession, folder: str) -> SessionModel:
    return SessionModel(_t(spark, folder, "event_log"))


def hourly_session_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video attempts, starts, ends, failures and exits before start."""
    o = M.session_outcomes(_model(spark, folder))
    return o.select(_hour(), "video_id", "video_name", "attempts", "plays", "ended_plays",
                    "video_start_failures", "video_playback_failures", "exit_before_video_start")


def hourly_startup_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video plays and mean startup time."""
    return M.startup_time(_model(spark, folder)).select(_hour(), "video_id", "plays", "video_startup_time_avg_ms")


def hourly_restart_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video restarts and mean time from seek to playback."""
    return M.restart_time(_model(spark, folder)).select(_hour(), "video_id", "restarts", "video_restart_time_avg_ms")


def hourly_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video playing time with weighted bitrate and frame rate."""
    return M.watch_time(_model(spark, folder)).select(_hour(), "video_id", "play_ms", "total_minutes",
                                                      "average_bitrate_kbps", "average_frame_rate")


def hourly_rebuffering(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video playing and rebuffering time and both rebuffering ratios."""
    return M.rebuffering(_model(spark, folder)).select(
        _hour(), "video_id", "play_ms", "rebuffer_ms", "connection_rebuffer_ms", "rebuffering_ratio",
        "connection_induced_rebuffering_ratio")


def hourly_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video active sessions and their peak at one instant."""
    return M.concurrency(_model(spark, folder)).select(_hour(), "video_id", "active_plays", "concurrent_plays")


def stream_hourly_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """hourly_concurrency kept by a stream over the event-log files, as changes that late sessions add to."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "audience")
    tables = audience.create_audience_tables(spark, rs.database)
    common.run_until_idle(audience.start_audience(stream_table(spark, folder, "event_log"), tables, rs.path("checkpoint")))
    return audience.hourly_audience(spark, tables.changes)


def hourly_unique_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video touching sessions and distinct devices."""
    return M.unique_devices(_model(spark, folder)).select(_hour(), "video_id", "sessions", "unique_devices")


def hourly_unique_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As hourly_unique_devices, with approximate distinct devices."""
    return M.unique_devices(_model(spark, folder), approx_rsd=0.01).select(
        _hour(), "video_id", "sessions", "unique_devices")


def video_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices per video within the last 1, 7 and 28 days, from device sketches stored per hour."""
    rs = jobs.run_space(spark, "reach")
    table = storage.create_device_sketches(spark, rs.table("device_sketches"))
    storage.write_device_sketches(reach.device_sketches(SessionModel(_t(spark, folder, "event_log"), stage_dir=rs.path("model"))), table)
    return reach.video_reach(spark.table(table))


def hourly_device_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, startup time and rebuffering per hour and device class, to compare player platforms."""
    found = M.device_quality(_model(spark, folder))
    return found.select(_hour(), "device_class", "sessions", "plays", "startup_time_avg_ms", "rebuffering_ratio")


def session_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and video, approximate quantiles of whole-session playing minutes."""
    return M.session_lengths(_model(spark, folder))


def hourly_minutes_ended_play(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-video ended plays and their mean playing minutes."""
    return M.minutes_ended_play(_model(spark, folder)).select(_hour(), "video_id", "ended_plays", "minutes_ended_play")


# ---------------------------------------------------------------- sessions

def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per titled session: title, device, attempt, start and terminal."""
    return S.session_summary(_t(spark, folder, "event_log"))


def playback_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept row of a titled session as an interval with state, bitrate and frame rate."""
    return S.playback_intervals(_t(spark, folder, "event_log"))


def hourly_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Playback intervals cut at UTC hour boundaries, with the active flag."""
    return S.slice_columns(SessionModel(_t(spark, folder, "event_log")).slices)


def session_timeline(spark: SparkSession, folder: str, sessid: str | None = None) -> DataFrame:
    """One session's rows in client-time order (default: the session with most rows)."""
    log = _t(spark, folder, "event_log")
    target = sessid if sessid is not None else reports.busiest_key(log, "sessid")
    return reports.session_timeline(log, target)


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every title with its id, stored name, audience and first server time."""
    return reports.video_dimension(_t(spark, folder, "event_log"))


def clock_skew_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose client and server clocks differ by more than seven days."""
    return reports.clock_skew_events(_t(spark, folder, "event_log"))


def ingest_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate player-to-gateway delay quantiles per server hour."""
    return reports.ingest_delay_by_hour(_t(spark, folder, "event_log"))


def daily_active_sessions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sessions and devices per server day."""
    return reports.daily_active_sessions_approx(_t(spark, folder, "event_log"))


# ---------------------------------------------------------------- stored logs

def event_log_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the event log by server day, range-sorted by (event, tsserver, sessid)."""
    rs = jobs.run_space(spark, "event_layout")
    storage.write_layout(_t(spark, folder, "event_log"), rs.path("event_log"), EVENT_COLUMNS, storage.EVENT_LOG_SORT)
    return storage.read_layout(spark, rs.path("event_log"), EVENT_COLUMNS)


def invalid_log_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dead-letter log by server day, range-sorted by (error_reason, tsserver)."""
    rs = jobs.run_space(spark, "invalid_layout")
    storage.write_layout(_t(spark, folder, "invalid_event_log"), rs.path("invalid_event_log"), INVALID_LOG_COLUMNS,
                         storage.INVALID_LOG_SORT)
    return storage.read_layout(spark, rs.path("invalid_event_log"), INVALID_LOG_COLUMNS)


def _expire(spark: SparkSession, folder: str, name: str, kind: str, days: int, now_ms: int) -> DataFrame:
    rs = jobs.run_space(spark, f"expire_{kind}")
    table = rs.table(name)
    jobs.load_log(spark, _t(spark, folder, name), table, kind)
    storage.expire_table(spark, table, now_ms, days, rs.path("boundary"))
    cols = EVENT_COLUMNS if kind == "events" else INVALID_LOG_COLUMNS
    return spark.table(table).select(*cols)


def expire_event_log(spark: SparkSession, folder: str, now_ms: int = NOW_MS) -> DataFrame:
    """The event log after 7-day retention, applied to a stored copy."""
    return _expire(spark, folder, "event_log", "events", C.EVENT_LOG_RETENTION_DAYS, now_ms)


def expire_invalid_event_log(spark: SparkSession, folder: str, now_ms: int = NOW_MS) -> DataFrame:
    """The dead-letter log after 3-day retention, applied to a stored copy."""
    return _expire(spark, folder, "invalid_event_log", "dead_letters", C.INVALID_LOG_RETENTION_DAYS, now_ms)


def event_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event, repeats kept."""
    return reports.event_log_scan(_t(spark, folder, "event_log"))


def invalid_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Reason and payload of every stored dead letter."""
    return reports.invalid_log_scan(_t(spark, folder, "invalid_event_log"))


def events_by_type_range(spark: SparkSession, folder: str, name: str = "seek",
                         from_ms: int = RANGE_FROM_MS, to_ms: int = RANGE_TO_MS) -> DataFrame:
    """One event type in a server-time range; the filters reach the scan."""
    return reports.events_by_type_range(_t(spark, folder, "event_log"), name, from_ms, to_ms)


def errors_by_reason_range(spark: SparkSession, folder: str, reason: str = "MALFORMED",
                           from_ms: int = RANGE_FROM_MS, to_ms: int = RANGE_TO_MS) -> DataFrame:
    """One dead-letter reason in a server-time range; the filters reach the scan."""
    return reports.errors_by_reason_range(_t(spark, folder, "invalid_event_log"), reason, from_ms, to_ms)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows stored more than once, with their number of copies."""
    return reports.duplicate_event_report(_t(spark, folder, "event_log"))


def event_log_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct sessions per server day and event name."""
    return reports.event_log_daily_volume(_t(spark, folder, "event_log"))


def dead_letter_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters and distinct payloads per server day and reason."""
    return reports.dead_letter_reason_counts(_t(spark, folder, "invalid_event_log"))


def erase_client_data(spark: SparkSession, folder: str, addresses: tuple[str, ...] = ERASED_ADDRESSES) -> DataFrame:
    """Erase what the sessions of some client addresses left in both stored logs; rows erased and left per day."""
    rs = jobs.run_space(spark, "erase")
    ev, inv = rs.table("event_log"), rs.table("invalid_event_log")
    jobs.load_log(spark, _t(spark, folder, "event_log"), ev, "events")
    jobs.load_log(spark, _t(spark, folder, "invalid_event_log"), inv, "dead_letters")
    return upkeep.erase_clients(spark, ev, inv, addresses, rs.path("erase"))


# ---------------------------------------------------------------- topics

def raw_topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-topic records, each (partition, offset) once."""
    return distinct_records(_t(spark, folder, "raw_messages"))


def dlq_topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter-topic records, each (partition, offset) once."""
    return distinct_records(_t(spark, folder, "dlq_messages"))


def raw_messages_to_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode raw records into an event-log table; returns the decoded rows."""
    rs = jobs.run_space(spark, "raw_decode")
    ev = storage.create_event_log(spark, rs.table("event_log"))
    rows, _ = jobs.decode_job(_t(spark, folder, "raw_messages"), "raw", ev, rs.path("decode"))
    return rows


def dlq_messages_to_invalid_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode dead-letter records into a dead-letter log table; returns the decoded rows."""
    rs = jobs.run_space(spark, "dlq_decode")
    inv = storage.create_invalid_log(spark, rs.table("invalid_event_log"))
    rows, _ = jobs.decode_job(_t(spark, folder, "dlq_messages"), "dlq", inv, rs.path("decode"))
    return rows


def _decode_stream(spark: SparkSession, folder: str, name: str, kind: str) -> DataFrame:
    C.prepare_session(spark)
    rs = jobs.run_space(spark, f"{kind}_stream")
    tables = SJ.create_decode_tables(spark, rs.database, kind)
    src = stream_table(spark, folder, name)
    common.run_until_idle(SJ.start_decode(src, tables, kind, rs.path("checkpoint")))
    return common.read_output(spark, tables.output)


def raw_messages_to_event_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-topic decoder as a checkpointed stream."""
    return _decode_stream(spark, folder, "raw_messages", "raw")


def dlq_messages_to_invalid_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter decoder as a checkpointed stream."""
    return _decode_stream(spark, folder, "dlq_messages", "dlq")


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of either topic that are not exactly one JSON object."""
    raw = distinct_records(_t(spark, folder, "raw_messages")).withColumn("topic", F.lit("raw"))
    dlq = distinct_records(_t(spark, folder, "dlq_messages")).withColumn("topic", F.lit("dlq"))
    keep = ("topic", "topic_partition", "topic_offset")
    return decode.undecodable(raw, keep).unionByName(decode.undecodable(dlq, keep))


def parse_playing_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each 'playing' row with its value split into client time and number."""
    return reports.parse_playing_value(_t(spark, folder, "event_log"))


def stream_dead_letter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly dead-letter counts per reason, kept by a stream over the dead-letter records."""
    C.prepare_session(spark)
    rs = jobs.run_space(spark, "dlq_rate")
    counts, index = SJ.create_rate_tables(spark, rs.database)
    src = stream_table(spark, folder, "dlq_messages")
    common.run_until_idle(SJ.start_dead_letter_rate(src, counts, index, rs.path("checkpoint")))
    return SJ.current_rates(spark, counts)


# ---------------------------------------------------------------- monitoring

def request_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies sent more than once by one admitted client IP, with first request and span."""
    return ingest.request_retry_report(_t(spark, folder, "requests"))


def dead_letter_specific_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dead letters with the specific reason their wrapped body fails."""
    return decode.specific_reasons(_t(spark, folder, "invalid_event_log"))


def topic_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw-topic partition and broker hour, how long records took from gateway to broker."""
    return decode.topic_partition_lag(distinct_records(_t(spark, folder, "raw_messages")))


def mart_quality_alerts(spark: SparkSession, folder: str, days: int = 7, min_hours: int = 24, sigmas: float = 3) -> DataFrame:
    """Video hours whose startup time, start failures or rebuffering are far above the video's recent level."""
    return reports.mart_quality_alerts(_t(spark, folder, "hourly_video_metrics"), days, min_hours, sigmas)


def daily_error_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and reported error, the sessions it stopped before and after playback began."""
    return M.error_causes(_model(spark, folder))


def rebuffering_effect_on_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per video, how strongly rebuffering goes with shorter viewing."""
    return M.rebuffering_effect(_model(spark, folder))


def daily_release_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Startup time, failures and rebuffering per day and player release of the User-Agent header."""
    rs = jobs.run_space(spark, "releases")
    return jobs.release_quality_job(_t(spark, folder, "requests"), rs.path("job"))


def recover_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Good events of batches that were rejected whole, appended to an event log."""
    rs = jobs.run_space(spark, "recover")
    ev = storage.create_event_log(spark, rs.table("event_log"))
    index = common.create_offset_index(spark, rs.table("recovered_offsets"))
    return jobs.recover_job(_t(spark, folder, "dlq_messages"), ev, index, 0, rs.path("job"))


def _staged_model(spark: SparkSession, folder: str, name: str) -> SessionModel:
    return SessionModel(_t(spark, folder, "event_log"), stage_dir=jobs.run_space(spark, name).path("model"))


def delivered_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic and simultaneous viewers per five minutes, with each month's 95th-percentile rate."""
    return viewing.delivered_traffic(_staged_model(spark, folder, "traffic"))


def video_watch_map(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers and watched time per minute of each video."""
    return viewing.video_watch_map(_staged_model(spark, folder, "watch_map"))


def failure_hotspots(spark: SparkSession, folder: str, factor: float = 1.5, min_sessions: int = 5) -> DataFrame:
    """Networks, device classes and videos, alone or combined, in which sessions fail unusually often that day."""
    return viewing.failure_hotspots(_staged_model(spark, folder, "hotspots"), factor, min_sessions)
