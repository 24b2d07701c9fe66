"""DuckDB oracle SQL for the session model and the measures built on it.

These statements state the definitions directly with per-session windows, ordered row by
row. The Spark operators compute the same results with aggregates and a two-level scan;
the tests compare the two.
"""

# Characters trimmed around numeric text, and the accepted decimal-number shape.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(event: str) -> str:
    return (f"CASE WHEN k.event = '{event}' AND regexp_full_match(trim(k.value, {_WS}), {_DEC}) "
            f"THEN TRY_CAST(trim(k.value, {_WS}) AS DOUBLE) END")


SESSION_CTES = f"""
WITH usable AS (
  SELECT DISTINCT sessid, tsclient, event, value
  FROM event_log
  WHERE abs(CAST(tsserver AS HUGEINT) - tsclient) <= 604800000
    AND abs(tsclient) <= 9000000000000000
),
ordered AS (
  SELECT *, event IN ('ended', 'error') AS is_term,
         row_number() OVER (PARTITION BY sessid ORDER BY tsclient, event IN ('ended', 'error'), event, value) AS rn
  FROM usable
),
term AS (
  SELECT sessid, min(rn) FILTER (WHERE is_term) AS term_rn FROM ordered GROUP BY sessid
),
kept AS (
  SELECT o.* FROM ordered o JOIN term t USING (sessid) WHERE t.term_rn IS NULL OR o.rn <= t.term_rn
),
sessions AS (
  SELECT sessid, title, md5(title) AS video_id, uadev, attempt_ms, start_ms, terminal, terminal_ms, last_ms
  FROM (
    SELECT sessid,
      arg_min(value, rn) FILTER (WHERE event = 'video_name') AS title,
      arg_min(value, rn) FILTER (WHERE event = 'uadev') AS uadev,
      min(tsclient) FILTER (WHERE event = 'video_name') AS attempt_ms,
      min(tsclient) FILTER (WHERE event = 'playing') AS start_ms,
      arg_min(event, rn) FILTER (WHERE is_term) AS terminal,
      min(tsclient) FILTER (WHERE is_term) AS terminal_ms,
      max(tsclient) AS last_ms
    FROM kept GROUP BY sessid
  ) WHERE title IS NOT NULL
),
intervals AS (
  SELECT k.sessid, CAST(k.rn - 1 AS INTEGER) AS seq, k.tsclient AS start_ms,
    CASE WHEN lead(k.tsclient) OVER w IS NULL THEN k.tsclient
         ELSE least(lead(k.tsclient) OVER w, k.tsclient + 1800000) END AS end_ms,
    last_value(CASE WHEN k.event IN ('video_name', 'playing', 'buffering', 'seek', 'pause', 'ended', 'error')
                    THEN k.event END IGNORE NULLS) OVER wr AS state,
    last_value({_num('bitrate')} IGNORE NULLS) OVER wr AS bitrate_kbps,
    last_value({_num('framerate')} IGNORE NULLS) OVER wr AS frame_rate,
    k.event, k.value, k.tsclient,
    last_value(CASE WHEN k.event IN ('seek', 'playing') THEN k.event END IGNORE NULLS) OVER wb AS sp_event,
    last_value(CASE WHEN k.event IN ('seek', 'playing') THEN k.tsclient END IGNORE NULLS) OVER wb AS sp_ts,
    k.rn = min(CASE WHEN k.event = 'playing' THEN k.rn END) OVER (PARTITION BY k.sessid) AS first_play,
    s.video_id, s.title, s.uadev, s.start_ms AS session_start_ms
  FROM kept k JOIN sessions s USING (sessid)
  WINDOW w AS (PARTITION BY k.sessid ORDER BY k.rn),
         wr AS (PARTITION BY k.sessid ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY k.sessid ORDER BY k.rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


def _fl(col: str, period: int) -> str:
    return f"CAST(floor({col} / {period}.0) AS BIGINT) * {period}"


def slices_cte(period: int) -> str:
    return f""",
cut AS (
  SELECT i.*, unnest(generate_series({_fl('i.start_ms', period)}, i.end_ms - 1, {period})) AS period_ms
  FROM intervals i WHERE i.end_ms > i.start_ms
),
slices AS (
  SELECT *, greatest(start_ms, period_ms) AS slice_start_ms, least(end_ms, period_ms + {period}) AS slice_end_ms,
         least(end_ms, period_ms + {period}) - greatest(start_ms, period_ms) AS len,
         (session_start_ms IS NOT NULL AND greatest(start_ms, period_ms) >= session_start_ms) AS active
  FROM cut
)"""


def measures_ctes(period: int) -> str:
    def fl(col: str) -> str:
        return _fl(col, period)

    return slices_cte(period) + f""",
o AS (
  SELECT {fl('attempt_ms')} AS period_ms, video_id, title, 'attempts' AS m FROM sessions
  UNION ALL SELECT {fl('start_ms')}, video_id, title, 'plays' FROM sessions WHERE start_ms IS NOT NULL
  UNION ALL SELECT {fl('terminal_ms')}, video_id, title, 'ended_plays' FROM sessions
    WHERE start_ms IS NOT NULL AND terminal = 'ended'
  UNION ALL SELECT {fl('terminal_ms')}, video_id, title, 'video_start_failures' FROM sessions
    WHERE start_ms IS NULL AND terminal = 'error'
  UNION ALL SELECT {fl('terminal_ms')}, video_id, title, 'video_playback_failures' FROM sessions
    WHERE start_ms IS NOT NULL AND terminal = 'error'
  UNION ALL SELECT {fl('last_ms')}, video_id, title, 'exit_before_video_start' FROM sessions
    WHERE start_ms IS NULL AND (terminal IS NULL OR terminal <> 'error')
),
outcomes AS (
  SELECT period_ms, video_id, min(substr(title, 1, 100)) AS video_name,
    count(*) FILTER (WHERE m = 'attempts') AS attempts,
    count(*) FILTER (WHERE m = 'plays') AS plays,
    count(*) FILTER (WHERE m = 'ended_plays') AS ended_plays,
    count(*) FILTER (WHERE m = 'video_start_failures') AS video_start_failures,
    count(*) FILTER (WHERE m = 'video_playback_failures') AS video_playback_failures,
    count(*) FILTER (WHERE m = 'exit_before_video_start') AS exit_before_video_start
  FROM o GROUP BY period_ms, video_id
),
startup AS (
  SELECT {fl('start_ms')} AS period_ms, video_id, count(*) AS plays,
    CAST((2 * sum(greatest(start_ms - attempt_ms, 0)) + count(*)) // (2 * count(*)) AS INTEGER) AS video_startup_time_avg_ms
  FROM sessions WHERE start_ms IS NOT NULL GROUP BY 1, 2
),
restart AS (
  SELECT {fl('start_ms')} AS period_ms, video_id, count(*) AS restarts,
    CAST((2 * sum(start_ms - sp_ts) + count(*)) // (2 * count(*)) AS INTEGER) AS video_restart_time_avg_ms
  FROM intervals WHERE event = 'playing' AND NOT first_play AND sp_event = 'seek' GROUP BY 1, 2
),
watch AS (
  SELECT period_ms, video_id, sum(len) AS play_ms, sum(len) / 60000.0 AS total_minutes,
    coalesce(sum(bitrate_kbps * len) / sum(len) FILTER (WHERE bitrate_kbps IS NOT NULL), 0.0) AS average_bitrate_kbps,
    CAST(coalesce(sum(frame_rate * len) / sum(len) FILTER (WHERE frame_rate IS NOT NULL), 0.0) AS FLOAT) AS average_frame_rate
  FROM slices WHERE state = 'playing' GROUP BY 1, 2
),
rebuf_ms AS (
  SELECT period_ms, video_id,
    coalesce(sum(len) FILTER (WHERE state = 'playing'), 0) AS play_ms,
    coalesce(sum(len) FILTER (WHERE state = 'buffering'), 0) AS rebuffer_ms,
    coalesce(sum(len) FILTER (WHERE state = 'buffering' AND coalesce(sp_event, '') <> 'seek'), 0) AS connection_rebuffer_ms
  FROM slices WHERE active GROUP BY 1, 2
),
rebuf AS (
  SELECT *,
    CAST(CASE WHEN play_ms + rebuffer_ms > 0 THEN rebuffer_ms / (play_ms + rebuffer_ms) ELSE 0.0 END AS FLOAT) AS rebuffering_ratio,
    CAST(CASE WHEN play_ms + rebuffer_ms > 0 THEN connection_rebuffer_ms / (play_ms + rebuffer_ms) ELSE 0.0 END AS FLOAT)
      AS connection_induced_rebuffering_ratio
  FROM rebuf_ms
),
act AS (SELECT * FROM slices WHERE active),
conc AS (
  SELECT period_ms, video_id, count(DISTINCT sessid) AS active_plays FROM act GROUP BY period_ms, video_id
),
peaks AS (
  SELECT a.period_ms, a.video_id, CAST(max(n) AS INTEGER) AS concurrent_plays FROM (
    SELECT a.period_ms, a.video_id, a.sessid, a.seq, count(*) AS n
    FROM act a JOIN act b ON a.period_ms = b.period_ms AND a.video_id = b.video_id
      AND b.slice_start_ms <= a.slice_start_ms AND a.slice_start_ms < b.slice_end_ms
    GROUP BY 1, 2, 3, 4) a GROUP BY 1, 2
),
concurrency AS (
  SELECT c.period_ms, c.video_id, c.active_plays, p.concurrent_plays
  FROM conc c JOIN peaks p USING (period_ms, video_id)
),
touch AS (
  SELECT {fl('attempt_ms')} AS period_ms, video_id, sessid, uadev FROM sessions
  UNION SELECT period_ms, video_id, sessid, uadev FROM slices
),
devices AS (
  SELECT period_ms, video_id, count(*) AS sessions, count(DISTINCT uadev) AS unique_devices FROM touch GROUP BY 1, 2
),
session_play AS (
  SELECT sessid, sum(len) AS spm FROM slices WHERE state = 'playing' GROUP BY 1
),
ended AS (
  SELECT {fl('s.terminal_ms')} AS period_ms, s.video_id, count(*) AS ended_plays,
    sum(coalesce(p.spm, 0)) / count(*) / 60000.0 AS minutes_ended_play
  FROM sessions s LEFT JOIN session_play p USING (sessid)
  WHERE s.start_ms IS NOT NULL AND s.terminal = 'ended' GROUP BY 1, 2
),
mkeys AS (
  SELECT period_ms, video_id FROM outcomes UNION SELECT period_ms, video_id FROM restart
  UNION SELECT period_ms, video_id FROM devices
),
names AS (SELECT video_id, min(substr(title, 1, 100)) AS video_name FROM sessions GROUP BY 1),
mart AS (
  SELECT k.period_ms, k.video_id, n.video_name,
    CAST(coalesce(o.attempts, 0) AS BIGINT) AS attempts,
    CAST(coalesce(o.plays, 0) AS BIGINT) AS plays,
    CAST(coalesce(c.active_plays, 0) AS BIGINT) AS active_plays,
    CAST(coalesce(o.ended_plays, 0) AS BIGINT) AS ended_plays,
    CAST(coalesce(c.concurrent_plays, 0) AS INTEGER) AS concurrent_plays,
    CAST(coalesce(d.unique_devices, 0) AS BIGINT) AS unique_devices,
    CAST(coalesce(w.total_minutes, 0) AS DOUBLE) AS total_minutes,
    CAST(coalesce(e.minutes_ended_play, 0) AS DOUBLE) AS minutes_ended_play,
    CAST(coalesce(st.video_startup_time_avg_ms, 0) AS INTEGER) AS video_startup_time_avg_ms,
    CAST(coalesce(r.video_restart_time_avg_ms, 0) AS INTEGER) AS video_restart_time_avg_ms,
    CAST(coalesce(o.video_start_failures, 0) AS BIGINT) AS video_start_failures,
    CAST(coalesce(o.video_playback_failures, 0) AS BIGINT) AS video_playback_failures,
    CAST(coalesce(o.exit_before_video_start, 0) AS BIGINT) AS exit_before_video_start,
    CAST(coalesce(w.average_bitrate_kbps, 0) AS DOUBLE) AS average_bitrate_kbps,
    CAST(coalesce(b.rebuffering_ratio, 0) AS FLOAT) AS rebuffering_ratio,
    CAST(coalesce(b.connection_induced_rebuffering_ratio, 0) AS FLOAT) AS connection_induced_rebuffering_ratio,
    CAST(coalesce(w.average_frame_rate, 0) AS FLOAT) AS average_frame_rate
  FROM mkeys k JOIN names n USING (video_id)
  LEFT JOIN outcomes o USING (period_ms, video_id)
  LEFT JOIN concurrency c USING (period_ms, video_id)
  LEFT JOIN devices d USING (period_ms, video_id)
  LEFT JOIN watch w USING (period_ms, video_id)
  LEFT JOIN ended e USING (period_ms, video_id)
  LEFT JOIN startup st USING (period_ms, video_id)
  LEFT JOIN restart r USING (period_ms, video_id)
  LEFT JOIN rebuf b USING (period_ms, video_id)
)"""


HOUR = 3_600_000
DAY = 86_400_000
_H = "make_timestamp(period_ms * 1000) AS metric_hour"
_MEASURES = ("attempts, plays, active_plays, ended_plays, concurrent_plays, unique_devices, total_minutes, "
             "minutes_ended_play, video_startup_time_avg_ms, video_restart_time_avg_ms, video_start_failures, "
             "video_playback_failures, exit_before_video_start, average_bitrate_kbps, rebuffering_ratio, "
             "connection_induced_rebuffering_ratio, average_frame_rate")

SESSION_SUMMARY_SQL = SESSION_CTES + """
SELECT sessid, title, video_id, uadev, attempt_ms, start_ms, terminal, terminal_ms, last_ms FROM sessions"""

PLAYBACK_INTERVALS_SQL = SESSION_CTES + """
SELECT sessid, seq, start_ms, end_ms, state, bitrate_kbps, frame_rate FROM intervals"""

HOURLY_SLICES_SQL = SESSION_CTES + slices_cte(HOUR) + f"""
SELECT sessid, seq, {_H}, slice_start_ms, slice_end_ms, video_id, state, bitrate_kbps, frame_rate, active FROM slices"""

HOURLY_SESSION_OUTCOMES_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, video_name, attempts, plays, ended_plays, video_start_failures, video_playback_failures,
  exit_before_video_start FROM outcomes"""

HOURLY_STARTUP_TIME_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, plays, video_startup_time_avg_ms FROM startup"""

HOURLY_RESTART_TIME_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, restarts, video_restart_time_avg_ms FROM restart"""

HOURLY_WATCH_TIME_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, CAST(play_ms AS BIGINT) AS play_ms, total_minutes, average_bitrate_kbps, average_frame_rate FROM watch"""

HOURLY_REBUFFERING_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, CAST(play_ms AS BIGINT) AS play_ms, CAST(rebuffer_ms AS BIGINT) AS rebuffer_ms,
  CAST(connection_rebuffer_ms AS BIGINT) AS connection_rebuffer_ms, rebuffering_ratio,
  connection_induced_rebuffering_ratio FROM rebuf"""

HOURLY_CONCURRENCY_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, active_plays, concurrent_plays FROM concurrency"""

HOURLY_UNIQUE_DEVICES_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, sessions, unique_devices FROM devices"""

# Exact counts; the query estimates them.
VIDEO_REACH_SQL = SESSION_CTES + measures_ctes(HOUR) + """,
touched AS (
  SELECT DISTINCT CAST(floor(t.period_ms / 86400000.0) AS INTEGER) AS day, t.video_id, s.title, t.uadev
  FROM touch t JOIN sessions s USING (sessid)
),
days AS (SELECT day, video_id, min(substr(title, 1, 100)) AS video_name FROM touched GROUP BY ALL)
SELECT DATE '1970-01-01' + d.day AS metric_day, d.video_id, d.video_name,
  count(DISTINCT t.uadev) FILTER (WHERE t.day = d.day) AS devices_1d,
  count(DISTINCT t.uadev) FILTER (WHERE t.day > d.day - 7) AS devices_7d,
  count(DISTINCT t.uadev) AS devices_28d
FROM days d JOIN touched t ON t.video_id = d.video_id AND t.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL"""

HOURLY_MINUTES_ENDED_PLAY_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, ended_plays, minutes_ended_play FROM ended"""

BUILD_HOURLY_VIDEO_METRICS_SQL = SESSION_CTES + measures_ctes(HOUR) + f"""
SELECT {_H}, video_id, video_name, {_MEASURES} FROM mart"""

DAILY_VIDEO_METRICS_SQL = SESSION_CTES + measures_ctes(DAY) + f"""
SELECT CAST(make_timestamp(period_ms * 1000) AS DATE) AS metric_day, video_id, video_name, {_MEASURES} FROM mart"""

REFRESH_HOURLY_VIDEO_METRICS_SQL = SESSION_CTES + measures_ctes(HOUR) + f""",
fresh AS (SELECT {_H}, video_id, video_name, {_MEASURES} FROM mart)
SELECT * FROM fresh
UNION ALL
SELECT timezone('UTC', h.metric_hour) AS metric_hour, h.video_id, h.video_name, {', '.join('h.' + m.strip() for m in _MEASURES.split(','))}
FROM hourly_video_metrics h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.metric_hour = timezone('UTC', h.metric_hour) AND f.video_id = h.video_id)"""

STREAM_HOURLY_VIDEO_METRICS_SQL = REFRESH_HOURLY_VIDEO_METRICS_SQL

DELIVERED_TRAFFIC_SQL = SESSION_CTES + """,
pieces AS (
  SELECT sessid, bitrate_kbps, slot, greatest(start_ms, slot) AS s, least(end_ms, slot + 300000) AS e
  FROM (SELECT *, unnest(generate_series(CAST(floor(start_ms / 300000.0) AS BIGINT) * 300000, end_ms - 1, 300000)) AS slot
        FROM intervals WHERE state = 'playing' AND bitrate_kbps > 0 AND end_ms > start_ms)
),
traffic AS (
  SELECT slot, count(DISTINCT sessid) AS sessions, sum(bitrate_kbps * (e - s)) / 300000 / 1000 AS mean_mbps FROM pieces GROUP BY slot
),
peaks AS (
  SELECT slot, CAST(max(n) AS INTEGER) AS peak_sessions
  FROM (SELECT a.slot, a.s, a.sessid, count(*) AS n FROM pieces a JOIN pieces b ON a.slot = b.slot AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
  GROUP BY slot
),
all_slots AS (
  SELECT date_trunc('month', m) AS month, coalesce(t.mean_mbps, 0) AS mbps
  FROM (SELECT unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS m
        FROM (SELECT DISTINCT date_trunc('month', make_timestamp(slot * 1000)) AS month FROM traffic))
  LEFT JOIN traffic t ON make_timestamp(t.slot * 1000) = m
),
billed AS (SELECT month, CAST(quantile_disc(mbps, 0.95) AS DOUBLE) AS month_p95_mbps FROM all_slots GROUP BY month)
SELECT make_timestamp(slot * 1000) AS slot, sessions, peak_sessions, mean_mbps, month_p95_mbps
FROM traffic JOIN peaks USING (slot) JOIN billed ON month = date_trunc('month', make_timestamp(slot * 1000))"""

VIDEO_WATCH_MAP_SQL = SESSION_CTES + f""",
played AS (
  SELECT sessid, CAST(rn - 1 AS INTEGER) AS seq,
    last_value(CASE WHEN event = 'playing' THEN tsclient END IGNORE NULLS) OVER w AS play_ts,
    trim(split_part(last_value(CASE WHEN event = 'playing' THEN value END IGNORE NULLS) OVER w, ',', 2), {_WS}) AS number
  FROM kept WINDOW w AS (PARTITION BY sessid ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
placed AS (
  SELECT sessid, video_id, CAST(round(TRY_CAST(number AS DOUBLE) * 1000) AS BIGINT) + start_ms - play_ts AS begin_ms, end_ms - start_ms AS length
  FROM intervals JOIN played USING (sessid, seq)
  WHERE state = 'playing' AND end_ms > start_ms AND regexp_full_match(number, {_DEC})
    AND TRY_CAST(number AS DOUBLE) >= 0 AND TRY_CAST(number AS DOUBLE) < 86400
),
minutes AS (
  SELECT *, unnest(generate_series(begin_ms // 60000, (begin_ms + length - 1) // 60000)) AS video_minute FROM placed
),
videos AS (SELECT video_id, min(substr(title, 1, 100)) AS video_name, count(start_ms) AS started FROM sessions GROUP BY video_id)
SELECT video_id, video_minute, video_name, count(DISTINCT sessid) AS viewers,
  CAST(sum(least(begin_ms + length, (video_minute + 1) * 60000) - greatest(begin_ms, video_minute * 60000)) AS BIGINT) AS watched_ms,
  count(DISTINCT sessid) / started AS viewer_share
FROM minutes JOIN videos USING (video_id) GROUP BY video_id, video_minute, video_name, started"""

FAILURE_HOTSPOTS_SQL = SESSION_CTES + """,
traits AS (
  SELECT CAST(make_timestamp(attempt_ms * 1000) AS DATE) AS metric_day,
    coalesce(regexp_extract(address, '^(.*)[.:]', 1, 's'), '') AS network,
    CASE WHEN contains(uadev, '/') THEN split_part(uadev, '/', 1) ELSE '' END AS device_class, video_id, coalesce(terminal = 'error', false) AS failed
  FROM sessions LEFT JOIN (SELECT sessid, arg_min(value, rn) AS address FROM kept WHERE event = 'geoip' GROUP BY sessid) USING (sessid)
),
days AS (SELECT metric_day, count(*) AS day_sessions, count(*) FILTER (WHERE failed) AS day_failures FROM traits GROUP BY metric_day),
hot AS (
  SELECT * FROM (
    SELECT metric_day, network, device_class, video_id, count(*) AS sessions, count(*) FILTER (WHERE failed) AS failures
    FROM traits GROUP BY metric_day, CUBE (network, device_class, video_id)
    HAVING GROUPING(network, device_class, video_id) < 7) JOIN days USING (metric_day)
  WHERE sessions >= 5 AND failures > 0 AND 2 * failures * day_sessions >= 3 * day_failures * sessions
)
SELECT metric_day, network, device_class, video_id, sessions, failures, day_sessions, day_failures FROM hot h
WHERE NOT EXISTS (
  SELECT 1 FROM hot w WHERE w.metric_day = h.metric_day
    AND (w.network IS NULL OR w.network = h.network) AND (w.device_class IS NULL OR w.device_class = h.device_class)
    AND (w.video_id IS NULL OR w.video_id = h.video_id)
    AND (w.network IS NULL)::INT + (w.device_class IS NULL)::INT + (w.video_id IS NULL)::INT
      > (h.network IS NULL)::INT + (h.device_class IS NULL)::INT + (h.video_id IS NULL)::INT)"""

QUERIES = {
    "delivered_traffic": DELIVERED_TRAFFIC_SQL,
    "video_watch_map": VIDEO_WATCH_MAP_SQL,
    "failure_hotspots": FAILURE_HOTSPOTS_SQL,
    "stream_hourly_concurrency": HOURLY_CONCURRENCY_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "playback_intervals": PLAYBACK_INTERVALS_SQL,
    "hourly_slices": HOURLY_SLICES_SQL,
    "hourly_session_outcomes": HOURLY_SESSION_OUTCOMES_SQL,
    "hourly_startup_time": HOURLY_STARTUP_TIME_SQL,
    "hourly_restart_time": HOURLY_RESTART_TIME_SQL,
    "hourly_watch_time": HOURLY_WATCH_TIME_SQL,
    "hourly_rebuffering": HOURLY_REBUFFERING_SQL,
    "hourly_concurrency": HOURLY_CONCURRENCY_SQL,
    "hourly_unique_devices": HOURLY_UNIQUE_DEVICES_SQL,
    "hourly_minutes_ended_play": HOURLY_MINUTES_ENDED_PLAY_SQL,
    "build_hourly_video_metrics": BUILD_HOURLY_VIDEO_METRICS_SQL,
    "daily_video_metrics": DAILY_VIDEO_METRICS_SQL,
    "refresh_hourly_video_metrics": REFRESH_HOURLY_VIDEO_METRICS_SQL,
    "stream_hourly_video_metrics": STREAM_HOURLY_VIDEO_METRICS_SQL,
}
