WITH busiest AS (
  SELECT video_id FROM hourly_video_metrics GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 1
)
SELECT timezone('UTC', metric_hour) AS metric_hour, video_id, video_name, attempts, plays, active_plays, ended_plays,
  concurrent_plays, unique_devices, total_minutes, minutes_ended_play, video_startup_time_avg_ms,
  video_restart_time_avg_ms, video_start_failures, video_playback_failures, exit_before_video_start,
  average_bitrate_kbps, rebuffering_ratio, connection_induced_rebuffering_ratio, average_frame_rate
FROM hourly_video_metrics
WHERE video_id = (SELECT video_id FROM busiest)
  AND timezone('UTC', metric_hour) >= TIMESTAMP '2026-04-18 00:00:00'
  AND timezone('UTC', metric_hour) < TIMESTAMP '2026-05-18 00:00:00'
