SELECT timezone('UTC', metric_hour) AS metric_hour, video_id, video_name, attempts, plays, active_plays, ended_plays,
  concurrent_plays, unique_devices, total_minutes, minutes_ended_play, video_startup_time_avg_ms,
  video_restart_time_avg_ms, video_start_failures, video_playback_failures, exit_before_video_start,
  average_bitrate_kbps, rebuffering_ratio, connection_induced_rebuffering_ratio, average_frame_rate
FROM hourly_video_metrics
ORDER BY metric_hour DESC, video_id
LIMIT 100
