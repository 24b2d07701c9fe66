WITH m AS (SELECT timezone('UTC', metric_hour) AS metric_hour, * EXCLUDE (metric_hour) FROM hourly_video_metrics)
SELECT metric_hour, video_id, 'null_measure' AS rule FROM m
WHERE attempts IS NULL OR plays IS NULL OR active_plays IS NULL OR ended_plays IS NULL OR concurrent_plays IS NULL
   OR unique_devices IS NULL OR total_minutes IS NULL OR minutes_ended_play IS NULL OR video_startup_time_avg_ms IS NULL
   OR video_restart_time_avg_ms IS NULL OR video_start_failures IS NULL OR video_playback_failures IS NULL
   OR exit_before_video_start IS NULL OR average_bitrate_kbps IS NULL OR rebuffering_ratio IS NULL
   OR connection_induced_rebuffering_ratio IS NULL OR average_frame_rate IS NULL
UNION ALL
SELECT metric_hour, video_id, 'negative' FROM m
WHERE attempts < 0 OR plays < 0 OR active_plays < 0 OR ended_plays < 0 OR concurrent_plays < 0
   OR unique_devices < 0 OR total_minutes < 0 OR minutes_ended_play < 0 OR video_startup_time_avg_ms < 0
   OR video_restart_time_avg_ms < 0 OR video_start_failures < 0 OR video_playback_failures < 0
   OR exit_before_video_start < 0 OR average_bitrate_kbps < 0 OR rebuffering_ratio < 0
   OR connection_induced_rebuffering_ratio < 0 OR average_frame_rate < 0
UNION ALL
SELECT metric_hour, video_id, 'peak_above_active' FROM m WHERE concurrent_plays > active_plays
UNION ALL
SELECT metric_hour, video_id, 'ratio_range' FROM m
WHERE rebuffering_ratio < 0 OR rebuffering_ratio > 1
   OR connection_induced_rebuffering_ratio < 0 OR connection_induced_rebuffering_ratio > 1
UNION ALL
SELECT metric_hour, video_id, 'connection_above_total' FROM m
WHERE connection_induced_rebuffering_ratio > rebuffering_ratio
