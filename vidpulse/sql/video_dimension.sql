SELECT value AS title, md5(value) AS video_id, substr(value, 1, 100) AS video_name,
       count(DISTINCT sessid) AS sessions, min(tsserver) FILTER (WHERE tsserver > 0) AS first_seen_ms
FROM event_log
WHERE event = 'video_name' AND value <> ''
GROUP BY value
