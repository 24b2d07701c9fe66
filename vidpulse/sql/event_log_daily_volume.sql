SELECT CAST(strftime(make_timestamp(CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000000), '%Y%m%d') AS INTEGER) AS day,
       event, count(*) AS events, count(DISTINCT sessid) AS sessions
FROM event_log
GROUP BY 1, 2
