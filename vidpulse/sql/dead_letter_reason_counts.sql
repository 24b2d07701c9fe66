SELECT CAST(strftime(make_timestamp(CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000000), '%Y%m%d') AS INTEGER) AS day,
       error_reason, count(*) AS dead_letters, count(DISTINCT raw_payload) AS distinct_payloads
FROM invalid_event_log
GROUP BY 1, 2
