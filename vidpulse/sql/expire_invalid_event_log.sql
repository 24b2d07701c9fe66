SELECT tsserver, gateway_ip, uadev, error_reason, raw_payload
FROM invalid_event_log
WHERE CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000 > 1779062400000 - 3 * 86400000
