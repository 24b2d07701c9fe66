SELECT tsserver, gateway_ip, uadev, error_reason, raw_payload
FROM invalid_event_log
WHERE error_reason = 'MALFORMED' AND tsserver >= 1778457600000 AND tsserver < 1778544000000
