SELECT tsclient, tsserver, sessid, event, value
FROM event_log
WHERE CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000 > 1779062400000 - 7 * 86400000
