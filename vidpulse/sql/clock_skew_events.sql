SELECT tsclient, tsserver, sessid, event, value, tsserver - tsclient AS skew_ms
FROM event_log
WHERE abs(CAST(tsserver AS HUGEINT) - tsclient) > 604800000
