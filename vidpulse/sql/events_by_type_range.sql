SELECT tsclient, tsserver, sessid, event, value
FROM event_log
WHERE event = 'seek' AND tsserver >= 1778457600000 AND tsserver < 1778544000000
