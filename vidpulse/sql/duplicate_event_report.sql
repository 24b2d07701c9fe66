SELECT tsclient, tsserver, sessid, event, value, count(*) AS copies
FROM event_log
GROUP BY tsclient, tsserver, sessid, event, value
HAVING count(*) > 1
