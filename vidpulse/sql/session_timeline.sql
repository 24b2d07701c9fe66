WITH busiest AS (
  SELECT sessid FROM event_log GROUP BY sessid ORDER BY count(*) DESC, sessid LIMIT 1
)
SELECT row_number() OVER (ORDER BY tsclient, event, value, tsserver) AS pos, tsclient, tsserver, sessid, event, value
FROM event_log
WHERE sessid = (SELECT sessid FROM busiest)
