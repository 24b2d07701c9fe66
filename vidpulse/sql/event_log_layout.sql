SELECT tsclient, tsserver, sessid, event, value,
  CAST(strftime(make_timestamp(CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000000), '%Y%m%d') AS INTEGER) AS day
FROM event_log
