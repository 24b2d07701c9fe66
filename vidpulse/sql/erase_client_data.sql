WITH addresses AS (SELECT unnest(['198.51.100.77', '203.0.113.10', '192.0.2.25']) AS address),
erased AS (
  SELECT DISTINCT sessid FROM event_log
  WHERE event = 'geoip' AND sessid <> '' AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN (FROM addresses)
),
sought AS (SELECT list(word) AS words FROM (SELECT sessid AS word FROM erased UNION ALL FROM addresses)),
flagged AS (
  SELECT 'event_log' AS log, tsserver,
    sessid IN (FROM erased)
    OR (event = 'geoip' AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN (FROM addresses)) AS gone
  FROM event_log
  UNION ALL
  SELECT 'invalid_event_log', tsserver,
    trim(gateway_ip, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IN (FROM addresses)
    OR list_has_any(regexp_extract_all(raw_payload, '[0-9A-Za-z.:_-]+'), words)
  FROM invalid_event_log, sought
)
SELECT log, CAST(strftime(make_timestamp(CAST(floor(tsserver / 1000.0) AS BIGINT) * 1000000), '%Y%m%d') AS INTEGER) AS day,
  count(*) FILTER (WHERE gone) AS rows_erased, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM flagged GROUP BY ALL
