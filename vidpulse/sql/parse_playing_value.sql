SELECT tsclient, tsserver, sessid, event, value,
  CASE WHEN regexp_full_match(trim(split_part(value, ',', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+$')
       THEN TRY_CAST(trim(split_part(value, ',', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS play_ms,
  CASE WHEN regexp_full_match(trim(split_part(value, ',', 2), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                              '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(trim(split_part(value, ',', 2), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS play_number
FROM event_log
WHERE event = 'playing'
