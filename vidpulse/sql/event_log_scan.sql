SELECT tsclient, tsserver, sessid, event, value FROM event_log
