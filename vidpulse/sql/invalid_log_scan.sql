SELECT error_reason, raw_payload FROM invalid_event_log
