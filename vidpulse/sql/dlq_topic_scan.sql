SELECT DISTINCT topic_partition, topic_offset, broker_ms, message FROM dlq_messages
