SELECT topic, log_partition, count(*)::BIGINT AS records, count(DISTINCT log_offset)::BIGINT AS distinct_offsets,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM payload_records GROUP BY topic, log_partition
