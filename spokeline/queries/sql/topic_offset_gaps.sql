SELECT
    topic,
    partition_no,
    lag(log_offset) OVER in_partition + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count
FROM trip_messages
WINDOW in_partition AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY missing_count > 0
