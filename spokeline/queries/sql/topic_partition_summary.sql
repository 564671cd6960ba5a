SELECT
    topic,
    partition_no,
    count(*) AS message_count,
    sum(strlen(concat(msg_key, msg_value)))::BIGINT AS size_bytes,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset,
    min(appended_at) AS first_appended_at,
    max(appended_at) AS last_appended_at,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM trip_messages
GROUP BY topic, partition_no
