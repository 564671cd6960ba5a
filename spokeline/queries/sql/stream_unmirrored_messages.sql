WITH watched AS (SELECT * FROM trip_messages WHERE topic IN ('Topic1', 'Topic2'))
SELECT topic, partition_no, log_offset, appended_at, msg_key
FROM watched
WHERE NOT EXISTS (
    SELECT 1
    FROM watched AS other
    WHERE other.topic <> watched.topic
        AND other.msg_key IS NOT DISTINCT FROM watched.msg_key
        AND other.msg_value IS NOT DISTINCT FROM watched.msg_value
        AND abs(epoch_us(other.appended_at) - epoch_us(watched.appended_at)) <= 60000000
)
