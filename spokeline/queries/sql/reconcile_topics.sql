SELECT
    msg_key,
    msg_value,
    count(*) FILTER (topic = 'Topic1') AS topic1_count,
    count(*) FILTER (topic = 'Topic2') AS topic2_count
FROM trip_messages
GROUP BY msg_key, msg_value
HAVING topic1_count <> topic2_count
