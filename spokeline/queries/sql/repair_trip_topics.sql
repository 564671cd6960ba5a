SELECT if(min(topic) = 'Topic1', 'Topic2', 'Topic1') AS topic, msg_key, msg_value
FROM trip_messages
WHERE topic IN ('Topic1', 'Topic2')
GROUP BY msg_key, msg_value
HAVING count(DISTINCT trip_messages.topic) = 1
