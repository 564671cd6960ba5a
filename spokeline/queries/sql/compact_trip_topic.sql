SELECT partition_no, log_offset, msg_key, msg_value
FROM trip_messages
WHERE topic = 'Topic1'
QUALIFY msg_key IS NULL
    OR regexp_full_match(msg_key, 'row-[0-9]+')
    OR row_number() OVER (
        PARTITION BY msg_key ORDER BY appended_at DESC, partition_no DESC, log_offset DESC
    ) = 1
