SELECT unnest(['Topic1', 'Topic2']) AS topic, file_id, row_no, key, value FROM encoded_trips
