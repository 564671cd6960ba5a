-- trips: file_trips
SELECT * FROM loader_messages
