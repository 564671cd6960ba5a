SELECT * FROM file_trips
