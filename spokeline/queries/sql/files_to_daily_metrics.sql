-- trips: file_trips
SELECT * FROM metrics_by_day
