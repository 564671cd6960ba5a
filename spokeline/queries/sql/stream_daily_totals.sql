-- trips: topic_trips
SELECT * FROM totals_by_day
