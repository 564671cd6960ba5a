-- trips: topic_trips
SELECT
    fromStation AS station,
    time_bucket(INTERVAL 15 MINUTES, started_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS tripCount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM timed_trips WHERE has_start)
GROUP BY ALL
