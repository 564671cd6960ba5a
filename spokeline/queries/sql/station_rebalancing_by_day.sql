SELECT
    start_time::DATE AS trip_date,
    station,
    count(*) FILTER (station = left_at) AS bikes_taken,
    count(*) FILTER (station = found_at) AS bikes_brought
FROM (SELECT *, unnest([left_at, found_at]) AS station FROM moved_bikes)
GROUP BY ALL
