WITH dated AS (
    SELECT
        if(started_at IS NULL, 'undated', left(start_time, 7)) AS trip_month,
        trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name,
        to_station_id, to_station_name, usertype, gender, birthyear
    FROM checked_trips
)
SELECT coalesce(COLUMNS(*), '') FROM dated
