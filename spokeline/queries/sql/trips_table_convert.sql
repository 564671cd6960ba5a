SELECT
    load_id, row_no, loaded_at,
    trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name,
    to_station_id, to_station_name, usertype, gender, birthyear,
    'orc' AS table_format
FROM raw_trips
