-- Every trip row with its message key and value.
SELECT
    *,
    if(regexp_matches(trip_id, $not_blank), trip_id, 'row-' || row_no) AS key,
    json_object(
        'trip_id', coalesce(trip_id, ''),
        'start_time', coalesce(start_time, ''),
        'end_time', coalesce(end_time, ''),
        'bikeid', coalesce(bikeid, ''),
        'tripduration', coalesce(tripduration, ''),
        'from_station_id', coalesce(from_station_id, ''),
        'from_station_name', coalesce(from_station_name, ''),
        'to_station_id', coalesce(to_station_id, ''),
        'to_station_name', coalesce(to_station_name, ''),
        'usertype', coalesce(usertype, ''),
        'gender', coalesce(gender, ''),
        'birthyear', coalesce(birthyear, '')
    )::VARCHAR AS value
FROM $trips
