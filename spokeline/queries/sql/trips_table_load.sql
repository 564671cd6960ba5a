SELECT
    load_id,
    row_no,
    trip_date,
    if(regexp_matches(trip_id, $not_blank), trip_id, NULL) AS trip_id,
    started_at AS start_time,
    TRY_CAST(regexp_extract(end_time, $clock_time) AS TIMESTAMP) AS end_time,
    if(regexp_matches(bikeid, $not_blank), bikeid, NULL) AS bikeid,
    durationSec,
    if(regexp_matches(from_station_id, $not_blank), from_station_id, NULL) AS from_station_id,
    if(regexp_matches(from_station_name, $not_blank), from_station_name, NULL) AS from_station_name,
    if(regexp_matches(to_station_id, $not_blank), to_station_id, NULL) AS to_station_id,
    if(regexp_matches(to_station_name, $not_blank), to_station_name, NULL) AS to_station_name,
    if(regexp_matches(usertype, $not_blank), usertype, NULL) AS usertype,
    if(regexp_matches(gender, $not_blank), gender, NULL) AS gender,
    TRY_CAST(regexp_extract(birthyear, '^[0-9]{4}$') AS INTEGER) AS birthyear
FROM timed_trips
