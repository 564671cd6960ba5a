SELECT
    load_id,
    row_no,
    trip_id,
    durationSec,
    date_diff('second', started_at, TRY_CAST(regexp_extract(end_time, $clock_time) AS TIMESTAMP))
        AS clock_sec
FROM timed_trips
WHERE abs(durationSec - clock_sec) > 60
