SELECT
    bikeid,
    started_at AS start_time,
    lag(started_at) OVER bike AS previous_start_time,
    lag(toStation) OVER bike AS left_at,
    fromStation AS found_at
FROM bike_rides
WINDOW bike AS (PARTITION BY bikeid ORDER BY started_at)
QUALIFY has_start AND regexp_matches(left_at, $not_blank) AND left_at <> found_at
