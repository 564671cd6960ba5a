-- Every trip row with the values that the jobs read from it.
SELECT
    *,
    CASE WHEN length(start_time) >= 10 THEN left(start_time, 10) END AS day,
    TRY_CAST(
        regexp_replace(regexp_replace(replace(tripduration, ',', ''), $padding), '[dDfF]$', '')
        AS DOUBLE
    ) + 0 AS durationSec,
    coalesce(from_station_name, '') AS fromStation,
    coalesce(to_station_name, '') AS toStation,
    TRY_CAST(regexp_extract(start_time, $clock_time) AS TIMESTAMP) AS started_at,
    started_at::DATE AS trip_date,
    (regexp_matches(day, $not_blank) AND isfinite(durationSec) AND durationSec >= 0) IS TRUE
        AS is_valid,
    regexp_matches(fromStation, $not_blank) AS has_start,
    has_start AND regexp_matches(toStation, $not_blank) AS has_route
FROM $trips
