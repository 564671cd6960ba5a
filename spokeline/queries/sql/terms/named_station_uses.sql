SELECT *
FROM (
    SELECT
        is_valid,
        started_at,
        unnest([from_station_id, to_station_id]) AS station_id,
        unnest([fromStation, toStation]) AS station_name
    FROM checked_trips
)
WHERE regexp_matches(station_id, $not_blank) AND regexp_matches(station_name, $not_blank)
