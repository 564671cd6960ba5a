SELECT
    trip_id,
    count(*) AS row_count,
    count(DISTINCT load_id) AS load_count,
    count(DISTINCT value) AS version_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM encoded_trips
WHERE regexp_matches(trip_id, $not_blank)
GROUP BY trip_id
HAVING row_count > 1
