SELECT *
FROM valid_trips
WHERE regexp_matches(trip_id, $not_blank)
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY loaded_at DESC, load_id DESC, row_no DESC
) = 1
